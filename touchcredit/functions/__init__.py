"""Column expressions used by the attribution models."""
