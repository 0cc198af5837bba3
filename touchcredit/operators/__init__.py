"""DataFrame-to-DataFrame operators that make up the attribution models."""
