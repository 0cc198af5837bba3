"""Structured Streaming jobs that keep the staged event table current."""
