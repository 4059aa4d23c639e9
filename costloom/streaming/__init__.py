"""Structured Streaming jobs, built from the same transformations as their batch equivalents."""
