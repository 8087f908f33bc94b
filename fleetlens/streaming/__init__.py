"""Structured Streaming versions of the loaders and analyses."""
