"""Structured Streaming jobs over the swap event stream."""
