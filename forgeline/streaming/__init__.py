"""Structured Streaming jobs over landed files and bronze logs."""
