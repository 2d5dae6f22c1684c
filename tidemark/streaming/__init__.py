"""Structured Streaming jobs over landed change extracts."""
