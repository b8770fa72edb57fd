"""Structured Streaming jobs over arriving event files and delta batches."""
