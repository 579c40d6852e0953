"""Structured Streaming jobs that process batches, files and rows as they arrive."""
