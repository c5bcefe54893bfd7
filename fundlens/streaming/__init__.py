"""Incremental loads of files as they arrive, with Structured Streaming."""
