"""Incremental maintenance of episode counts with Structured Streaming."""
