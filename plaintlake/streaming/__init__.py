"""Structured Streaming jobs that incrementally update the lake's tables."""
