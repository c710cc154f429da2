"""Structured Streaming jobs that incrementally update features, scores and policy tables."""
