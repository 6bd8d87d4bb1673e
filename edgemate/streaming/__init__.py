"""Structured Streaming jobs that incrementally update graphs, matchings and their statistics."""
