"""Structured Streaming jobs: tracing, feeds, archives and monitors."""
