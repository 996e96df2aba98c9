"""Structured Streaming jobs: request logs applied or answered as they arrive."""
