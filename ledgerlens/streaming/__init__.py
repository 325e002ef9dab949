"""Structured Streaming jobs: scoring new loans and monitoring the score feed."""
