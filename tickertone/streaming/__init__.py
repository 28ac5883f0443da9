"""Structured Streaming jobs: enrich, score and keep term statistics as messages arrive."""
