"""Preparing text corpora for training language models: quality, duplicates, leaks, mixing, sharding, formats."""
