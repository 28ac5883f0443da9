"""Corpus sources and sinks: declared-schema scans, loaders, stored copies and exports."""
