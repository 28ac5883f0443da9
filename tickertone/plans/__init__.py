"""End-to-end jobs over a folder of raw tables: prepare corpora, rank, vectorise, fit, validate, score."""
