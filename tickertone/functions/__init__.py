"""Column expressions: text cleaning, tokens, hashing, dictionary lookups and sparse vectors."""
