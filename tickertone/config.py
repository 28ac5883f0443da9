"""Defaults shared by the jobs."""

# Per-family term budgets used when selecting features.
DEFAULT_BUDGETS = {
    "lemmas": 1000,
    "bigrams": 500,
    "trigrams": 500,
    "bnsynsets": 1000,
    "frames": 1000,
}

# Term families in the order they are concatenated into one term list.
FAMILIES = ("lemmas", "bigrams", "trigrams", "bnsynsets", "frames")

# Width of the hashed term-frequency vectors.
NUM_FEATURES = 10000

# Largest side table that is shipped to every task as a literal map.  Larger
# tables are joined instead.
MAX_INLINE_ENTRIES = 200_000

# Bumped whenever the enrichment logic changes, so stored corpora built by an
# older version are never reused.
ENRICHMENT_VERSION = "1"
