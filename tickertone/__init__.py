"""Investor-sentiment scoring for financial microblogs and news headlines, on Spark.

The library loads raw message corpora, derives five term families (lemmas,
bigrams, trigrams, word senses and semantic frames), ranks terms against the
sentiment label, vectorises the strongest into hashed TF-IDF, fits regressors
and scores them by cross-validation.  Every step is a DataFrame job; only
model-sized values (selected terms, IDF weights, coefficients) reach the
Spark driver.
"""

__version__ = "0.1.0"
