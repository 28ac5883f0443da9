-- Loaded labelled microblogs with lemmas, bigrams, trigrams, senses and frames.
WITH loaded AS (
  SELECT DISTINCT seq, id, cashtag, text, TRY_CAST(trim(sentiment_score) AS DOUBLE) AS sentiment_score
  FROM microblog_train
  WHERE id IS NOT NULL AND cashtag IS NOT NULL AND text IS NOT NULL
    AND isfinite(TRY_CAST(trim(sentiment_score) AS DOUBLE))),
{{term_families}}
