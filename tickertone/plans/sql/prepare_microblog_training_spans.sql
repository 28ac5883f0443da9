-- Loaded labelled microblogs in span mode with the five term families.
WITH loaded AS (
  SELECT DISTINCT seq, id, cashtag, array_to_string(spans, ' ') AS text,
         TRY_CAST(trim(sentiment_score) AS DOUBLE) AS sentiment_score
  FROM microblog_train
  WHERE id IS NOT NULL AND cashtag IS NOT NULL AND spans IS NOT NULL
    AND isfinite(TRY_CAST(trim(sentiment_score) AS DOUBLE))),
{{term_families}}
