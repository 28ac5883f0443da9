-- The earliest labelled row of each distinct text.
WITH loaded AS (
  SELECT DISTINCT seq, id, cashtag, text, TRY_CAST(trim(sentiment_score) AS DOUBLE) AS sentiment_score
  FROM microblog_train
  WHERE id IS NOT NULL AND cashtag IS NOT NULL AND text IS NOT NULL
    AND isfinite(TRY_CAST(trim(sentiment_score) AS DOUBLE)))
SELECT text, min(seq) AS seq, arg_min(id, seq) AS id, arg_min(cashtag, seq) AS cashtag,
       arg_min(sentiment_score, seq) AS sentiment_score
FROM loaded GROUP BY text
