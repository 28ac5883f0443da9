-- Lower-cased word, number and cashtag tokens of each loaded labelled microblog.
SELECT DISTINCT seq, regexp_extract_all(lower(text), '\$?[\p{L}\p{N}]+') AS tokens FROM microblog_train
WHERE id IS NOT NULL AND cashtag IS NOT NULL AND text IS NOT NULL
  AND isfinite(TRY_CAST(trim(sentiment_score) AS DOUBLE))
