-- Text without '&' and ':'.
WITH loaded AS (
  SELECT DISTINCT seq, text FROM microblog_train
  WHERE id IS NOT NULL AND cashtag IS NOT NULL AND text IS NOT NULL
    AND isfinite(TRY_CAST(trim(sentiment_score) AS DOUBLE)))
SELECT seq, text, replace(replace(text, '&', ''), ':', '') AS clean_text FROM loaded
