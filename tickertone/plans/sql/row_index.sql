-- Loaded labelled microblogs numbered from 0 in seq order.
WITH loaded AS (
  SELECT DISTINCT seq FROM microblog_train
  WHERE id IS NOT NULL AND cashtag IS NOT NULL AND text IS NOT NULL
    AND isfinite(TRY_CAST(trim(sentiment_score) AS DOUBLE)))
SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS idx FROM loaded
