-- Ten unshuffled folds of floor(N / 10) rows; the remainder is fold -1.
WITH loaded AS (
  SELECT DISTINCT seq FROM microblog_train
  WHERE id IS NOT NULL AND cashtag IS NOT NULL AND text IS NOT NULL
    AND isfinite(TRY_CAST(trim(sentiment_score) AS DOUBLE))),
indexed AS (SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS idx, count(*) OVER () AS n FROM loaded)
SELECT seq, idx,
       CAST(CASE WHEN idx < 10 * (n // 10) THEN idx // (n // 10) ELSE -1 END AS INTEGER) AS fold
FROM indexed
