-- Ten-fold weighted cosine of predicting +1 on each labelled corpus.
WITH text_mode AS (
  SELECT DISTINCT seq, TRY_CAST(trim(sentiment_score) AS DOUBLE) AS y FROM microblog_train
  WHERE id IS NOT NULL AND cashtag IS NOT NULL AND text IS NOT NULL
    AND isfinite(TRY_CAST(trim(sentiment_score) AS DOUBLE))),
span_mode AS (
  SELECT DISTINCT seq, TRY_CAST(trim(sentiment_score) AS DOUBLE) AS y FROM microblog_train
  WHERE id IS NOT NULL AND cashtag IS NOT NULL AND spans IS NOT NULL
    AND isfinite(TRY_CAST(trim(sentiment_score) AS DOUBLE))),
headline AS (
  SELECT seq, sentiment AS y FROM headline_train
  WHERE id IS NOT NULL AND title IS NOT NULL AND sentiment IS NOT NULL AND isfinite(sentiment)),
allrows AS (
  SELECT 'microblog_text' AS corpus, seq, y FROM text_mode
  UNION ALL SELECT 'microblog_spans', seq, y FROM span_mode
  UNION ALL SELECT 'headline', seq, y FROM headline),
indexed AS (
  SELECT corpus, y, row_number() OVER (PARTITION BY corpus ORDER BY seq) - 1 AS idx,
         count(*) OVER (PARTITION BY corpus) AS n FROM allrows),
folds AS (SELECT corpus, y, idx // (n // 10) AS fold FROM indexed WHERE idx < 10 * (n // 10)),
per_fold AS (
  SELECT corpus, fold,
         CASE WHEN sum(y * y) > 0 THEN sum(y) / (sqrt(sum(y * y)) * sqrt(count(*))) END AS score
  FROM folds GROUP BY corpus, fold)
SELECT corpus, CASE WHEN count(score) = 10 THEN sum(score) / 10 END AS score FROM per_fold GROUP BY corpus
