-- Rows, label sum and mean of each labelled corpus as loaded.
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
  WHERE id IS NOT NULL AND title IS NOT NULL AND sentiment IS NOT NULL AND isfinite(sentiment))
SELECT 'microblog_text' AS corpus, count(*) AS rows, round(sum(y), 3) AS label_sum, sum(y) / count(*) AS label_mean FROM text_mode
UNION ALL
SELECT 'microblog_spans', count(*), round(sum(y), 3), sum(y) / count(*) FROM span_mode
UNION ALL
SELECT 'headline', count(*), round(sum(y), 3), sum(y) / count(*) FROM headline
