-- Rows each whole-message loader drops or merges, per corpus and first broken rule.
WITH mt AS (
  SELECT seq, CASE
    WHEN id IS NULL THEN 'missing_id'
    WHEN cashtag IS NULL THEN 'missing_cashtag'
    WHEN text IS NULL THEN 'missing_text'
    WHEN sentiment_score IS NULL THEN 'missing_label'
    WHEN NOT coalesce(isfinite(TRY_CAST(trim(sentiment_score) AS DOUBLE)), false) THEN 'bad_label'
  END AS reason FROM microblog_train),
mt_seq AS (SELECT seq, any_value(reason) AS reason, count(*) AS copies FROM mt GROUP BY seq),
rows_all AS (
  SELECT 'microblog_train' AS corpus, reason, 1 AS n FROM mt_seq WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'microblog_train', 'repeated_delivery', copies - 1 FROM mt_seq
  UNION ALL
  SELECT 'microblog_test', CASE
    WHEN id IS NULL THEN 'missing_id' WHEN cashtag IS NULL THEN 'missing_cashtag'
    WHEN text IS NULL THEN 'missing_text' END, 1 FROM microblog_test
  UNION ALL
  SELECT 'headline_train', CASE
    WHEN id IS NULL THEN 'missing_id' WHEN title IS NULL THEN 'missing_text'
    WHEN sentiment IS NULL THEN 'missing_label' WHEN NOT isfinite(sentiment) THEN 'bad_label' END, 1
  FROM headline_train
  UNION ALL
  SELECT 'headline_test', CASE WHEN id IS NULL THEN 'missing_id' WHEN title IS NULL THEN 'missing_text' END, 1
  FROM headline_test)
SELECT corpus, reason, CAST(sum(n) AS BIGINT) AS rows FROM rows_all
WHERE reason IS NOT NULL GROUP BY corpus, reason HAVING sum(n) > 0
