-- IDF of every bucket over the prepared labelled microblogs.
WITH prepared AS ({{prepare_microblog_training_text}}),
n AS (SELECT count(*) AS n FROM prepared),
present AS (SELECT bucket, count(DISTINCT seq) AS df FROM ({{selected_buckets}}) GROUP BY bucket)
SELECT CAST(r.range AS INTEGER) AS bucket, CAST(coalesce(p.df, 0) AS BIGINT) AS df,
       ln((n.n + 1.0) / (coalesce(p.df, 0) + 1.0)) AS idf
FROM range(10000) r LEFT JOIN present p ON p.bucket = r.range, n
