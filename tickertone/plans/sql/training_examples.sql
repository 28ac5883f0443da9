-- Label and sparse TF-IDF vector of every prepared labelled microblog.
WITH prepared AS ({{prepare_microblog_training_text}}),
weighted AS ({{tfidf}}),
vectors AS (
  SELECT seq, list(bucket ORDER BY bucket) AS indices, list(value ORDER BY bucket) AS "values"
  FROM weighted GROUP BY seq)
SELECT p.seq, p.sentiment_score AS label, coalesce(v.indices, []::INTEGER[]) AS indices,
       coalesce(v."values", []::DOUBLE[]) AS "values"
FROM prepared p LEFT JOIN vectors v USING (seq)
