-- Ten strongest positive and negative lemmas of the prepared labelled headlines.
WITH prepared AS ({{prepare_headline_training}}),
totals AS (SELECT count(*) AS n, sum(CAST(round(sentiment_score * 1000) AS HUGEINT)) AS s FROM prepared),
occurrences AS (SELECT DISTINCT seq, unnest(lemmas) AS term FROM prepared),
stats AS (
  SELECT o.term, count(*) AS n_docs, sum(CAST(round(p.sentiment_score * 1000) AS HUGEINT)) AS s_docs
  FROM occurrences o JOIN prepared p USING (seq) GROUP BY o.term),
scored AS (
  SELECT term, CAST(totals.n AS HUGEINT) * s_docs - CAST(n_docs AS HUGEINT) * totals.s AS num,
         2.0 * CAST(CAST(totals.n AS HUGEINT) * s_docs - CAST(n_docs AS HUGEINT) * totals.s AS DOUBLE)
             / (1000.0 * totals.n * totals.n) AS score
  FROM stats, totals),
pos AS (SELECT 'positive' AS polarity, term, score, num FROM scored WHERE num >= 0 ORDER BY num DESC, term LIMIT 10),
neg AS (SELECT 'negative' AS polarity, term, score, num FROM scored WHERE num <= 0 ORDER BY num ASC, term LIMIT 10)
SELECT polarity, CAST(row_number() OVER (PARTITION BY polarity ORDER BY abs(num) DESC, term) AS INTEGER) AS rank,
       term, score
FROM (SELECT * FROM pos UNION ALL SELECT * FROM neg)
