-- Ten strongest positive and negative lemmas of the loaded labelled microblogs.
WITH loaded AS (
  SELECT DISTINCT seq, text, TRY_CAST(trim(sentiment_score) AS DOUBLE) AS y FROM microblog_train
  WHERE id IS NOT NULL AND cashtag IS NOT NULL AND text IS NOT NULL
    AND isfinite(TRY_CAST(trim(sentiment_score) AS DOUBLE))),
tokens AS (
  SELECT seq, unnest(regexp_extract_all(lower(text), '\$?[\p{L}\p{N}]+')) AS token FROM loaded),
lemmas AS (
  SELECT DISTINCT t.seq, coalesce(f.lemma, t.token) AS term
  FROM tokens t LEFT JOIN (SELECT form, min(lemma) AS lemma FROM lemma_forms GROUP BY form) f
    ON t.token = f.form),
kept AS (SELECT * FROM lemmas WHERE term NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)),
totals AS (SELECT count(*) AS n, sum(CAST(round(y * 1000) AS HUGEINT)) AS s FROM loaded),
stats AS (
  SELECT k.term, count(*) AS n_docs, sum(CAST(round(l.y * 1000) AS HUGEINT)) AS s_docs
  FROM kept k JOIN loaded l USING (seq) GROUP BY k.term),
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
