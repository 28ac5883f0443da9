-- Every term of every family with its gap-free strength rank.
WITH prepared AS ({{prepare_microblog_training_text}}),
totals AS (SELECT count(*) AS n, sum(CAST(round(sentiment_score * 1000) AS HUGEINT)) AS s FROM prepared),
occurrences AS (
  SELECT DISTINCT seq, 'lemmas' AS family, unnest(lemmas) AS term FROM prepared
  UNION SELECT DISTINCT seq, 'bigrams', unnest(bigrams) FROM prepared
  UNION SELECT DISTINCT seq, 'trigrams', unnest(trigrams) FROM prepared
  UNION SELECT DISTINCT seq, 'bnsynsets', unnest(bnsynsets) FROM prepared
  UNION SELECT DISTINCT seq, 'frames', unnest(frames) FROM prepared),
stats AS (
  SELECT o.family, o.term, count(*) AS n_docs, sum(CAST(round(p.sentiment_score * 1000) AS HUGEINT)) AS s_docs
  FROM occurrences o JOIN prepared p USING (seq) GROUP BY o.family, o.term),
scored AS (
  SELECT family, term, CAST(totals.n AS HUGEINT) * s_docs - CAST(n_docs AS HUGEINT) * totals.s AS num,
         2.0 * CAST(CAST(totals.n AS HUGEINT) * s_docs - CAST(n_docs AS HUGEINT) * totals.s AS DOUBLE)
             / (1000.0 * totals.n * totals.n) AS score
  FROM stats, totals)
SELECT family, term, CAST(row_number() OVER (PARTITION BY family ORDER BY abs(num) DESC, term) AS INTEGER) AS rank,
       score
FROM scored
