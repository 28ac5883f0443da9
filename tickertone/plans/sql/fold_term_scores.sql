-- Term scores of each fold's training rows (all rows outside the fold, tail included), computed per fold.
WITH prepared AS ({{prepare_microblog_training_text}}),
indexed AS (
  SELECT *, row_number() OVER (ORDER BY seq) - 1 AS idx, count(*) OVER () AS n_all FROM prepared),
folded AS (
  SELECT seq, CAST(round(sentiment_score * 1000) AS HUGEINT) AS y, lemmas, bigrams, trigrams, bnsynsets, frames,
         CASE WHEN idx < 10 * (n_all // 10) THEN idx // (n_all // 10) ELSE -1 END AS fold
  FROM indexed),
occurrences AS (
  SELECT DISTINCT seq, 'lemmas' AS family, unnest(lemmas) AS term FROM folded
  UNION SELECT DISTINCT seq, 'bigrams', unnest(bigrams) FROM folded
  UNION SELECT DISTINCT seq, 'trigrams', unnest(trigrams) FROM folded
  UNION SELECT DISTINCT seq, 'bnsynsets', unnest(bnsynsets) FROM folded
  UNION SELECT DISTINCT seq, 'frames', unnest(frames) FROM folded),
folds AS (SELECT CAST(range AS INTEGER) AS f FROM range(10)),
totals AS (SELECT f, count(*) AS n, sum(y) AS s FROM folds, folded WHERE fold <> f GROUP BY f),
stats AS (
  SELECT folds.f, o.family, o.term, count(*) AS n_docs, sum(r.y) AS s_docs
  FROM folds, occurrences o JOIN folded r USING (seq) WHERE r.fold <> folds.f GROUP BY folds.f, o.family, o.term)
SELECT stats.f AS fold, family, term, n_docs, CAST(s_docs AS DOUBLE) / 1000 AS label_sum,
       2.0 * CAST(CAST(totals.n AS HUGEINT) * s_docs - CAST(n_docs AS HUGEINT) * totals.s AS DOUBLE)
           / (1000.0 * totals.n * totals.n) AS score
FROM stats JOIN totals USING (f)
