-- Unlabelled microblogs' families filtered to the labelled table's top terms, concatenated in family order.
WITH test AS ({{prepare_microblog_test_text}}),
top AS ({{top_terms}}),
occurrences AS (
  SELECT seq, 1 AS fo, 'lemmas' AS family, unnest(lemmas) AS term, generate_subscripts(lemmas, 1) AS pos FROM test
  UNION ALL SELECT seq, 2, 'bigrams', unnest(bigrams), generate_subscripts(bigrams, 1) FROM test
  UNION ALL SELECT seq, 3, 'trigrams', unnest(trigrams), generate_subscripts(trigrams, 1) FROM test
  UNION ALL SELECT seq, 4, 'bnsynsets', unnest(bnsynsets), generate_subscripts(bnsynsets, 1) FROM test
  UNION ALL SELECT seq, 5, 'frames', unnest(frames), generate_subscripts(frames, 1) FROM test),
lists AS (
  SELECT o.seq, list(o.term ORDER BY o.fo, o.pos) AS terms
  FROM occurrences o JOIN top t ON o.family = t.family AND o.term = t.term GROUP BY o.seq)
SELECT test.seq, coalesce(lists.terms, []::VARCHAR[]) AS terms FROM test LEFT JOIN lists USING (seq)
