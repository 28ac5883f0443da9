-- Every occurrence of a selected term in the prepared labelled microblogs, with its hash bucket
-- (Java string hash over code units, modulo 10000, non-negative).
WITH prepared AS ({{prepare_microblog_training_text}}),
top AS ({{top_terms}}),
occurrences AS (
  SELECT seq, 'lemmas' AS family, unnest(lemmas) AS term FROM prepared
  UNION ALL SELECT seq, 'bigrams', unnest(bigrams) FROM prepared
  UNION ALL SELECT seq, 'trigrams', unnest(trigrams) FROM prepared
  UNION ALL SELECT seq, 'bnsynsets', unnest(bnsynsets) FROM prepared
  UNION ALL SELECT seq, 'frames', unnest(frames) FROM prepared),
selected AS (
  SELECT o.seq, o.term FROM occurrences o JOIN top t ON o.family = t.family AND o.term = t.term),
hashed AS (
  SELECT seq, list_reduce(list_transform(string_split(term, ''), lambda c: CAST(unicode(c) AS BIGINT)),
                          lambda acc, u: (acc * 31 + u) % 4294967296, CAST(0 AS BIGINT)) AS h
  FROM selected)
SELECT seq, CAST((((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 10000) + 10000) % 10000 AS INTEGER) AS bucket
FROM hashed
