-- Distinct terms of each family of the prepared labelled microblogs.
WITH prepared AS ({{prepare_microblog_training_text}})
SELECT DISTINCT 'lemmas' AS family, unnest(lemmas) AS term FROM prepared
UNION SELECT DISTINCT 'bigrams', unnest(bigrams) FROM prepared
UNION SELECT DISTINCT 'trigrams', unnest(trigrams) FROM prepared
UNION SELECT DISTINCT 'bnsynsets', unnest(bnsynsets) FROM prepared
UNION SELECT DISTINCT 'frames', unnest(frames) FROM prepared
