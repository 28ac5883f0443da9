-- Loaded labelled microblogs with the three lexical families.
WITH prepared AS ({{prepare_microblog_training_text}})
SELECT seq, id, cashtag, text, sentiment_score, lemmas, bigrams, trigrams FROM prepared
