-- Bigrams and trigrams of the stop-word-free lemmas.
WITH prepared AS ({{prepare_microblog_training_text}})
SELECT seq, bigrams, trigrams FROM prepared
