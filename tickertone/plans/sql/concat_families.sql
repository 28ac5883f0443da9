-- The five families concatenated in family order.
WITH prepared AS ({{prepare_microblog_training_text}})
SELECT seq, lemmas || bigrams || trigrams || bnsynsets || frames AS terms FROM prepared
