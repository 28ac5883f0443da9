-- Loaded labelled microblogs with senses and frames.
WITH prepared AS ({{prepare_microblog_training_text}})
SELECT seq, id, cashtag, text, sentiment_score, bnsynsets, frames FROM prepared
