-- Senses of each message in text order.
WITH prepared AS ({{prepare_microblog_training_text}})
SELECT seq, bnsynsets FROM prepared
