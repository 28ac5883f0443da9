-- Prepared labelled microblogs projected to message records.
WITH prepared AS ({{prepare_microblog_training_text}})
SELECT seq, id, text, frames, sentiment_score FROM prepared
