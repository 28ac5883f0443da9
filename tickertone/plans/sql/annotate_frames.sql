-- Frames of each message following its senses.
WITH prepared AS ({{prepare_microblog_training_text}})
SELECT seq, frames FROM prepared
