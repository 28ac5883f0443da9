-- Lemmas after stop-word removal.
WITH prepared AS ({{prepare_microblog_training_text}})
SELECT seq, lemmas FROM prepared
