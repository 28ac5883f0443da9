-- Span fragments joined by single spaces, one row per seq.
SELECT DISTINCT seq, array_to_string(spans, ' ') AS text FROM microblog_train
