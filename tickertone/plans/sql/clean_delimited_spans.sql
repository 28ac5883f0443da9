-- Each literal ';$;' replaced by one space.
SELECT seq, replace(spans, ';$;', ' ') AS text FROM microblog_test
