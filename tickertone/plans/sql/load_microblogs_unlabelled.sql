-- Unlabelled microblogs: rows with id, cashtag and text.
SELECT seq, id, cashtag, text FROM microblog_test
WHERE id IS NOT NULL AND cashtag IS NOT NULL AND text IS NOT NULL
