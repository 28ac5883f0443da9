-- Loaded unlabelled microblogs with the five term families.
WITH loaded AS (
  SELECT seq, id, cashtag, text FROM microblog_test
  WHERE id IS NOT NULL AND cashtag IS NOT NULL AND text IS NOT NULL),
{{term_families}}
