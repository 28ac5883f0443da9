-- Loaded unlabelled microblogs in span mode with the five term families.
WITH loaded AS (
  SELECT seq, id, cashtag, replace(spans, ';$;', ' ') AS text FROM microblog_test
  WHERE id IS NOT NULL AND cashtag IS NOT NULL AND spans IS NOT NULL),
{{term_families}}
