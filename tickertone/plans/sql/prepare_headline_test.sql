-- Loaded unlabelled headlines with the five term families.
WITH loaded AS (SELECT seq, id, title AS text FROM headline_test WHERE id IS NOT NULL AND title IS NOT NULL),
{{term_families}}
