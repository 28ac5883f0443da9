-- Unlabelled headlines: title as text.
SELECT seq, id, title AS text FROM headline_test WHERE id IS NOT NULL AND title IS NOT NULL
