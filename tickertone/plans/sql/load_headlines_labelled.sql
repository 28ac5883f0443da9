-- Labelled headlines: title as text, sentiment as label, complete rows only.
SELECT seq, id, title AS text, sentiment AS sentiment_score FROM headline_train
WHERE id IS NOT NULL AND title IS NOT NULL AND sentiment IS NOT NULL AND isfinite(sentiment)
