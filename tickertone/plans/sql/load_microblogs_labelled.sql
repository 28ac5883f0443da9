-- Labelled microblogs: complete rows with a finite label, one per seq.
SELECT DISTINCT seq, id, cashtag, text, sentiment_score
FROM (SELECT seq, id, cashtag, text, TRY_CAST(trim(sentiment_score) AS DOUBLE) AS sentiment_score
      FROM microblog_train)
WHERE id IS NOT NULL AND cashtag IS NOT NULL AND text IS NOT NULL
  AND sentiment_score IS NOT NULL AND isfinite(sentiment_score)
