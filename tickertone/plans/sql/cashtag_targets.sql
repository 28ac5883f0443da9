-- Distinct upper-cased stock symbols per loaded labelled microblog.  Without lookaround, every separator
-- other than '$' is doubled so that adjacent mentions can each use one as their boundary.
WITH loaded AS (
  SELECT DISTINCT seq, text FROM microblog_train
  WHERE id IS NOT NULL AND cashtag IS NOT NULL AND text IS NOT NULL
    AND isfinite(TRY_CAST(trim(sentiment_score) AS DOUBLE))),
spaced AS (SELECT seq, regexp_replace(text, '([^\p{L}\p{N}$])', '\1\1', 'g') AS t FROM loaded),
mentions AS (
  SELECT seq, unnest(regexp_extract_all(t, '(^|[^\p{L}\p{N}])\$([A-Za-z]{1,6})([^\p{L}\p{N}]|$)', 2)) AS sym
  FROM spaced)
SELECT DISTINCT seq, '$' || upper(sym) AS target FROM mentions
