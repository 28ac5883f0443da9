-- Textual label parsed after trimming blanks; null unless a finite number.
SELECT seq, sentiment_score AS raw_score,
       CASE WHEN isfinite(TRY_CAST(trim(sentiment_score) AS DOUBLE))
            THEN TRY_CAST(trim(sentiment_score) AS DOUBLE) END AS sentiment_score
FROM microblog_train
