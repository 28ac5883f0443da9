-- Selected-term occurrences per message and hash bucket.
SELECT seq, bucket, CAST(count(*) AS DOUBLE) AS count FROM ({{selected_buckets}}) GROUP BY seq, bucket
