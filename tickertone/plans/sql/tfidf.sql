-- Bucket counts weighted by IDF fitted on the same table.
WITH tf AS ({{hashed_tf}}), idf AS ({{idf_weights}})
SELECT tf.seq, tf.bucket, tf.count * idf.idf AS value FROM tf JOIN idf USING (bucket)
