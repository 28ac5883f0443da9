-- Each token replaced by its dictionary lemma, stop words still present.
WITH loaded AS (
  SELECT DISTINCT seq, text FROM microblog_train
  WHERE id IS NOT NULL AND cashtag IS NOT NULL AND text IS NOT NULL
    AND isfinite(TRY_CAST(trim(sentiment_score) AS DOUBLE))),
tokens AS (SELECT seq, regexp_extract_all(lower(text), '\$?[\p{L}\p{N}]+') AS toks FROM loaded),
positioned AS (SELECT seq, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM tokens),
lemma_of AS (SELECT form, min(lemma) AS lemma FROM lemma_forms WHERE lemma IS NOT NULL GROUP BY form),
lists AS (
  SELECT p.seq, list(coalesce(l.lemma, p.tok) ORDER BY p.pos) AS lemmas
  FROM positioned p LEFT JOIN lemma_of l ON p.tok = l.form GROUP BY p.seq)
SELECT seq, coalesce(lists.lemmas, []::VARCHAR[]) AS lemmas FROM loaded LEFT JOIN lists USING (seq)
