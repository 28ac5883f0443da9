-- Five term families of the rows of a preceding CTE named loaded (columns seq, text, ...).
tokens AS (
  SELECT seq, regexp_extract_all(lower(text), '\$?[\p{L}\p{N}]+') AS toks FROM loaded),
positioned AS (
  SELECT seq, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM tokens),
lemma_of AS (SELECT form, min(lemma) AS lemma FROM lemma_forms WHERE lemma IS NOT NULL GROUP BY form),
kept AS (
  SELECT p.seq, p.pos, coalesce(l.lemma, p.tok) AS lemma
  FROM positioned p LEFT JOIN lemma_of l ON p.tok = l.form
  WHERE coalesce(l.lemma, p.tok) NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)),
lemma_lists AS (SELECT seq, list(lemma ORDER BY pos) AS lemmas FROM kept GROUP BY seq),
lexical AS (
  SELECT l.*, coalesce(ll.lemmas, []::VARCHAR[]) AS lemmas FROM loaded l LEFT JOIN lemma_lists ll USING (seq)),
grams AS (
  SELECT *,
         list_transform(range(1, len(lemmas)), lambda i: lemmas[i] || ' ' || lemmas[i + 1]) AS bigrams,
         list_transform(range(1, len(lemmas) - 1), lambda i: lemmas[i] || ' ' || lemmas[i + 1] || ' ' || lemmas[i + 2]) AS trigrams
  FROM lexical),
candidates AS (
  SELECT seq, unnest(lemmas) AS term, 2 * generate_subscripts(lemmas, 1) - 1 AS cpos FROM grams
  UNION ALL
  SELECT seq, unnest(bigrams) AS term, 2 * generate_subscripts(bigrams, 1) AS cpos FROM grams),
best_sense AS (
  SELECT term, first(synset ORDER BY sense_rank, synset) AS synset FROM sense_lexicon
  WHERE term IS NOT NULL AND synset IS NOT NULL GROUP BY term),
sense_lists AS (
  SELECT c.seq, list(b.synset ORDER BY c.cpos) AS bnsynsets
  FROM candidates c JOIN best_sense b ON c.term = b.term GROUP BY c.seq),
with_senses AS (
  SELECT g.*, coalesce(s.bnsynsets, []::VARCHAR[]) AS bnsynsets FROM grams g LEFT JOIN sense_lists s USING (seq)),
frame_sets AS (
  SELECT synset, list(DISTINCT frame ORDER BY frame) AS frames FROM frame_lexicon
  WHERE synset IS NOT NULL AND frame IS NOT NULL GROUP BY synset),
sense_positions AS (
  SELECT seq, unnest(bnsynsets) AS synset, generate_subscripts(bnsynsets, 1) AS spos FROM with_senses),
frame_lists AS (
  SELECT p.seq, flatten(list(f.frames ORDER BY p.spos)) AS frames
  FROM sense_positions p JOIN frame_sets f ON p.synset = f.synset GROUP BY p.seq)
SELECT w.*, coalesce(fl.frames, []::VARCHAR[]) AS frames
FROM with_senses w LEFT JOIN frame_lists fl USING (seq)
