-- Lemmas filtered to the table's 1000 strongest lemmas, order and repeats kept.
WITH prepared AS ({{prepare_microblog_training_text}}),
top AS (SELECT term FROM ({{top_terms}}) WHERE family = 'lemmas'),
positioned AS (SELECT seq, unnest(lemmas) AS term, generate_subscripts(lemmas, 1) AS pos FROM prepared),
lists AS (
  SELECT p.seq, list(p.term ORDER BY p.pos) AS lemmas FROM positioned p
  WHERE p.term IN (SELECT term FROM top) GROUP BY p.seq)
SELECT seq, coalesce(lists.lemmas, []::VARCHAR[]) AS lemmas FROM prepared LEFT JOIN lists USING (seq)
