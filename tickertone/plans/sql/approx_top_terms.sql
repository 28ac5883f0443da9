-- The 1000 strongest lemmas (exact scores).
SELECT term, score FROM ({{top_terms}}) WHERE family = 'lemmas'
