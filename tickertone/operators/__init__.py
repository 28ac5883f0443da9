"""Table operators: text families, semantics, ranking, features, folds, evaluation and learners."""
