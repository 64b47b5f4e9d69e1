"""Column-expression helpers: periods, tier folds, number and text parsing."""
