"""Model training and scoring on MLlib: category vocabulary, boosted trees with
validation early stopping, learning curves and cell-level prediction."""
