"""Cross-validated training, hyperparameter search and feature selection with Spark ML."""
