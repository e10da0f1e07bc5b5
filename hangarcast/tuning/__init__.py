"""Training batches: hyperparameter search, trial execution, and model selection and promotion."""
