"""Training and inference for models on tabular data."""
