"""Column expressions and row-wise transforms that do not require a shuffle."""
