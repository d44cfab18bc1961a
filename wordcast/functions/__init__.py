"""Column expressions and small helpers that run on executors."""
