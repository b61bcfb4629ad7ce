"""Column expressions: key clean-up and row-wise scoring."""
