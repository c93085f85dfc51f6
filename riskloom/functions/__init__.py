"""Column expressions, and the array formulas that define the history features."""
