"""Column expressions and small formulas. Nothing in this package triggers a Spark job."""
