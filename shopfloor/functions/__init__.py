"""Column helpers whose meaning differs from Spark's defaults, and
distributed consecutive numbering."""
