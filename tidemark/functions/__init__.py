"""Column expressions shared by the jobs; all are native Spark expressions."""
