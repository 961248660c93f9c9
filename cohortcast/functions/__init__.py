"""Column expressions shared by the operators; all of them are native Spark expressions."""
