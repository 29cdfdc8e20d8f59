"""Column expressions shared by the operators, built from Spark SQL functions."""
