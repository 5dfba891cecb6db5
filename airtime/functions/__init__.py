"""Column -> Column helpers; all are built-in Spark expressions."""
