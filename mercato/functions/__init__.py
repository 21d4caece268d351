"""Column functions: report text formats built from Spark expressions."""
