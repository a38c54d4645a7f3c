"""Column expressions: pure built-in Spark functions, no Python UDFs."""
