"""Column expressions used throughout the engine (all built-in Spark SQL)."""
