"""Column expressions composed of Spark built-in functions, with no claims-specific logic."""
