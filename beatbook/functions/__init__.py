"""Column expressions that use only Spark built-in functions, with no per-row Python execution."""
