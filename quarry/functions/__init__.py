"""Column expressions made only of Spark built-ins, so they stay in generated code."""
