"""Column expressions that use only built-in Spark SQL functions and never fail on malformed input."""
