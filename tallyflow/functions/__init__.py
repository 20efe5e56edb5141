"""Column expressions that use only built-in Spark functions and support both batch and streaming."""
