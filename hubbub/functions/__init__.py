"""Column expressions for chat text, UTC time and the JSON wire format, using only built-in Spark functions."""
