"""Column expressions: text, calendar, numeric rules and error metrics."""
