"""Column expressions for the date, text and decision rules."""
