"""Column expressions for parsing, text normalization, dates and exact arithmetic."""
