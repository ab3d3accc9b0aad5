"""Column expressions for normalized text matching and strict parsing of numbers, dates and CSV."""
