"""Column expressions: lenient number and date conversion, case-insensitive matching."""
