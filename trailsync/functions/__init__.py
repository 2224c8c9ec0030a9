"""Column expressions: SQL-text cleaning, zone-free time handling, page-number checks."""
