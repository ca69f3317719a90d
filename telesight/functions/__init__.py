"""Column expressions: ratios, percentages, address parsing and CSV field parsing."""
