"""Column expressions shared by the operators: text cleaning, numeral and
money parsing, timestamp layouts, guarded arithmetic and category names."""
