"""Column expressions: safe ratios, box-score cells, scoreboard codes, HTML pieces."""
