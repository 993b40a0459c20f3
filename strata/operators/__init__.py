"""Generic DataFrame operators: cleansing, keys, quality checks and analytic roll-ups."""
