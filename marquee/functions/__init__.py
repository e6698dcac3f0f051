"""Column expressions for wall-clock time, money and text."""
