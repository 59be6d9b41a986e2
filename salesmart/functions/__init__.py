"""Column expressions: safe casts, money, dates, text and distances."""
