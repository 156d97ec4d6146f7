"""Column expressions: calendar parts of epoch times, text normalisation."""
