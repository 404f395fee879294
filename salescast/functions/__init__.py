"""Column expressions: calendar parts, error metrics and feature transforms."""
