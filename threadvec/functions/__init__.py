"""Column expressions: tokenizing, vector arithmetic, JSON payloads."""
