"""Column expressions and their supporting type rules."""
