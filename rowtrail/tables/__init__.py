"""Versioned tables, and the merge operations that maintain history and mirror tables."""
