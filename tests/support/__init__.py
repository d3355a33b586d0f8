"""Brute-force reference implementations and small test inputs for validating the library."""
