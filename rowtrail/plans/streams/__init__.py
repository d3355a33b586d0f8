"""Streaming jobs that read a stored log and stop once all available data is processed."""
