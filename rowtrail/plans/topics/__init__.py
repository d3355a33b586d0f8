"""Batch jobs and reports on raw topics."""
