"""Data sources and staging: topics, the schema registry, stream replays and shared storage."""
