"""Structured Streaming jobs: dumps and counts of tables that grow."""
