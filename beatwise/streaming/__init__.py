"""Structured Streaming jobs over arriving revision, feed and victim files."""
