"""Structured Streaming jobs that keep profiles current and raise alerts as rows or files arrive."""
