"""Profiling operators: plain functions that take any DataFrame and return a DataFrame."""
