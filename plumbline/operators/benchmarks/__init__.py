"""Benchmark performance, composition, fundamentals, attribution and data quality."""
