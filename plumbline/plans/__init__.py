"""Batch jobs that read from a warehouse, run operators and publish to an output directory."""
