"""Batch jobs that load, build, publish, export and refresh tables."""
