"""Idempotent batch jobs that load input data into persistent tables."""
