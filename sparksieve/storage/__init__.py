"""Parquet storage on the shared file system for intermediate results and the tables that jobs maintain."""
