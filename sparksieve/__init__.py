"""Load, clean, link and deduplicate data with Spark DataFrames and Structured Streaming."""

__version__ = "0.1.0"
