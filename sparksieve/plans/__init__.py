"""Predefined queries: functions that take ``(spark, tables_dir)`` and read the tables in ``schemas.TABLES``.

Each ``*_sql`` module provides the equivalent DuckDB SQL, which the tests use as a reference.
"""
