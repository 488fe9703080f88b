"""Batch jobs, with one package per subject area.

In each package, ``queries`` contains entry points that take a SparkSession and a directory of Parquet
tables, and ``expected_sql`` contains the equivalent DuckDB queries used by the tests.
"""
