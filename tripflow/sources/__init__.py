"""Readers for Parquet and CSV source files and for paginated or key-based web APIs."""
