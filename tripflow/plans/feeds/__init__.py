"""Ingest trips and books from JSON APIs."""
