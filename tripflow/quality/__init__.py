"""Declarative data tests, schema checks, freshness and column profiles."""
