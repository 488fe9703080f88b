"""Analytical queries on raw trips, the fact table and the revenue mart."""
