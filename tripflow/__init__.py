"""Batch and streaming ELT for taxi trip data, written with Spark DataFrames."""

__version__ = "0.2.0"
