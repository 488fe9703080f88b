"""Load source CSV and Parquet files into raw tables and databases."""
