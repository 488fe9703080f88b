"""Data quality tests and audits for the raw tables and the warehouse."""
