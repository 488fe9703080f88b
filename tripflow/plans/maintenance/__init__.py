"""Manage the storage layout of trip tables and apply reissued files to them."""
