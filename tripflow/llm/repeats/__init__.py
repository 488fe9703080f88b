"""Removal of repeated passages. ``removal.remove_repeats`` is the entry point."""
