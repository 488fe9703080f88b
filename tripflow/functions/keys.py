"""Identifiers and labels derived from column values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for nulls in a surrogate key. IDs already stored in other systems depend on this value.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the column values, cast to strings and joined with hyphens."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_KEY_PLACEHOLDER))
        for name in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


def digest(*values: Column | str) -> Column:
    """Hash free-form values into a 32-character ID. Delimiters within the values cannot cause collisions."""
    parts = [
        (F.col(value) if isinstance(value, str) else value).cast("string")
        for value in values
    ]
    return F.md5(F.to_json(F.array(*parts)))


def map_codes(code: Column, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, returning null for unmapped codes."""
    return F.coalesce(
        *(F.when(code == known_code, label) for known_code, label in labels.items()),
        F.lit(None),
    )
