"""Helpers for converting JSON keys to column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_BOUNDARY = "(?<=[a-z0-9])(?=[A-Z])"


def snake_case(key: str) -> str:
    """Convert a key to snake case, e.g. ``Trip_Pickup_DateTime`` to ``trip_pickup_date_time``."""
    return re.sub(_WORD_BOUNDARY, "_", key).lower()


def snake_case_column(key: Column) -> Column:
    """Apply the :func:`snake_case` conversion to the values of a column."""
    return F.lower(F.regexp_replace(key, _WORD_BOUNDARY, "_"))
