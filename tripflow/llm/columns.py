"""Column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.sql_text import identifier

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return F.array_remove(F.split(text_or_empty(text), _WHITESPACE_PATTERN), "")


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is no ``://``."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if there is no ``://``."""
    return F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, staying exact for values beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Otherwise, Spark re-evaluates an expression referenced in a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def pack_passthrough_columns(df: DataFrame, excluded_columns: Iterable[str]) -> Column:
    """Pack all but ``excluded_columns`` into a ``row`` struct to avoid name collisions with intermediate columns."""
    excluded_names = {name.lower() for name in excluded_columns}
    return F.struct(
        *(identifier(name) for name in df.columns if name.lower() not in excluded_names)
    ).alias("row")
