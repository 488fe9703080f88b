"""Safe casts: a value that cannot be represented in the target type becomes null or fails the job.

The rules are written as SQL strings so that DataFrames and catalog views share one definition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.sql_text import identifier, sql_literal

AMOUNT_TYPE = "decimal(18,3)"
AMOUNT_SUM_TYPE = "decimal(38,3)"

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")

# The only accepted string formats. Spark's built-in casts also allow whitespace, exponents and partial timestamps.
INTEGER_PATTERN = r"-?\d+(\.0+)?"
DECIMAL_PATTERN = r"-?\d+(\.\d+)?"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def is_fractional(type_name: str) -> bool:
    return type_name in FLOATING_TYPES or type_name.startswith("decimal")


def is_number(type_name: str) -> bool:
    return type_name in INTEGER_TYPES or is_fractional(type_name)


def full_match_sql(expr: str, pattern: str) -> str:
    """Build a SQL predicate that checks whether an entire string matches a regular expression."""
    return f"{expr} RLIKE r'\\A{pattern}\\z'"


def _cast_string_sql(expr: str, target_type: str) -> str:
    if target_type in INTEGER_TYPES:
        pattern = INTEGER_PATTERN
        cast_input = f"substring_index({expr}, '.', 1)"
    elif is_fractional(target_type):
        pattern, cast_input = DECIMAL_PATTERN, expr
    elif target_type == "timestamp_ntz":
        pattern, cast_input = TIMESTAMP_PATTERN, expr
    else:
        return f"try_cast({expr} AS {target_type})"
    return f"CASE WHEN {full_match_sql(expr, pattern)} THEN try_cast({cast_input} AS {target_type}) END"


def _double_to_amount_sql(expr: str) -> str:
    # Spark casts double to decimal via a string, which costs more than the entire scan. A typical
    # amount is a whole number of thousandths, and an interval of milliseconds is the only value
    # that Spark casts to a decimal of scale 3 using plain integer arithmetic.
    thousandths = f"rint({expr} * 1000)"
    return (
        f"CASE WHEN abs({expr}) < 1e9 AND {thousandths} / 1000 = {expr} "
        f"THEN cast(INTERVAL '0.001' SECOND * cast({thousandths} AS bigint) AS {AMOUNT_TYPE}) "
        f"ELSE try_cast({expr} AS {AMOUNT_TYPE}) END"
    )


def _try_cast_sql(expr: str, source_type: str, target_type: str) -> str:
    if source_type == "string":
        return _cast_string_sql(expr, target_type)
    if target_type != "string" and is_number(source_type) != is_number(target_type):
        # Spark would reject the plan or interpret the number as seconds.
        return f"cast(NULL AS {target_type})"
    if source_type == "double" and target_type == AMOUNT_TYPE:
        return _double_to_amount_sql(expr)
    if is_fractional(source_type) and target_type in INTEGER_TYPES:
        # Spark would clamp the double 2^63 to the maximum bigint.
        return f"CASE WHEN mod({expr}, 1) = 0 AND {expr} < {2**63} THEN try_cast({expr} AS {target_type}) END"
    return f"try_cast({expr} AS {target_type})"


def cast_sql(
    expr: str, source_type: str, target_type: str, *, strict: bool = False
) -> str:
    """Build SQL that casts ``expr`` from one Spark type to another.

    Integer types accept only whole numbers; decimals are rounded half away from zero. A value that
    cannot be cast becomes null or, if ``strict``, fails the job. NaN is treated as missing in both modes.
    """
    if source_type == target_type:
        return expr
    cast_expr = _try_cast_sql(expr, source_type, target_type)
    if not strict:
        return cast_expr
    is_present = f"{expr} IS NOT NULL" + (
        f" AND NOT isnan({expr})" if source_type in FLOATING_TYPES else ""
    )
    message = f"concat({sql_literal(f'{expr} does not fit {target_type}: ')}, cast({expr} AS string))"
    return (
        f"coalesce({cast_expr}, CASE WHEN {is_present} THEN raise_error({message}) END)"
    )


def cast_column(
    name: str, source_type: str, target_type: str, *, strict: bool = False
) -> Column:
    """Cast the named column using the rules of :func:`cast_sql`."""
    return F.expr(cast_sql(identifier(name), source_type, target_type, strict=strict))


def to_amount(name: str) -> Column:
    """Cast a raw double column to a decimal amount of scale 3, returning null for NaN or on overflow."""
    return cast_column(name, "double", AMOUNT_TYPE)


def sum_amounts(amounts: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are no non-null values."""
    return F.sum(amounts).cast(AMOUNT_SUM_TYPE)


def exact_sum(column: str, result_type: str) -> Column:
    """Sum doubles using their decimal representations, rounding only the total to ``result_type``.

    Returns null if there are no non-null values, or if the sum or any input value overflows.
    """
    as_decimal = F.col(column).try_cast("decimal(38,18)")
    return F.when(
        F.count(as_decimal) == F.count(column),
        F.try_sum(as_decimal).try_cast(result_type),
    )


def wide_sum_to_cents(column: str) -> Column:
    """Sum doubles or numeric strings with up to 36 integer digits to ``decimal(38,2)``, like :func:`exact_sum`.

    No decimal type holds that many digits at a high scale, so integer and fractional parts are summed separately.
    """
    high_scale, low_scale = (
        F.col(column).try_cast(f"decimal(38,{scale})") for scale in (18, 2)
    )
    integer_part = F.coalesce(
        *(
            (value - value % 1).cast("decimal(38,0)")
            for value in (high_scale, low_scale)
        )
    )
    integer_sum = F.try_sum(integer_part)
    fraction_sum = F.sum(F.coalesce(high_scale % 1, low_scale % 1))
    total = F.coalesce(
        (integer_sum.try_cast("decimal(19,0)") + fraction_sum).cast("decimal(38,2)"),
        F.try_add(
            integer_sum.try_cast("decimal(38,2)"), fraction_sum.cast("decimal(38,2)")
        ),
    )
    return F.when(F.count(integer_part) == F.count(column), total)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return F.when(F.abs(value) < float("inf"), value)


def common_type(type_names: Iterable[str]) -> str:
    """Return the common supertype of the given types, falling back to string."""
    names = set(type_names) - {"void"}
    if len(names) == 1:
        return names.pop()
    if names and names <= set(INTEGER_TYPES):
        return max(names, key=INTEGER_TYPES.index)
    if names and all(map(is_number, names)):
        return "double"
    return "string"
