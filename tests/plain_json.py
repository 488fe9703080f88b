"""Pure-Python JSON parsing, used as a reference implementation for the Spark code."""

import json
import re
from datetime import datetime


def parse(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def parse_timestamp(value):
    if not isinstance(value, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", value, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(value)
    except ValueError:
        return None


def coerce_value(value, type_name):
    if type_name == "timestamp_ntz":
        return parse_timestamp(value)
    if type_name == "double":
        return float(value) if type(value) in (int, float) else None
    if type_name == "bigint":
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    return value if type(value) is {"string": str, "boolean": bool}[type_name] else None


def get_list(node, key):
    value = node.get(key) if isinstance(node, dict) else None
    return value if isinstance(value, list) else []


def get_object(node, key):
    return node[key] if isinstance(node.get(key), dict) else {}


def iter_scalars(node, table_path=(), positions=(), field_path=()):
    """Yield (enclosing array path, array positions, field path within the row, value) for each non-null scalar."""
    if isinstance(node, dict):
        for key, value in node.items():
            yield from iter_scalars(value, table_path, positions, (*field_path, key))
    elif isinstance(node, list):
        for position, value in enumerate(node):
            yield from iter_scalars(
                value, (*table_path, *field_path), (*positions, position)
            )
    elif node is not None:
        yield table_path, positions, field_path, node
