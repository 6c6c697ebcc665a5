"""Column expressions: number parsing, cleaning predicates, JSON checks and vector arithmetic.

All are built from Spark's own functions, so they stay in the JVM and inside whole-stage codegen.
"""

from larder.functions.json import is_json_container, json_int_field, json_string_field, json_type
from larder.functions.numbers import NUMBER_PATTERN, parse_number
from larder.functions.predicates import (
    any_positive,
    at_most,
    complete,
    non_negative,
    sum_at_most,
    valid_key,
)
from larder.functions.vectors import dot, nearest_slot, scaled_vector, squared_norm

__all__ = [
    "NUMBER_PATTERN",
    "any_positive",
    "at_most",
    "complete",
    "dot",
    "is_json_container",
    "json_int_field",
    "json_string_field",
    "json_type",
    "nearest_slot",
    "non_negative",
    "parse_number",
    "scaled_vector",
    "squared_norm",
    "sum_at_most",
    "valid_key",
]
