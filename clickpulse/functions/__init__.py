"""Column expressions shared by the jobs.  All are built-in Spark expressions
(JVM-side, inside whole-stage codegen) except ``shortest_double_text``, a small
Arrow-batched helper for report formatting."""

from clickpulse.functions.text import (
    literal_regex,
    split_fields,
    field_at,
    null_if_marker,
    strip_one_trailing,
)
from clickpulse.functions.time import (
    parse_utc,
    ntz_as_utc,
    batch_start,
    ACTION_TIME_FORMAT,
    ACCESS_TIME_FORMAT,
)
from clickpulse.functions.numeric import (
    int_div,
    int_mean,
    is_decimal_text,
    decimal_text,
    digits_to_bigint,
    shortest_double_text,
)

__all__ = [
    "literal_regex", "split_fields", "field_at", "null_if_marker", "strip_one_trailing",
    "parse_utc", "ntz_as_utc", "batch_start", "ACTION_TIME_FORMAT", "ACCESS_TIME_FORMAT",
    "int_div", "int_mean", "is_decimal_text", "decimal_text", "digits_to_bigint",
    "shortest_double_text",
]
