"""Exact integer and decimal arithmetic on columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Precision used for exact decimal text arithmetic (quarter steps and cents fit).
DECIMAL_TYPE = "decimal(38,12)"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column | str, b: Column | str) -> Column:
    """Integer division truncating toward zero; NULL when ``b`` is 0 or NULL."""
    a, b = _col(a), _col(b)
    return F.when(b != 0, F.call_function("div", a, b))


def int_mean(c: Column | str) -> Column:
    """Aggregate: integer mean of the non-NULL values, truncated toward zero.

    ``sum`` and ``count`` are both partially aggregated map-side, so the mean of
    a huge group never gathers its values in one place.
    """
    c = _col(c)
    return int_div(F.sum(c), F.count(c))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number such as ``-2.25`` or ``3``."""
    return F.coalesce(_col(c).rlike(_DECIMAL_PATTERN), F.lit(False))


def decimal_text(c: Column | str) -> Column:
    """Shortest plain text of a decimal: no exponent, no trailing zeros, no bare point."""
    s = _col(c).cast(DECIMAL_TYPE).cast("string")
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+\z", "$1")
    s = F.regexp_replace(s, r"\.\z", "")
    return F.when(s == "-0", F.lit("0")).otherwise(s)


def exact_sums(rows: DataFrame, keys: Sequence[str], number: str, total: str) -> DataFrame:
    """The exact sum of ``number`` for each key, as terms such as ``25E-2 3E10`` for :func:`sum_of_terms`.

    Each finite number counts as its decimal text.  Numbers of like size are added as
    whole multiples of a power of ten, which decimals hold exactly; few such sums, and
    at most 65, are left for a key.
    """
    text = F.col(number).cast("string")
    digits, exponent = F.substring_index(text, "E", 1), F.when(text.contains("E"), F.substring_index(text, "E", -1).cast("int")).otherwise(0)
    last = exponent - F.when(digits.contains("."), F.length(F.substring_index(digits, ".", -1))).otherwise(0)
    power = F.floor(last / 10).cast("int") * 10
    units = F.replace(digits, F.lit("."), F.lit("")).cast("decimal(20,0)") * F.pow(F.lit(10.0), last - power).cast("decimal(10,0)")
    alike = rows.select(*keys, power.alias("_power"), units.alias("_units")).groupBy(*keys, "_power").agg(F.sum("_units").alias("_units"))
    term = F.concat(F.col("_units").cast("string"), F.lit("E"), F.col("_power").cast("string"))
    return alike.groupBy(*keys).agg(F.concat_ws(" ", F.collect_list(term)).alias(total))


@F.pandas_udf(T.StringType())
def sum_of_terms(terms: pd.Series) -> pd.Series:
    """Exact sum of decimal texts with spaces between them, as the shortest plain text.

    For values that are already one per key: decimal columns hold 38 digits only.
    """
    from decimal import Decimal, localcontext

    def add(text: str | None) -> str | None:
        if text is None:
            return None
        with localcontext() as exact:
            # Doubles span 632 decimal places.
            exact.prec = len(text) + 700
            total = format(sum(map(Decimal, text.split())), "f")
        total = total.rstrip("0").rstrip(".") if "." in total else total
        return "0" if total in ("-0", "") else total

    return pd.Series([add(x) for x in terms], dtype=object)


def digits_to_bigint(c: Column | str) -> Column:
    """BIGINT of a run of ASCII digits; NULL for anything else or on overflow."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


@F.pandas_udf(T.StringType())
def shortest_double_text(x: pd.Series) -> pd.Series:
    """Shortest decimal text that reads back as the same double, never with an exponent."""
    return x.map(lambda v: None if pd.isna(v) else np.format_float_positional(v, unique=True, trim="-"))
