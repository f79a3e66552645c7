"""Joins and set operations with the semantics the log jobs need.

Spark's own ``join`` covers inner, left and right joins directly.  The helpers
here add the cases with a twist: NULL-safe subtraction that keeps duplicates,
membership flags that cannot multiply rows, and cogroup with empty (not NULL)
lists for a missing side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_membership(df: DataFrame, lookup: DataFrame, key: str, flag_col: str,
                    lookup_key: str | None = None, lookup_unique: bool = False) -> DataFrame:
    """Add ``flag_col`` = whether ``df[key]`` occurs in ``lookup``.

    The lookup keys are made distinct first, so repeated lookup entries cannot
    multiply rows; pass ``lookup_unique=True`` when the lookup is known to hold
    each key once, which saves that shuffle.  Spark broadcasts the lookup only when its estimated size is
    under ``spark.sql.autoBroadcastJoinThreshold``; beyond that it shuffles
    both sides, and adaptive execution splits a hot key.
    """
    lk = lookup_key or key
    keys = lookup.select(F.col(lk).alias(key)).where(F.col(key).isNotNull())
    if not lookup_unique:
        keys = keys.distinct()
    keys = keys.withColumn("_hit", F.lit(True))
    return (df.join(keys, key, "left")
            .withColumn(flag_col, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit"))


def subtract_keep_duplicates(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left rows with no equal row on the right; duplicates on the left are kept.

    Equality is NULL-safe (NULL matches NULL), unlike ``DataFrame.subtract``
    (which also removes duplicates) and ``exceptAll`` (which subtracts counts).
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left_anti")


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str, right_name: str, left_distinct: bool = False,
            right_distinct: bool = False) -> DataFrame:
    """One row per key of either side with both sides' sorted value lists.

    A side without the key gives an empty list.  Each side is aggregated to one
    row per key before the full outer join (partial aggregation map-side), so
    the join moves lists, not raw rows.  NULL values are kept and sort first.
    """
    def side(df: DataFrame, value: str, name: str, distinct: bool) -> DataFrame:
        items = F.struct(F.col(value).alias("v"))
        gathered = F.collect_set(items) if distinct else F.collect_list(items)
        return df.groupBy(key).agg(F.sort_array(gathered).getField("v").alias(name))

    l = side(left, left_value, left_name, left_distinct)
    r = side(right, right_value, right_name, right_distinct)
    ltype = l.schema[left_name].dataType.simpleString()
    rtype = r.schema[right_name].dataType.simpleString()
    return (l.join(r, key, "full")
            .select(key,
                    F.coalesce(F.col(left_name), F.array().cast(ltype)).alias(left_name),
                    F.coalesce(F.col(right_name), F.array().cast(rtype)).alias(right_name)))
