"""Aggregates beyond Spark's built-ins: value maps and ordered value lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequency_map(df: DataFrame, key: str, map_col: str = "counts") -> DataFrame:
    """One row whose map sends each distinct non-NULL ``key`` to its row count.

    Counting is a normal distributed aggregate; only the per-key totals (one
    row per distinct key) meet in the final map.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col("n")))).alias(map_col))


def nonzero_map(pairs: dict[str, Column]) -> Column:
    """A map of the given named counts without its zero entries."""
    args: list[Column] = []
    for name, value in pairs.items():
        args += [F.lit(name), value]
    return F.map_filter(F.create_map(*args), lambda k, v: v > 0)


def ordered_values(value: Column | str, order: Column | str) -> Column:
    """Aggregate: the group's values sorted by ``order`` (repeats kept)."""
    value = F.col(value) if isinstance(value, str) else value
    order = F.col(order) if isinstance(order, str) else order
    return F.transform(F.sort_array(F.collect_list(F.struct(order.alias("o"), value.alias("v")))),
                       lambda s: s.getField("v"))


def observe_counts(df: DataFrame, key: str, values: list[str], name: str = "counts"):
    """Count rows per known ``key`` value as a side effect of the next action on ``df``.

    Returns ``(observed_df, observation)``; after an action on ``observed_df``,
    ``observation.get`` maps each value to its count.  The counts ride along
    with the pass that runs anyway (no extra job or shuffle); use
    :func:`frequency_map` when the values are not known beforehand.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    metrics = [F.count_if(F.col(key) == F.lit(v)).alias(v) for v in values]
    return df.observe(obs, *metrics), obs
