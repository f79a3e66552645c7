"""Partition layout and materialization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.session import work_root


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Exactly ``n`` partitions of near-equal size, whatever the key skew.

    Round-robin repartitioning ignores keys, so a hot user does not make one
    partition larger; Spark sorts rows before distributing them so a retried
    task sends every row to the same place.
    """
    return df.repartition(n)


def route_by_parity(df: DataFrame, key: Column | str) -> DataFrame:
    """Two partitions: even keys in partition 0, odd keys in partition 1.

    ``repartitionById`` places each row in the partition its expression names,
    unlike ``repartition(2, parity)``, which hashes the parity and may put both
    values in one partition.
    """
    key = F.col(key) if isinstance(key, str) else key
    return df.repartitionById(2, F.pmod(key, F.lit(2)).cast("int"))


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Later steps read the saved files instead of recomputing the source; the
    files live in ``spark.checkpoint.dir``, so they outlive a lost executor.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
