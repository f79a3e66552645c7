"""Build small input tables for tests."""

from __future__ import annotations

import os

from clickpulse.sources.schemas import TABLES


def write_tables(spark, folder: str, **tables: list[tuple]) -> str:
    """Write each table's rows with its declared schema as ``<folder>/<name>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def action_row(line: str) -> tuple:
    """An action log row from its ``_``-separated text (numbers typed, ``x`` fillers kept)."""
    f = line.split("_")
    f += ["x"] * (13 - len(f))
    to_int = lambda v: int(v) if v not in ("", "x") else None
    return (f[0], to_int(f[1].lstrip("u")), f[2], to_int(f[3]), f[4], f[5], f[6], f[7], f[8], f[9], f[10],
            f[11], to_int(f[12]) if f[12] != "x" else 1)
