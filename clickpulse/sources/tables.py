"""Batch and streaming readers for the Parquet tables of a data folder."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickpulse.session import table_path
from clickpulse.sources.schemas import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` with its declared schema; fails if a column is missing."""
    path = table_path(folder, name)
    # Parquet would fill a renamed or missing column with NULLs.
    missing = set(TABLES[name].fieldNames()) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return spark.read.schema(TABLES[name]).parquet(path)


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as an unbounded stream of its files.

    Works whether the table is a single Parquet file or a folder of them;
    newly arriving files are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if Path(path).is_file():
        # The file source needs a folder; select the one file by name.
        return reader.option("pathGlobFilter", Path(path).name).parquet(str(Path(path).parent))
    return reader.parquet(path)
