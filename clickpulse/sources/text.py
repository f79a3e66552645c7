"""Text-line sources: plain lines, delimited logs and JSON lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.text import field_at, split_fields, strip_one_trailing


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (``value``).

    Lines end at ``\\n``; one carriage return before it belongs to the
    terminator, so ``\\r\\n`` files read the same as ``\\n`` files, while a
    lone ``\\r`` inside a line is kept.  Empty lines give empty values.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(strip_one_trailing("value", "\r").alias("value")))


def scan_text_stream(spark: SparkSession, path: str) -> DataFrame:
    """The same as :func:`scan_text` for files arriving in a folder."""
    return (spark.readStream.option("lineSep", "\n").text(path)
            .select(strip_one_trailing("value", "\r").alias("value")))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines arriving on a TCP socket (``value``), for development only.

    The socket source keeps no replayable offsets, so a restart can lose or
    repeat lines; production streams read folders or Kafka.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def scan_delimited(lines: DataFrame, sep: str, schema: T.StructType, line_col: str = "value",
                   markers: dict[str, str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Split delimited lines into the named, typed columns of ``schema``.

    Field ``i`` becomes column ``i`` of ``schema``; missing fields and fields
    equal to their column's absent marker are NULL, and text that does not
    convert to the column type is NULL (never an error).  Works on batch and
    streaming frames alike.
    """
    markers = markers or {}
    parts = split_fields(line_col, sep)
    cols: list[Column] = [F.col(k) for k in keep]
    for i, f in enumerate(schema.fields):
        raw = field_at(parts, i, markers.get(f.name))
        cols.append((raw if isinstance(f.dataType, T.StringType) else raw.try_cast(f.dataType)).alias(f.name))
    return lines.select(*cols)


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files with an inferred schema (one object per line)."""
    return spark.read.json(path)
