"""Access logs: traffic by hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.time import ACCESS_TIME_FORMAT, parse_utc
from clickpulse.sources.tables import read_table


def hourly_counts(lines: DataFrame) -> DataFrame:
    """``(hour, n)``: lines per two-digit UTC hour; unparseable times are left out.

    The strict parse proves the text has exactly the fixed layout, so the hour
    is read straight from its characters.
    """
    ts = parse_utc("value", ACCESS_TIME_FORMAT)
    # Copies of a line are equal, so filtering and cutting out the hour before
    # deduplication is safe and keeps the shuffle to (line_no, hour).
    valid = (lines.where(ts.isNotNull()).select("line_no", F.substring("value", 12, 2).alias("hour"))
             .dropDuplicates(["line_no"]))
    return valid.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Access times counted by hour of day across all dates."""
    return hourly_counts(read_table(spark, folder, "access_lines"))
