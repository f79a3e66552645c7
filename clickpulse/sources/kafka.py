"""Kafka topics: subscribing, decoding, resuming from saved offsets, publishing.

The connector calls need the ``spark-sql-kafka`` package on the cluster.  The
transforms work on any frame with Kafka's record columns (``topic``,
``partition``/``kafka_partition``, ``offset``/``kafka_offset``, ``value``), so
topic dumps kept as tables go through the same code as live topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to ``topic``; keys and values decoded as UTF-8 text.

    ``starting_offsets`` is Kafka's JSON offset map (``{"t":{"0":104}}``) or
    ``earliest``/``latest``; it only seeds the first run - afterwards the
    query's checkpoint owns the progress.  The query fails if records it has not
    read have expired, so a gap never goes unseen.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
        F.col("timestamp").alias("record_ts"))


def publish(records: DataFrame, servers: str) -> None:
    """Write ``(topic, key, value)`` rows to Kafka (batch)."""
    (records.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())


def lines_as_records(lines: DataFrame, topic: str, line_col: str = "line") -> DataFrame:
    """One record per line, the line being both key and value."""
    return lines.select(F.lit(topic).alias("topic"), F.col(line_col).alias("key"),
                        F.col(line_col).alias("value"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(topic, kafka_partition, kafka_offset)``: redeliveries collapse."""
    return records.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])


def saved_starts(offsets: DataFrame, group_id: str) -> DataFrame:
    """Per topic partition of ``group_id``: the saved next offset, and readability.

    ``topic_partition`` is ``topic^partition``.  A value that is not a
    non-negative decimal integer is unreadable; such partitions start at
    their earliest record.
    """
    g = offsets.where(F.col("group_id") == group_id).dropDuplicates(["group_id", "topic_partition"])
    tp = F.split(F.col("topic_partition"), r"\^", 2)
    readable = F.col("offset_value").rlike(r"^[0-9]+\z")
    return g.select(
        F.get(tp, 0).alias("topic"),
        F.get(tp, 1).try_cast("int").alias("kafka_partition"),
        F.col("topic_partition"),
        F.col("offset_value"),
        # Digits too large for a BIGINT are still a readable offset, past any end.
        F.when(readable, F.coalesce(F.col("offset_value").try_cast("bigint"), F.lit(2 ** 63 - 1)))
        .alias("start_offset"),
        readable.alias("readable"))


def starting_offsets_json(starts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Kafka's ``startingOffsets`` JSON for the saved starts (one row).

    Kafka needs every partition of a topic once specific offsets are given;
    with ``num_partitions`` the partitions 0..n-1 without a readable saved
    offset are listed with ``-2`` (earliest).
    """
    ok = starts.where("readable AND start_offset IS NOT NULL").select("topic", "kafka_partition", "start_offset")
    if num_partitions is not None:
        every = starts.select("topic").distinct().select(
            "topic", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1))).alias("kafka_partition"))
        ok = every.join(ok, ["topic", "kafka_partition"], "left").select(
            "topic", "kafka_partition", F.coalesce("start_offset", F.lit(-2).cast("bigint")).alias("start_offset"))
    per_topic = ok.groupBy("topic").agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("kafka_partition").cast("string"), F.col("start_offset")))).alias("parts"))
    return per_topic.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("topic", "parts"))))
                         .alias("starting_offsets"))


def remaining_records(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's saved start.

    Partitions without a readable saved offset keep all records (start at the
    earliest).  ``starts`` has one row per topic partition; Spark broadcasts
    it when its estimated size allows.
    """
    s = starts.where("readable").select("topic", "kafka_partition", "start_offset")
    return (records.join(s, ["topic", "kafka_partition"], "left")
            .where(F.col("start_offset").isNull() | (F.col("kafka_offset") >= F.col("start_offset")))
            .drop("start_offset"))
