"""Text feed: word counts, publishing lines to a topic, arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.text import split_fields
from clickpulse.operators.positions import number_rows, zip_by_position
from clickpulse.sources.kafka import lines_as_records
from clickpulse.sources.tables import read_table

FEED_SEP = ","


def read_word_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines, one row per ``line_id`` (redelivered copies collapse)."""
    return read_table(spark, folder, "word_lines").dropDuplicates(["line_id"])


def count_words(lines: DataFrame, sep: str = " ", line_col: str = "line", *keys: str) -> DataFrame:
    """``(*keys, word, n)``: occurrences of each word.

    Words are split on a literal separator after trailing separators are
    removed; an empty line is one empty word, a line of separators none.  The
    count is partially aggregated before the shuffle, so a very common word
    costs one row per task, not one per occurrence.
    """
    words = lines.select(*keys, F.explode(split_fields(line_col, sep)).alias("word"))
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, folder: str, sep: str = FEED_SEP) -> DataFrame:
    """Occurrences of every word of the text feed (comma-separated)."""
    return count_words(read_word_lines(spark, folder), sep)


def word_lines_to_topic(spark: SparkSession, folder: str, topic: str = "words") -> DataFrame:
    """Feed lines as topic records: the line is both key and value."""
    return lines_as_records(read_word_lines(spark, folder), topic)


def publish_word_lines(spark: SparkSession, folder: str, servers: str, topic: str = "words") -> None:
    """Publish every feed line to ``topic`` on the Kafka cluster at ``servers``."""
    from clickpulse.sources.kafka import publish
    publish(word_lines_to_topic(spark, folder, topic), servers)


def arrival_order_zip(spark: SparkSession, folder: str) -> DataFrame:
    """The i-th line by id next to the i-th line by arrival (ties by id)."""
    lines = read_word_lines(spark, folder).select("line_id", "received_at")
    by_id = number_rows(lines.select("line_id"), [F.col("line_id")])
    by_arrival = number_rows(lines, [F.col("received_at"), F.col("line_id")]).select(
        "pos", F.col("line_id").alias("arrival_line_id"))
    return zip_by_position(by_id, by_arrival).select("pos", "line_id", "arrival_line_id")
