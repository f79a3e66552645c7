"""Video-view topic records: decoding, viewing statistics, known-user cohorts.

``record_value`` is tab-separated: 0 event time, 1 device, 2 user id, 3 app
version, 4 network, 5 province, 6 seconds watched, 7 channel, 8 video id.
Records sharing ``(topic, kafka_partition, kafka_offset)`` are one record
delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.numeric import digits_to_bigint, int_div, int_mean
from clickpulse.functions.time import ACTION_TIME_FORMAT, ntz_as_utc, parse_utc
from clickpulse.operators.aggregates import frequency_map
from clickpulse.operators.ranking import top_k_per_group
from clickpulse.operators.relational import flag_membership
from clickpulse.sources.kafka import distinct_records, remaining_records, saved_starts
from clickpulse.sources.tables import read_table

FIELD_SEP = "\t"
#: Consumer group of the new-user tracking job.
TRACKING_GROUP = "pvuv-stream"
VIEW_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "record_ts", "event_time", "date_id",
                "user_id", "video_id", "network", "channel", "seconds"]


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records as stored, one row per delivery."""
    return read_table(spark, folder, "video_topic")


def read_known_users(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys of the existing-users table; each ``user_id`` occurs once."""
    return read_table(spark, folder, "known_users")


def record_users(records: DataFrame) -> DataFrame:
    """``records`` plus ``user_id`` = tab field 2; records without one are dropped."""
    parts = F.split(F.col("record_value"), FIELD_SEP, -1)
    user = F.get(parts, 2)
    return records.withColumn("user_id", user).where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))


def _event_time(parts: Column) -> Column:
    return parse_utc(F.get(parts, 0), ACTION_TIME_FORMAT)


def record_fault() -> Column:
    """Why a record is no valid view; NULL if it is one."""
    parts = F.split(F.col("record_value"), FIELD_SEP, -1)
    return (F.when(F.size(parts) < 9, F.lit("fewer than nine fields"))
            .when(_event_time(parts).isNull(), F.lit("event time not yyyy-MM-dd HH:mm:ss"))
            .when(F.get(parts, 2) == "", F.lit("empty user id"))
            .when(F.get(parts, 8) == "", F.lit("empty video id")))


def decode_views(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed view rows and quarantined records (position, value and reason).

    Valid records have at least nine fields, a strict ``yyyy-MM-dd HH:mm:ss``
    event time and non-empty user and video ids; extra fields are ignored.
    Works on batch and streaming frames.
    """
    parts = F.split(F.col("record_value"), FIELD_SEP, -1)
    event, user, video = _event_time(parts), F.get(parts, 2), F.get(parts, 8)
    checked = records.withColumn("_reason", record_fault())
    good = checked.where(F.col("_reason").isNull()).select(
        "topic", "kafka_partition", "kafka_offset",
        ntz_as_utc("record_ts").alias("record_ts"),
        event.alias("event_time"),
        F.substring(F.get(parts, 0), 1, 10).alias("_day"),
        user.alias("user_id"), video.alias("video_id"),
        F.get(parts, 4).alias("network"), F.get(parts, 7).alias("channel"),
        digits_to_bigint(F.get(parts, 6)).alias("seconds"),
        F.get(parts, 5).alias("province"))
    good = good.withColumn("date_id", F.regexp_replace("_day", "-", "")).drop("_day")
    bad = checked.where(F.col("_reason").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "record_value", F.col("_reason").alias("reason"))
    return good, bad


POSITION = ["topic", "kafka_partition", "kafka_offset"]


def views(spark: SparkSession, folder: str) -> DataFrame:
    """Valid view rows (with ``province``), one per record.

    Rows sharing a position are copies, so decoding first and deduplicating
    the decoded rows is the same as the reverse; this way the shuffle carries
    only the fields a query uses, not the whole record text.
    """
    return decode_views(read_topic(spark, folder))[0].dropDuplicates(POSITION)


def video_log_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed video views, one per valid record."""
    return views(spark, folder).select(*VIEW_COLUMNS)


def video_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed topic records with their position and reason."""
    return decode_views(read_topic(spark, folder))[1].dropDuplicates(POSITION)


def append_views(spark: SparkSession, folder: str, target: str, quarantine_target: str) -> None:
    """Append typed views and quarantined records to their tables."""
    good, bad = decode_views(distinct_records(read_topic(spark, folder)))
    good.select(*VIEW_COLUMNS).write.mode("append").parquet(target)
    bad.write.mode("append").parquet(quarantine_target)


# --------------------------------------------------------------------------- statistics

def total_watch_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of seconds watched over valid records (NULL when none has seconds)."""
    return views(spark, folder).agg(F.sum("seconds").alias("total"))


def views_by_network(spark: SparkSession, folder: str) -> DataFrame:
    """Records per network type."""
    return views(spark, folder).groupBy("network").agg(F.count(F.lit(1)).alias("n"))


def network_counter(spark: SparkSession, folder: str) -> DataFrame:
    """One map from network type to its record count."""
    return frequency_map(views(spark, folder), "network", "counts")


def avg_watch_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Integer mean seconds watched per channel (toward zero)."""
    v = views(spark, folder).where(F.col("seconds").isNotNull())
    return v.groupBy("channel").agg(int_mean("seconds").alias("avg_seconds"))


def watch_stats_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Records, total and integer mean seconds per province."""
    v = views(spark, folder).where(F.col("seconds").isNotNull())
    agg = v.groupBy("province").agg(F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("total"))
    return agg.withColumn("avg_seconds", int_div("total", "n"))


def video_daily_top(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed videos of each event day (ties by video id)."""
    counts = views(spark, folder).groupBy("date_id", "video_id").agg(F.count(F.lit(1)).alias("views"))
    return top_k_per_group(counts, ["date_id"], [F.desc("views"), F.asc("video_id")], k)


def approx_daily_uv(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per event day (HyperLogLog++, relative error ``rsd``).

    Sketches merge map-side, so the state per day is a fixed few kilobytes
    whatever the number of users.
    """
    return (views(spark, folder).groupBy("date_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est")))


# --------------------------------------------------------------------------- known users

def topic_users(spark: SparkSession, folder: str) -> DataFrame:
    """``(kafka_partition, kafka_offset, user_id)`` for records with a user (copies once)."""
    return (record_users(read_topic(spark, folder)).select(*POSITION, "user_id")
            .dropDuplicates(POSITION).select("kafka_partition", "kafka_offset", "user_id"))


def video_views_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with a user, flagged by whether the user is known."""
    return flag_membership(topic_users(spark, folder), read_known_users(spark, folder), "user_id", "is_known",
                           lookup_unique=True) \
        .select("kafka_partition", "kafka_offset", "user_id", "is_known")


def known_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users who watched videos and are known."""
    watched = topic_users(spark, folder).select("user_id")
    return watched.intersect(read_known_users(spark, folder).select("user_id"))


def unknown_user_views(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose user is not known; all of a user's records are kept."""
    return topic_users(spark, folder).join(read_known_users(spark, folder).select("user_id"),
                                           "user_id", "left_anti") \
        .select("kafka_partition", "kafka_offset", "user_id")


def resume_from_offsets(spark: SparkSession, folder: str, group_id: str = TRACKING_GROUP) -> DataFrame:
    """Records the consumer group has still to read, from its saved offsets."""
    starts = saved_starts(read_table(spark, folder, "consumer_offsets"), group_id)
    # What has been read already is dropped before its text would be shuffled.
    remaining = remaining_records(read_topic(spark, folder), starts)
    return distinct_records(remaining.select("topic", "kafka_partition", "kafka_offset", "record_value"))


def consumer_start_offsets(spark: SparkSession, folder: str, new_group: str = "first-run") -> DataFrame:
    """Where each consumer group starts reading each topic partition, and how many records it has left.

    Without a readable saved offset, as for ``new_group``, that is the earliest record;
    saved offsets outside the partition are moved to its nearer end.
    """
    position = ["topic", "kafka_partition"]
    records = read_topic(spark, folder).select(*position, "kafka_offset").distinct()
    ends = records.groupBy(*position).agg(F.min("kafka_offset").alias("earliest"), (F.max("kafka_offset") + 1).alias("end_offset"))
    offsets = read_table(spark, folder, "consumer_offsets")
    groups = offsets.select("group_id").union(spark.createDataFrame([(new_group,)], "group_id string")).distinct()
    # Digits too many for a BIGINT are past any end.
    saved = (offsets.where(F.col("offset_value").rlike(r"^[0-9]+\z")).dropDuplicates(["group_id", "topic_partition"])
             .select("group_id", "topic_partition", F.coalesce(F.col("offset_value").try_cast("bigint"), F.lit(2 ** 63 - 1)).alias("saved")))
    # One row for each group and partition, few next to the records.
    each = ends.withColumn("topic_partition", F.concat_ws("^", "topic", "kafka_partition")).withColumn("_all", F.lit(1))
    starts = (each.join(groups.withColumn("_all", F.lit(1)), "_all").join(saved, ["group_id", "topic_partition"], "left")
              .select("group_id", *position, "end_offset", F.least("end_offset", F.greatest("earliest", "saved")).alias("start_offset")))
    counts = records_from(records, starts.select(*position, "start_offset").distinct())
    return starts.join(counts, [*position, "start_offset"]).select("group_id", *position, "start_offset", "end_offset", "remaining")


def records_from(records: DataFrame, starts: DataFrame, block: int = 1000) -> DataFrame:
    """``starts`` (topic, kafka_partition, start_offset), each once, with ``remaining`` = its partition's records from there on.

    Records are counted once for each block of offsets.  Only those of a block in which
    a start lies are compared with it, so their number doesn't grow with the number of starts.
    """
    position, block_of = ["topic", "kafka_partition"], lambda c: F.floor(F.col(c) / block).alias("_block")
    placed, within = starts.select("*", block_of("start_offset")), records.select("*", block_of("kafka_offset"))
    inside = (within.join(placed, [*position, "_block"]).where("kafka_offset >= start_offset")
              .groupBy(*position, "start_offset").agg(F.count("*").alias("_inside")))
    blocks = (within.groupBy(*position, "_block").agg(F.count("*").alias("_n"))
              .unionByName(placed.select(*position, "_block", F.lit(0).cast("long").alias("_n")))
              .groupBy(*position, "_block").agg(F.sum("_n").alias("_n")))
    later = Window.partitionBy(*position).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    behind = blocks.select(*position, "_block", F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_behind"))
    return (placed.join(behind, [*position, "_block"]).join(inside, [*position, "start_offset"], "left")
            .select(*position, "start_offset", (F.col("_behind") + F.coalesce("_inside", F.lit(0))).alias("remaining")))


def unreadable_offsets(spark: SparkSession, folder: str, group_id: str = TRACKING_GROUP) -> DataFrame:
    """Partitions whose saved offset cannot be read; they restart at the earliest record."""
    starts = saved_starts(read_table(spark, folder, "consumer_offsets"), group_id)
    return starts.where(~F.col("readable")).select("topic_partition", "offset_value")


def all_user_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every user mention of the site log and the ad log stacked, repeats kept."""
    from clickpulse.plans.actions import read_actions
    from clickpulse.plans.ads import ad_log_load
    site = read_actions(spark, folder).select(F.lit("site").alias("source"), "user_id")
    ads = ad_log_load(spark, folder).select(F.lit("ad").alias("source"), "user_id")
    return site.unionByName(ads)
