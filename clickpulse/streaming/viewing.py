"""What the video stream says about users: viewing sessions, fields of the key-value store, and audience sizes.

Each job keeps a merged table (see ``streaming.merged``), so late records, repeated
deliveries, restarts and batch sizes don't change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.numeric import is_decimal_text
from clickpulse.operators.state import KEY, add_to_fields, last_writes
from clickpulse.plans.videos import decode_views
from clickpulse.session import new_work_dir
from clickpulse.sources.tables import read_table, read_table_stream
from clickpulse.streaming.jobs import BATCH_SECONDS, POSITION, start_by_trigger, topic_records
from clickpulse.streaming.merged import MergedTable
from clickpulse.streaming.outputs import run_to_end

#: A longer pause than this, or an equal one, starts a new session.
GAP_SECONDS = 30 * 60


# --------------------------------------------------------------------------- viewing sessions

SLOT_SCHEMA = "user_id string, slot long, video_id string, first timestamp, last timestamp, views long, seconds long"


def slot_table(path: str, compact_every: int = 20) -> MergedTable:
    """A user's views of a video within a slot of time as long as the gap.

    Two views in one slot are always in one session, so nothing finer is needed to
    find the sessions, and a slot's rows combine whenever they come.
    """
    return MergedTable(path, SLOT_SCHEMA, ["user_id", "slot", "video_id"], {
        "first": F.min("first"), "last": F.max("last"), "views": F.sum("views"), "seconds": F.sum("seconds")}, compact_every)


def start_stream_watch_sessions(topic: DataFrame, checkpoint: str, output: str, trigger: str | None = f"{BATCH_SECONDS} seconds",
                                gap_seconds: int = GAP_SECONDS, redelivers: bool = True, compact_every: int = 20) -> StreamingQuery:
    """Keep the views of all users by time slot in ``output``; :func:`read_watch_sessions` makes sessions of them."""
    def slots(views: DataFrame) -> DataFrame:
        return views.select("user_id", F.floor(F.unix_seconds("event_time") / gap_seconds).alias("slot"), "video_id",
                            F.col("event_time").alias("first"), F.col("event_time").alias("last"), F.lit(1).cast("long").alias("views"), "seconds")

    views = decode_views(topic_records(topic, redelivers))[0].select("user_id", "video_id", "event_time", "seconds")
    writer = views.writeStream.option("checkpointLocation", checkpoint).foreachBatch(slot_table(output, compact_every).writer(slots))
    return start_by_trigger(writer, trigger)


def sessions_of_slots(slots: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions from rows of :func:`slot_table`.

    Only the slots of a user are put in order, at most 48 a day for a gap of 30 minutes,
    so a user with a great share of all views is no burden to one task.
    """
    by_time = Window.partitionBy("user_id").orderBy("slot")
    spans = slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(by_time))
    opens = F.when(pause.isNull() | (pause >= gap_seconds), F.col("first"))
    starts = spans.withColumn("opens", opens).select("user_id", "slot", F.last("opens", ignorenulls=True).over(by_time).alias("session_start"))
    by_video = slots.join(starts, ["user_id", "slot"]).groupBy("user_id", "session_start", "video_id").agg(
        F.max("last").alias("last"), F.sum("views").alias("views"), F.sum("seconds").alias("seconds"))
    return by_video.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("views").alias("views"), F.count("*").alias("videos"),
        F.coalesce(F.sum("seconds"), F.lit(0).cast("long")).alias("seconds"))


def read_watch_sessions(spark: SparkSession, output: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """All sessions in the stream so far."""
    return sessions_of_slots(slot_table(output).read(spark), gap_seconds)


def stream_watch_sessions(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    """Each user's viewing sessions: views less than 30 minutes apart, by event time."""
    workdir = workdir or new_work_dir(spark, "stream_watch_sessions")
    run_to_end(start_stream_watch_sessions(read_table_stream(spark, folder, "video_topic"), f"{workdir}/checkpoint", f"{workdir}/slots", trigger=None))
    return read_watch_sessions(spark, f"{workdir}/slots")


# --------------------------------------------------------------------------- user fields of the key-value store

LATEST = "struct<event_time: timestamp, topic: string, kafka_partition: int, kafka_offset: bigint, video_id: string>"
TOTAL_SCHEMA = f"user_id string, views long, latest {LATEST}"


def total_table(path: str, compact_every: int = 20) -> MergedTable:
    """Each user's number of views and the latest one by event time, then by topic position."""
    return MergedTable(path, TOTAL_SCHEMA, ["user_id"], {"views": F.sum("views"), "latest": F.max("latest")}, compact_every)


def start_user_state_refresh(topic: DataFrame, checkpoint: str, output: str, trigger: str | None = f"{BATCH_SECONDS} seconds",
                             redelivers: bool = True, compact_every: int = 20) -> StreamingQuery:
    """Keep view totals of all users in ``output``; :func:`refreshed_state` puts them into a store snapshot."""
    def totals(views: DataFrame) -> DataFrame:
        return views.select("user_id", F.lit(1).cast("long").alias("views"), F.struct("event_time", *POSITION, "video_id").alias("latest"))

    views = decode_views(topic_records(topic, redelivers))[0].select("user_id", "video_id", "event_time", *POSITION)
    writer = views.writeStream.option("checkpointLocation", checkpoint).foreachBatch(total_table(output, compact_every).writer(totals))
    return start_by_trigger(writer, trigger)


def refreshed_state(state: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``state`` with the view totals added, and the users whose stored count is no number.

    ``pv`` grows by a user's views, and ``last_video`` becomes the latest one.  ``state`` must be
    the snapshot from before the stream's first record: the totals cover the whole stream, so
    applying them again to the same snapshot gives the same store.
    """
    keyed = totals.withColumn("state_key", F.concat(F.lit("user:"), "user_id"))
    counts = keyed.select("state_key", F.lit("pv").alias("field"), F.col("views").alias("delta"))
    latest = keyed.select("state_key", F.lit("last_video").alias("field"), F.col("latest.video_id").alias("value"), F.lit(0).cast("long").alias("seq"))
    refused = (state.where((F.col("field") == "pv") & ~is_decimal_text("value")).join(counts.select("state_key", "delta"), "state_key")
               .select("state_key", "value", F.col("delta").alias("views")))
    return last_writes(add_to_fields(state, counts), latest).select(*KEY, "value"), refused


def write_user_state(spark: SparkSession, folder: str, totals: str, target: str, refused_target: str) -> None:
    """Write the store with the stream's totals so far, and the users whose count can't grow, to new folders."""
    state, refused = refreshed_state(read_table(spark, folder, "kv_state"), total_table(totals).read(spark))
    state.write.mode("errorifexists").parquet(target)
    refused.write.mode("errorifexists").parquet(refused_target)


def user_state_refresh(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    """The key-value store with every user's view count and last video from the video stream.

    Progress is saved under ``workdir``, where a later run goes on, and each run writes
    a new version of the store and of the refused counts.
    """
    workdir = workdir or new_work_dir(spark, "user_state_refresh")
    run_to_end(start_user_state_refresh(read_table_stream(spark, folder, "video_topic"), f"{workdir}/checkpoint", f"{workdir}/totals", trigger=None))
    version = new_work_dir(spark, "user-state")
    write_user_state(spark, folder, f"{workdir}/totals", f"{version}/store", f"{version}/refused")
    return spark.read.parquet(f"{version}/store")


# --------------------------------------------------------------------------- audience sizes

#: Base-2 logarithm of a sketch's size: 64 KB a day, with a standard error of 0.4 %.
SKETCH_LOG = 16


def daily_users_table(path: str) -> MergedTable:
    """A sketch of the distinct users of each event day."""
    return MergedTable(path, "day date, users binary", ["day"], {"users": F.hll_union_agg("users")})


def start_daily_users(topic: DataFrame, checkpoint: str, output: str, trigger: str | None = f"{BATCH_SECONDS} seconds") -> StreamingQuery:
    """Keep one small summary of users for each event day.

    A user counts once however often a record comes, so repeated deliveries need no state.
    """
    def sketches(views: DataFrame) -> DataFrame:
        return views.groupBy("day").agg(F.hll_sketch_agg("user_id", SKETCH_LOG).alias("users"))

    days = decode_views(topic)[0].select(F.to_date("date_id", "yyyyMMdd").alias("day"), "user_id")
    return start_by_trigger(days.writeStream.option("checkpointLocation", checkpoint).foreachBatch(daily_users_table(output).writer(sketches)), trigger)


def read_uv_rollup(spark: SparkSession, output: str) -> DataFrame:
    """Estimated distinct users of each week (from Monday) and month, from the daily summaries alone."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start_date")) for p in ("week", "month")]))
    return (daily_users_table(output).read(spark).select(periods.alias("p"), "users").select("p.*", "users")
            .groupBy("period", "start_date").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users_est")))


def uv_rollup(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    """Estimated distinct video users for each week and month."""
    workdir = workdir or new_work_dir(spark, "uv_rollup")
    run_to_end(start_daily_users(read_table_stream(spark, folder, "video_topic"), f"{workdir}/checkpoint", f"{workdir}/days", trigger=None))
    return read_uv_rollup(spark, f"{workdir}/days")
