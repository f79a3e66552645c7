"""Videos that a user may like next, learned from who watched what.

Matrix factorisation for implicit feedback (alternating least squares, Spark ML) gives
users and videos vectors whose product says how well they match.  Popularity has a say too:
how much taste counts beside it is settled on views held out from the training, so where
users show no taste of their own, everyone gets the most popular videos.  A user's best unseen
videos are found in blocks: a block of videos is scored for a block of users as one matrix
product, the most promising videos first, until no other video can be among the user's best.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.layout import checkpoint_table
from clickpulse.operators.positions import number_rows
from clickpulse.operators.ranking import top_k_per_group
from clickpulse.plans.videos import views

#: Videos and users that are scored together.
VIDEO_BLOCK, USER_BLOCK = 4096, 1024
#: Blocks of videos that users meet at once; each takes half a megabyte.
MOST_BLOCKS = 16
#: Length of the learned vectors.
RANK = 16


def numbered(counts: DataFrame, name: str) -> DataFrame:
    """Each value of ``name`` with a dense number, which the factorisation needs instead of text."""
    return number_rows(counts.select(name).distinct(), [F.col(name)], f"{name}_no").withColumn(f"{name}_no", F.col(f"{name}_no").cast("int"))


def train_factors(counts: DataFrame, rank: int, steps: int = 10, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(no, features) of users and of videos, from ``counts`` (user_no, video_no, n)."""
    als = ALS(rank=rank, maxIter=steps, implicitPrefs=True, alpha=10.0, regParam=0.1, seed=seed, userCol="user_id_no", itemCol="video_id_no", ratingCol="n",
              checkpointInterval=5)
    model = als.fit(counts)
    return model.userFactors, model.itemFactors


def score_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best unseen videos of a block for each user of a block; of equal ones the first."""
    for batch in batches:
        for i in range(batch.num_rows):
            users, user_features, places, videos, video_features, seen_by, seen = (
                np.zeros(0, np.int64) if not c[i].is_valid else c[i].values.to_numpy(zero_copy_only=False) for c in batch.columns)
            scores = user_features.reshape(len(users), -1) @ video_features.reshape(len(videos), -1).T
            scores[np.searchsorted(users, seen_by), np.searchsorted(places, seen)] = -np.inf
            n = min(k, len(videos))
            least = np.partition(scores, len(videos) - n, axis=1)[:, len(videos) - n, None]
            chosen, equal = scores > least, scores == least
            chosen |= equal & (np.cumsum(equal, axis=1) <= n - chosen.sum(1, keepdims=True))
            u, v = np.nonzero(chosen & (scores > -np.inf))
            yield pa.RecordBatch.from_arrays([pa.array(users[u], pa.int32()), pa.array(places[v], pa.int64()), pa.array(videos[v], pa.int32()),
                                              pa.array(scores[u, v], pa.float64())], ["user_id_no", "place", "video_id_no", "score"])


def best_unseen(users: DataFrame, videos: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """(user_id_no, video_id_no, score, rank): each user's ``k`` best videos that aren't in ``seen``.

    Both have vectors ``features``, the last number of a user's being 1.  Videos come in
    order of what they can score at most: the last number of their vector, plus its length
    without that number times the user's.  A user is done once no later video can beat
    the ``k`` found, so that few users meet more than the first blocks.
    """
    strength = F.sqrt(F.aggregate(F.slice("features", 1, F.size("features") - 1), F.lit(0.0), lambda total, x: total + x * x))
    ordered = number_rows(videos.select("id", "features", strength.alias("strength"), F.element_at("features", -1).alias("base")),
                          [F.desc(F.col("strength") + F.col("base")), F.asc("id")], "place")
    ordered = checkpoint_table(ordered.withColumn("vb", F.floor(F.col("place") / VIDEO_BLOCK).cast("int")))
    limits = ordered.groupBy("vb").agg(F.max("strength").alias("strength"), F.max("base").alias("base")).orderBy("vb").collect()
    views = checkpoint_table(seen.join(ordered.select(F.col("id").alias("video_id_no"), "place", "vb"), "video_id_no").select("user_id_no", "place", "vb"))
    waiting = checkpoint_table(users.select(F.col("id").alias("user_id_no"), "features", strength.alias("reach")))
    conf, rows = users.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    best, done, first, size = None, [], 0, 1
    while first < len(limits):
        last = min(first + size, len(limits))
        # Users are dealt out anew, so that the blocks stay full when few are left.
        block = F.pmod(F.hash("user_id_no"), F.lit(-(-waiting.count() // USER_BLOCK) or 1)).alias("ub")
        packed_users = waiting.groupBy(block).agg(F.array_sort(F.collect_list(F.struct("user_id_no", "features"))).alias("us"))
        packed_videos = ordered.where(F.col("vb").between(first, last - 1)).groupBy("vb").agg(F.array_sort(F.collect_list(F.struct("place", "id", "features"))).alias("vs"))
        known = (views.where(F.col("vb").between(first, last - 1)).join(waiting.select("user_id_no"), "user_id_no", "left_semi")
                 .groupBy(block, "vb").agg(F.collect_list("user_id_no").alias("seen_by"), F.collect_list("place").alias("seen")))
        meet = (packed_users.withColumn("vb", F.explode(F.sequence(F.lit(first), F.lit(last - 1)))).join(known, ["ub", "vb"], "left")
                .join(F.broadcast(packed_videos), "vb"))
        found = meet.select(F.col("us.user_id_no").alias("users"), F.flatten("us.features").alias("user_features"), F.col("vs.place").alias("places"),
                            F.col("vs.id").alias("videos"), F.flatten("vs.features").alias("video_features"), "seen_by", "seen") \
            .mapInArrow(partial(score_blocks, k=k), "user_id_no int, place long, video_id_no int, score double")
        if best is not None:
            found = found.unionByName(best.join(waiting.select("user_id_no"), "user_id_no", "left_semi").drop("rank"))
        # Each row holds two blocks, so a Python worker gets few at once.
        before = conf.get(rows)
        conf.set(rows, MOST_BLOCKS)
        try:
            best = checkpoint_table(top_k_per_group(found, ["user_id_no"], [F.desc("score"), F.asc("place")], k))
        finally:
            conf.set(rows, before)
        first, size = last, min(2 * size, MOST_BLOCKS)
        if first == len(limits):
            done.append(best)
            break
        # The small factor covers rounding.
        later = F.col("reach") * max(x.strength for x in limits[first:]) * (1 + 1e-9) + max(x.base for x in limits[first:])
        least = best.where(F.col("rank") == k).select("user_id_no", F.col("score").alias("least"))
        waiting = checkpoint_table(waiting.join(least, "user_id_no", "left").where(F.col("least").isNull() | (later > F.col("least"))).drop("least"))
        done.append(best.join(waiting.select("user_id_no"), "user_id_no", "left_anti"))
        if waiting.isEmpty():
            break
    if not done:
        return users.sparkSession.createDataFrame([], "user_id_no int, video_id_no int, score double, rank int")
    return reduce(DataFrame.unionByName, done).select("user_id_no", "video_id_no", "score", "rank")


def weighted(factors: DataFrame, popularity: DataFrame, taste: float) -> DataFrame:
    """Video vectors by which a score is ``taste`` times the match plus the logarithm of the video's viewers."""
    return popularity.join(factors, "id", "left").select("id", F.concat(
        F.transform(F.coalesce("features", F.array_repeat(F.lit(0.0), RANK)), lambda x: x * taste), F.array(F.log("viewers"))).alias("features"))


def recommend(counts: DataFrame, k: int = 10, tastes: tuple[float, ...] = (0, 2, 8), judges: int = 5000) -> DataFrame:
    """(user_id, rank, video_id, score) from ``counts`` (user_id, video_id, n); users who saw nearly everything get fewer than ``k``.

    A fifth of the views is held out to choose among ``tastes``, judged by about ``judges`` users.
    """
    users, videos = numbered(counts, "user_id"), numbered(counts, "video_id")
    rated = checkpoint_table(counts.join(users, "user_id").join(videos, "video_id").select("user_id_no", "video_id_no", F.col("n").cast("float").alias("n")))
    held = F.pmod(F.xxhash64("user_id_no", "video_id_no"), F.lit(5)) == 0
    known, unseen = rated.where(~held), rated.where(held)
    of_users, of_videos = (checkpoint_table(f) for f in train_factors(known, RANK))
    # Users without a view in the training get the popular videos.
    every = users.select(F.col("user_id_no").alias("id")).join(of_users, "id", "left").select(
        "id", F.concat(F.coalesce("features", F.array_repeat(F.lit(0.0), RANK)), F.array(F.lit(1.0))).alias("features"))

    def popularity(views: DataFrame) -> DataFrame:
        return views.groupBy(F.col("video_id_no").alias("id")).agg(F.count("*").alias("viewers"))

    share = max(1, users.count() // judges)
    some = every.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0)
    hits = {t: best_unseen(some, weighted(of_videos, popularity(known), t), known.join(some.select(F.col("id").alias("user_id_no")), "user_id_no", "left_semi"), k)
            .join(unseen, ["user_id_no", "video_id_no"], "left_semi").count() for t in tastes}
    best = best_unseen(every, weighted(of_videos, popularity(rated), max(tastes, key=hits.get)), rated, k)
    return best.join(users, "user_id_no").join(videos, "video_id_no").select("user_id", "rank", "video_id", "score")


def video_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every user, the ``k`` videos they haven't seen that suit them best."""
    return recommend(views(spark, folder).groupBy("user_id", "video_id").agg(F.count("*").alias("n")), k)
