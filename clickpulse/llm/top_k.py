"""Exact top-k search by distributed histogram selection.

Every query is scored against every candidate, block by block.  A first pass counts
the scores of each query in a coarse histogram; summed over all blocks, it shows which
bin holds the kth best score.  Each further pass splits that bin, until it is a single
score.  A last pass returns the candidates at or above it.  Scores are never stored or
sorted, and what is shuffled between passes are counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.common import saved

#: Bins that a pass splits a range of scores into, and vectors compared at once.
BINS, QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192, 16384


def matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each of ``queries``, the ``k`` of ``vectors`` with the largest inner product.

    Both hold id (long) and v (array of long).  Returns query_id, rank (from 1), id and
    score; ties go to the smaller id, and a query never finds its own id.  Vectors of
    different lengths are compared as if the shorter went on with zeros.  Every row of
    ``vectors`` can be found, also where several share an id; a query whose id occurs more
    than once asks for its first vector in order.  Rows without an id or a vector take no
    part.  Inner products must stay below 2**53, where doubles are exact; larger ones raise
    an error.
    """
    present = "id is not null and v is not null"
    vectors = saved(vectors.where(present).select("id", "v", F.monotonically_increasing_id().alias("row")), "vectors")
    queries = saved(queries.where(present).groupBy("id").agg(F.min("v").alias("v")), "queries")
    # By the Cauchy-Schwarz inequality, no score is further from 0 than this.
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    about = vectors.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("size"), F.max(square).alias("most")).first()
    asked = queries.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("size"), F.max(square).alias("most")).first()
    schema = "query_id long, rank int, id long, score long"
    if not about.n or not asked.n:
        return vectors.sparkSession.createDataFrame([], schema)
    size, bound = max(about.size, asked.size), int((about.most * asked.most) ** 0.5) + 2
    if bound >= 1 << 53:
        raise ValueError("inner products may exceed 2**53")
    parts, blocks = -(-about.n // VECTOR_BLOCK), -(-asked.n // QUERY_BLOCK)

    def spread(key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    # Each block of queries meets each part of the vectors once.
    all_vectors = vectors.select("id", "v", spread("row", parts).alias("part")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    ranges = queries.select("id", "v", F.lit(-bound).cast("long").alias("low"), F.lit(k).cast("long").alias("wanted"))

    def met(ranges: DataFrame, work, result: str) -> DataFrame:
        asked = ranges.withColumn("block", spread("id", blocks)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        return asked.groupBy("block", "part").cogroup(all_vectors.groupBy("block", "part")).applyInPandas(work, result)

    def scored(asked: pd.DataFrame, found: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        """Each query's place in its block and its scores; its own id scores below all."""
        ids, theirs = found["id"].to_numpy(), matrix(found["v"], size).T
        for at in range(0, len(asked), 128):
            scores = matrix(asked["v"].iloc[at:at + 128], size) @ theirs
            for i, row in enumerate(scores, at):
                row = row.astype(np.int64)
                row[ids == asked["id"].iloc[i]] = -bound - 1
                yield i, row

    def counter(width: int, before: int):
        """The histogram of a block's scores in bins of ``width``, over each query's range of ``before`` scores."""
        def count(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
            out = [(np.zeros(0, np.int64),) * 3]
            for i, row in scored(asked, found) if len(found) else ():
                at = row - asked["low"].iloc[i]
                # What lies above the range was counted in an earlier pass.
                n = np.bincount(at[(at >= 0) & (at < before) & (row > -bound - 1)] // width)
                there = np.flatnonzero(n)
                out.append((np.full(len(there), asked["id"].iloc[i]), there, n[there]))
            return pd.DataFrame({c: np.concatenate(x) for c, x in zip(("id", "bin", "n"), zip(*out, strict=True), strict=True)})
        return count

    width = 2 * bound + 1
    while width > 1:
        before, width = width, -(-width // BINS)
        above = Window.partitionBy("id").orderBy(F.desc("bin"))
        bins = met(ranges, counter(width, before), "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        # The bin where the count from the top reaches what is wanted; the lowest, if there are fewer.
        found = (ranges.select("id", "wanted").join(bins, "id").withColumn("upto", F.sum("n").over(above))
                 .withColumn("last", F.lead("bin").over(above).isNull())
                 .where("upto - n < wanted and (upto >= wanted or last)")
                 .select("id", "bin", (F.col("wanted") - F.col("upto") + F.col("n")).alias("left")))
        ranges = saved(ranges.join(found, "id").select("id", "v", (F.col("low") + F.col("bin") * width).alias("low"), F.col("left").alias("wanted")), "ranges")

    def best(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out, ids = [(np.zeros(0, np.int64),) * 3], found["id"].to_numpy()
        for i, row in scored(asked, found) if len(found) else ():
            at = np.flatnonzero((row >= asked["low"].iloc[i]) & (row > -bound - 1))
            # Of many ties in a block, only the smallest ids can be among the best.
            at = at[np.lexsort((ids[at], -row[at]))][:k]
            out.append((np.full(len(at), asked["id"].iloc[i]), ids[at], row[at]))
        return pd.DataFrame({c: np.concatenate(x) for c, x in zip(("query_id", "id", "score"), zip(*out, strict=True), strict=True)})

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return met(ranges, best, "query_id long, id long, score long").withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
