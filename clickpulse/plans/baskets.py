"""What is paid for together in one session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.text import null_if_marker
from clickpulse.operators.ranking import top_k_per_group
from clickpulse.plans.actions import ID_SEP, NO_LIST, action_kind, read_actions

#: Products of a basket that meet within one row; a larger basket is cut into blocks of about this size.
BLOCK = 100


def session_baskets(actions: DataFrame) -> DataFrame:
    """``(session_id, product_id)``: the distinct products that each session paid for.

    Repeated rows and ids make no difference, so the log needs no deduplication first.
    """
    products = F.explode(F.split(null_if_marker("pay_product_ids", NO_LIST), ID_SEP))
    return (actions.where(action_kind() == "pay").select("session_id", products.alias("product_id"))
            .where("product_id <> ''").distinct())


def pair_counts(baskets: DataFrame, basket: str, item: str, block: int = BLOCK) -> DataFrame:
    """``(a, b, baskets)`` with a < b: in how many baskets each two items lie together.

    ``baskets`` holds each item of a basket once.  Baskets of up to ``block`` items are paired
    within their row.  Larger ones are cut into blocks by a hash of the item, and each
    two blocks meet in a row of their own, so the pairs of one huge basket spread over as
    many tasks as there are; pairs are counted before they are shuffled.
    """
    sizes = baskets.groupBy(basket).agg(F.ceil(F.count("*") / block).cast("int").alias("_blocks"))
    cut = baskets.join(sizes, basket).withColumn("_block", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
    blocks = cut.groupBy(basket, "_blocks", "_block").agg(F.collect_list(item).alias("_items"))

    # Pairs within a block, then pairs between two blocks of a basket.
    inner = blocks.select(F.explode("_items").alias("a"), "_items").select("a", F.explode("_items").alias("b")).where("a < b")
    large = blocks.where("_blocks > 1")
    low = large.select(basket, F.col("_block").alias("_low"), F.explode(F.sequence(F.col("_block"), F.col("_blocks") - 1)).alias("_high"), "_items")
    high = large.select(basket, F.explode(F.sequence(F.lit(0), F.col("_block"))).alias("_low"), F.col("_block").alias("_high"), F.col("_items").alias("_others"))
    met = low.where("_low < _high").join(high.where("_low < _high"), [basket, "_low", "_high"])
    outer = (met.select(F.explode("_items").alias("a"), "_others").select("a", F.explode("_others").alias("b"))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    return inner.unionByName(outer).groupBy("a", "b").agg(F.count("*").alias("baskets"))


def also_bought_products(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that most sessions paid for together with it (ties by id)."""
    baskets = session_baskets(read_actions(spark, folder))
    pairs = pair_counts(baskets, "session_id", "product_id")
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_id")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_id"))))
    each = pairs.select(both.alias("pair"), F.col("baskets").alias("sessions")).select("pair.*", "sessions")
    top = top_k_per_group(each, ["product_id"], [F.desc("sessions"), F.asc("other_id")], k)
    bought = baskets.groupBy("product_id").agg(F.count("*").alias("_baskets"))
    return top.join(bought, "product_id").select("product_id", "other_id", "sessions", (F.col("sessions") / F.col("_baskets")).alias("share"), "rank")
