"""A Merkle tree over all rows of a table, with a proof for each row.

Rows are leaves of one tree for each group, in order within it, and the groups' roots
are leaves of one more tree.  A parent is the SHA-256 of its children's digests, ``FANOUT``
of them or fewer.  A row's place in its tree, written in base ``FANOUT``, says which
parents it has, so the tree is built by grouping away one digit after another, each time
nesting the children in their parent.  The nesting stops at blocks of ``FANOUT ** DIGITS``
rows; their digests are the leaves of the next tier, which has that many times fewer rows.
Proofs come out of the nested blocks by unfolding them again, without a join.  Only a
block's own way up, one row for each block, is joined to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import saved
from clickpulse.operators.positions import number_rows

FANOUT, DIGITS = 8, 3
BLOCK = FANOUT ** DIGITS

#: What a row's proof holds for each level: the digests before its own and those after it, joined.
PATH_TYPE = "array<struct<before:string,after:string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values in a row: ``-`` for null, else the length in bytes, ``:`` and the value as text."""
    parts = [F.when(c.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")))
             for c in columns]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that ``leaf`` leads to by the proof ``path``."""
    leaf, path = (F.col(c) if isinstance(c, str) else c for c in (leaf, path))
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level.before, digest, level.after), 256))


def siblings_digest(path: Column | str) -> Column:
    """SHA-256 of all digests in a proof, from the leaf's level up and from left to right."""
    path = F.col(path) if isinstance(path, str) else path
    return F.sha2(F.concat_ws("", F.transform(path, lambda level: F.concat(level.before, level.after))), 256)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest ``nodes`` (tree, n, place, digest, row) into blocks (tree, n, block, digest, run).

    ``n`` is the number of nodes in the tree at this level.  Where one is left, it
    is the root and gets no further parent.
    """
    digits = [F.floor(F.col("place") / FANOUT ** k) % FANOUT for k in range(DIGITS)]
    # Grouping by more columns needs no other partitioning: this is the tier's only shuffle.
    rolled = nodes.select("tree", "n", F.floor(F.col("place") / BLOCK).alias("block"), "digest", "row",
                          *[d.cast("int").alias(f"d{k}") for k, d in enumerate(digits)]).repartition("tree", "block")
    for k in range(DIGITS):
        higher = [f"d{j}" for j in range(k + 1, DIGITS)]
        run = F.array_sort(F.collect_list(F.struct(F.col(f"d{k}").alias("digit"), "digest", F.col("row" if k == 0 else "run").alias("inner"))))
        rolled = rolled.groupBy("tree", "n", "block", *higher).agg(run.alias("run")).withColumn(
            "digest", F.when(F.col("n") > FANOUT ** k, F.sha2(F.concat_ws("", "run.digest"), 256)).otherwise(F.col("run")[0].digest))
    return rolled


def _tiers(nodes: DataFrame, most: int) -> list[DataFrame]:
    """Blocks of ``nodes``, blocks of those, and so on, until each tree is a single block; ``most`` nodes are in the largest."""
    tiers = [saved(_blocks(nodes), "manifest-blocks")]
    while most > BLOCK:
        most = -(-most // BLOCK)
        nodes = tiers[-1].select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("place"), "digest", F.lit(None).cast("int").alias("row"))
        tiers.append(saved(_blocks(nodes), "manifest-blocks"))
    return tiers


def _unfolded(tiers: list[DataFrame], tops: DataFrame, keep: Sequence[str]) -> DataFrame:
    """(row, path, *keep) for every leaf below ``tops`` (tree, path, *keep)."""
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(tiers):
        ways = above.select(F.col("tree").alias("of"), "place", "path", *keep)
        rows = blocks.join(ways, (F.col("tree") == F.col("of")) & (F.col("block") == F.col("place")))
        rows = rows.select("tree", "n", F.col("block").alias("place"), "run", "path", *keep)
        for k in reversed(range(DIGITS)):
            rows = rows.select("tree", "n", "place", "path", *keep, F.col("run.digest").alias("all"), F.posexplode("run").alias("at", "child"))
            level = F.struct(F.concat_ws("", F.slice("all", F.lit(1), F.col("at"))).alias("before"),
                             F.concat_ws("", F.slice("all", F.col("at") + 2, F.lit(FANOUT))).alias("after"))
            rows = rows.select("tree", "n", (F.col("place") * FANOUT + F.col("child.digit")).alias("place"), F.col("child.inner").alias("run"),
                               F.when(F.col("n") > FANOUT ** k, F.concat(F.array(level), "path")).otherwise(F.col("path")).alias("path"), *keep)
        above = rows
    return above.select(F.col("run").alias("row"), "path", *keep)


def merkle_proofs(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """All ``rows`` with their proofs: path, subroot (of the group's tree) and root (of everything).

    ``leaf`` names the digest column.  Rows of a group are in ascending ``order``, null first,
    and equal ones by digest; groups are in ascending order, null first.  Repeated rows are
    leaves of their own.  All other columns are carried along, so pass small ones only;
    the three new ones replace any of the same name.  An empty table has no root and gives no rows.
    """
    whole = F.struct(*[F.col(c) for c in rows.columns if c not in ("path", "subroot", "root")]).alias("row")
    first = [F.asc_nulls_first("g"), F.asc_nulls_first("o"), F.asc("digest")]
    numbered = number_rows(rows.select(F.col(group).alias("g"), F.col(order).alias("o"), F.col(leaf).alias("digest"), whole), first, "at")
    # A group is known by the position of its first row, which also puts the groups in order.
    sizes = saved(numbered.groupBy("g").agg(F.min("at").alias("tree"), F.count("*").alias("n")).withColumnRenamed("g", "of"), "manifest-groups")
    most, groups = sizes.agg(F.coalesce(F.max("n"), F.lit(0)), F.count("*")).first()
    nodes = numbered.join(sizes, F.col("g").eqNullSafe(F.col("of"))).select("tree", "n", (F.col("at") - F.col("tree")).alias("place"), "digest", "row")
    trees = _tiers(nodes, most)

    subroots = trees[-1].select("digest", F.struct("tree", F.col("digest").alias("subroot")).alias("row"))
    top = number_rows(subroots, [F.asc("row.tree")], "place", "n", partitions=1 + groups // 100_000)
    tops = _tiers(top.withColumn("tree", F.lit(0).cast("long")), groups)
    root = tops[-1].select("tree", F.array().cast(PATH_TYPE).alias("path"), F.col("digest").alias("root"))
    ways = _unfolded(tops, root, ["root"]).select("row.tree", "row.subroot", "path", "root")
    return _unfolded(trees, ways, ["subroot", "root"]).select("row.*", "subroot", "root", "path")
