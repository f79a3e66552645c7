"""Near-duplicate documents by an LSH forest over MinHash signatures.

Two documents are linked if their sets of word shingles are alike enough; groups are
the connected components of the links.

1. Documents with equal sets become one node.  A node's signature has 64 MinHash
   values.
2. The forest sorts the nodes in 16 orders, each starting at another four values.
   Nodes that share at least those four are neighbours.  Small regions of neighbours
   are compared at once; a large one goes deeper: it is cut along its order, where
   the longest common prefixes lie together, and its parts are tied to one another,
   so that no pair is lost.  Comparing signatures leaves rough groups.
3. Within each rough group links are confirmed on the full sets.  A group is searched
   from document to document, so it gives as many links as it has nodes, not pairs.
   A large group is first dealt into blocks twice over, which joins nearly all that
   belongs together.  Only what is still apart from the group's largest part then meets
   all of the group, block by block.

A pair right at a limit of 0.8 goes unseen in all 16 orders with a chance of 2 in
10,000, at 0.85 of 1 in 100,000, and a group breaks only if each link across goes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import free_worker, mixed, saved, span_hashes, text_chunks, word_spans
from clickpulse.llm.components import components

VALUES, DEPTH = 64, 4
TREES = VALUES // DEPTH
#: Nodes of a region, and of a block of a rough group, that are compared at once.
REGION, BLOCK, BLOCK_SHINGLES = 1000, 1500, 1_000_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    A-Z count as a-z.  A text of fewer words is one shingle; one without words has none.
    """
    for _, raw, bounds in text_chunks(texts):
        raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
        starts, ends, words = word_spans(raw, bounds)
        hashes = span_hashes(raw, starts, ends)
        n = max(0, len(hashes) - width + 1)
        rolled = np.zeros(n, np.uint64)
        for k in range(width):
            rolled = mixed(rolled + hashes[k:k + n])
        for a, b in zip(words[:-1], words[1:], strict=True):
            if b - a >= width:
                yield np.unique(rolled[a:b - width + 1])
            elif b > a:
                short = np.full(1, b - a, np.uint64)
                for k in range(a, b):
                    short = mixed(short + hashes[k:k + 1])
                yield short
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The smallest of the set's values under each of the hash functions that ``seeds`` gives."""
    low = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32)[None, :]
    high = (shingles >> np.uint64(32)).astype(np.uint32)[None, :]
    least = np.full(len(seeds), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 4096):
        x = (low[:, at:at + 4096] ^ seeds[:, :1]) * seeds[:, 1:2]
        x ^= x >> np.uint32(15)
        x += high[:, at:at + 4096]
        x *= seeds[:, 2:]
        x ^= x >> np.uint32(16)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each document's number of shingles, the identity of its set, its signature and its key in each order."""
    free_worker()
    seeds = mixed(np.arange(1, 3 * VALUES + 1, dtype=np.uint64)).astype(np.uint32).reshape(VALUES, 3) | np.uint32(1)
    for batch in batches:
        n, ones, twos, signs, keys = [], [], [], [], []
        for s in shingle_sets(batch.column("text"), width):
            n.append(len(s))
            ones.append(int(s.sum(dtype=np.uint64).view(np.int64)))
            twos.append(int(mixed(s).sum(dtype=np.uint64).view(np.int64)))
            values = signature(s, seeds) if len(s) else np.zeros(VALUES, np.uint32)
            signs.append((values & 255).astype(np.uint8).tobytes())
            key = np.arange(TREES, dtype=np.uint64)
            for column in values.reshape(TREES, DEPTH).T:
                key = mixed(key + column)
            keys.append(key.view(np.int64))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "n": pa.array(n, pa.int64()), "one": pa.array(ones, pa.int64()),
            "two": pa.array(twos, pa.int64()), "sign": pa.array(signs, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64()))})


def runs(batches: Iterator[pa.RecordBatch], limit: int | None = None) -> Iterator[tuple[int, pa.Table, bool]]:
    """Rows with equal ``key`` of sorted batches, as (key, rows, whether more is or may be elsewhere).

    Runs of one row inside a partition are left out.  A run is cut at ``limit`` rows.
    """
    held: list[pa.RecordBatch] = []
    size, first = 0, True
    for batch in batches:
        keys = batch.column("key").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else [0]
        # Only the first and last runs of a batch, and those of two rows or more, matter.
        for k in sorted({0, len(cuts) - 2, *np.flatnonzero(np.diff(cuts) > 1).tolist()} if len(keys) else ()):
            a, b = int(cuts[k]), int(cuts[k + 1])
            if held and held[0].column("key")[0].as_py() != keys[a]:
                if size > 1 or first:
                    yield held[0].column("key")[0].as_py(), pa.Table.from_batches(held), first
                held, size, first = [], 0, False
            while limit and size + b - a > limit:
                take = limit - size
                yield int(keys[a]), pa.Table.from_batches([*held, batch.slice(a, take)]), True
                held, size, a, first = [], 0, a + take, True
            if b > a:
                held.append(batch.slice(a, b - a))
                size += b - a
    if held:
        yield held[0].column("key")[0].as_py(), pa.Table.from_batches(held), True


def rough_links(batches: Iterator[pa.RecordBatch], alike: float) -> Iterator[pa.RecordBatch]:
    """Links between neighbours with like signatures, one fewer than there are nodes in each group.

    Where a region is cut, its groups are linked to a node that stands for the region.
    """
    a, b = [], []
    for key, rows, cut in runs(batches, REGION):
        nodes = rows.column("node").to_numpy()
        signs = np.frombuffer(b"".join(rows.column("sign").to_pylist()), np.uint8).reshape(len(nodes), VALUES)
        left = np.arange(len(nodes))
        while len(left):
            seed, left, near = left[0], left[1:], [left[0]]
            if cut:
                a.append(int(nodes[seed]))
                b.append(-1 - (key & (1 << 62) - 1))
            while near and len(left):
                like = (signs[left] == signs[near.pop()]).sum(axis=1) >= alike * VALUES
                near += left[like].tolist()
                a += nodes[left[like]].tolist()
                b += [int(nodes[seed])] * int(like.sum())
                left = left[~like]
        if len(a) > 50_000:
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
            a, b = [], []
    yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def exact_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links confirmed on full sets, one fewer than there are nodes in each group found."""
    for _, rows, _ in runs(batches):
        nodes, at = np.unique(rows.column("node").to_numpy(), return_index=True)
        sets = [np.frombuffer(rows.column("shingles")[int(i)].as_py(), np.uint64) for i in at]
        sizes = np.array([len(s) for s in sets])
        names, items = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        mark, left, a, b = np.zeros(len(names), np.int32), np.ones(len(nodes), bool), [], []
        held, held_items, held_starts = np.arange(len(nodes)), items, ends - sizes
        for seed in range(len(nodes)):
            if not left[seed]:
                continue
            left[seed], near = False, [seed]
            while near:
                x = near.pop()
                if left[held].sum() < len(held) // 2:  # leave out what has been reached
                    held = np.flatnonzero(left)
                    held_items = np.concatenate([items[ends[i] - sizes[i]:ends[i]] for i in held] or [items[:0]])
                    held_starts = np.cumsum(sizes[held]) - sizes[held]
                if not len(held):
                    break
                own = items[ends[x] - sizes[x]:ends[x]]
                mark[own] = 1
                both = np.add.reduceat(mark[held_items], held_starts)
                mark[own] = 0
                found = held[left[held] & (100 * both >= percent * (sizes[held] + sizes[x] - both))]
                left[found] = False
                near += found.tolist()
                a += nodes[found].tolist()
                b += [int(nodes[seed])] * len(found)
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def confirmed_links(docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links, confirmed on full sets, between ``nodes`` (node, id, hash, n, one, keys) that share one of their keys."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # repeated rows have the same id and text
        for batch in batches:
            rows, found = [], []
            known = zip(*(batch.column(c).to_pylist() for c in ("node", "n", "one")), strict=True)
            for row, ((node, n, one), s) in enumerate(zip(known, shingle_sets(batch.column("text"), width), strict=True)):
                if node not in seen and len(s) == n and int(s.sum(dtype=np.uint64).view(np.int64)) == one:
                    seen.add(node)
                    rows.append(row)
                    found.append(s.tobytes())
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_pydict({"node": batch.column("node").take(taken), "keys": batch.column("keys").take(taken),
                                              "shingles": pa.array(found, pa.binary())})

    same_row = (F.col("text_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id"))
    full = (docs.join(nodes.hint("shuffle_hash"), same_row).select("node", "n", "one", "keys", "text")
            .mapInArrow(sets, "node long, keys array<long>, shingles binary"))
    return (full.select(F.explode("keys").alias("key"), "node", "shingles").repartition("key").sortWithinPartitions("key")
            .mapInArrow(lambda it: exact_links(it, percent), "a long, b long"))


def blocks(which: str = "true") -> Column:
    """Into how many blocks a group's nodes go, by their number and the size of their sets."""
    return F.ceil(F.greatest(F.expr(f"count_if({which})") / BLOCK, F.expr(f"sum(if({which}, n, 0))") / BLOCK_SHINGLES)).cast("int")


def block_of(count: Column, deal: Column) -> Column:
    return F.pmod(F.xxhash64("node", deal), count).cast("int")


def still_apart(groups: DataFrame, linked: DataFrame) -> DataFrame:
    """The nodes of large groups that aren't yet one component, with ``keys`` by which the unlinked ones meet all others.

    ``apart`` nodes are those outside their group's largest part.  Only they are copied for
    each block of that part; a node of that part is copied for each block of apart ones.
    """
    parts = (groups.where("blocks > 1").join(linked.select("node", F.col("component").alias("part")), "node", "left")
             .withColumn("part", F.coalesce("part", "node")))
    largest = (parts.groupBy("component", "part").agg(F.count("*").alias("size"))
               .groupBy("component").agg(F.max_by("part", F.struct("size", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    split = parts.join(largest, "component").withColumn("apart", F.col("part") != F.col("main"))
    counts = split.groupBy("component").agg(blocks("apart").alias("few"), blocks("not apart").alias("many"))
    own = block_of(F.when(F.col("apart"), F.col("few")).otherwise(F.col("many")), F.lit(0))

    def each(count: str, key: Callable[[Column], tuple[Column, Column, Column]]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count) - 1), lambda other: F.xxhash64("component", *key(other)))

    with_main = each("many", lambda other: (F.lit("main"), F.col("own"), other))
    with_apart = each("few", lambda other: (F.lit("apart"), F.least("own", other), F.greatest("own", other)))
    from_main = each("few", lambda other: (F.lit("main"), other, F.col("own")))
    return (split.join(counts, "component").withColumn("own", own)
            .withColumn("keys", F.when(F.col("apart"), F.concat(with_main, with_apart)).otherwise(from_main))
            .select("node", "id", "hash", "n", "one", "keys"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``width``-word shingles share at least ``percent`` of their union.

    Returns for each row of ``docs`` (doc_id, text): doc_id, text_hash, n_shingles,
    component_id, the smallest doc_id of its group, and kept, true for one row of each group:
    the one with the smallest doc_id, then text_hash.  Texts without words, null ones
    included, are linked with nothing, and kept.  Rows without an id group with others, but
    name a group, and are kept, only if no row in it has one.  Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    rows = saved(docs.mapInArrow(lambda it: describe(it, width), "doc_id long, text_hash long, n long, one long, two long, sign binary, keys array<long>")
                 .withColumn("row", F.monotonically_increasing_id()), "signatures")
    same = ["n", "one", "two"]
    # Of equal rows, the row number names one.
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "row")
    nodes = saved(rows.where("n > 0").groupBy(*same).agg(F.min(first).alias("first")).withColumn("node", F.col("first.row")), "sets")

    # The forest: one row for each node and order, next to those with the longest common prefix.
    tree = F.col("tree") * DEPTH + DEPTH
    forest = (rows.join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
              .select(F.col("row").alias("node"), "sign", F.posexplode("keys").alias("tree", "key"))
              .withColumn("order", F.concat(F.substr("sign", tree + 1), F.substr("sign", F.lit(1), tree)))
              .repartitionByRange("key", "order").sortWithinPartitions("key", "order").select("key", "node", "sign"))
    alike = percent / 100 - 5 * math.sqrt(percent / 100 * (1 - percent / 100) / VALUES)
    rough = components(forest.mapInArrow(lambda it: rough_links(it, alike), "a long, b long")).where("node >= 0")

    # Links confirmed within blocks, then between what they leave apart.
    members = saved(rough.join(nodes, "node").select("node", "component", F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash"), "n", "one"),
                    "members")
    groups = members.join(members.groupBy("component").agg(F.count("*").alias("nodes"), blocks().alias("blocks")).where("nodes > 1"), "component")
    deals = F.transform(F.sequence(F.lit(1), F.least("blocks", F.lit(2))),
                        lambda deal: F.xxhash64("component", deal, block_of(F.col("blocks"), deal)))
    linked = components(confirmed_links(docs, groups.withColumn("keys", deals), width, percent))
    apart = saved(still_apart(groups, linked), "apart")
    if not apart.isEmpty():
        linked = components(linked.select(F.col("node").alias("a"), F.col("component").alias("b")).union(confirmed_links(docs, apart, width, percent)))
    label = (linked.join(nodes, "node").groupBy("component").agg(F.min("first").alias("best"))
             .join(linked, "component").select("node", "best"))
    named = nodes.join(label, "node", "left").select(*same, F.coalesce("best", "first").alias("best"))
    return (rows.select("doc_id", "text_hash", "row", *same).join(named, same, "left")
            .select("doc_id", "text_hash", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("best.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.when(F.col("n") > 0, F.col("row") == F.col("best.row")).otherwise(True).alias("kept")))
