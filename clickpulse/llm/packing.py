"""Packing of documents into training sequences by cutting-stock column generation.

A document's tokens fill as many whole sequences as they can; what is left over is
an item of 1 to ``size - 1`` tokens.  The numbers of items of each length are the
demands of a linear program whose columns are patterns, that is, sets of items that
share a sequence.  Patterns are generated as needed: a knapsack over the program's
prices finds the best new one, until none would help.  Whole uses of each pattern
are then dealt to the documents by their rank among those of equal length.  The few
items that rounding or ill-filled patterns leave over are laid end to end and cut at
the sequence ends, so they cost no padding.

The linear program sees only the histogram, of fewer than ``size`` numbers, however
many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.common import free_worker, saved
from clickpulse.llm.token_encoder import KEPT_WORDS, encoded, encoder_factory

SLOT_SCHEMA = "length int, first long, past long, per_sequence long, sequence long, at long"


def filled_best(prices: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """For each length, the most valuable set of items within ``size`` that holds it, as columns of item counts.

    One dynamic program over all room sizes serves every length: what an item
    leaves free is filled as well as that much room can be.
    """
    worth, last = np.zeros(size + 1), np.full(size + 1, -1)
    fits = np.searchsorted(lengths, np.arange(size + 1), side="right")
    for room in range(1, size + 1):
        worth[room] = worth[room - 1]
        if n := fits[room]:
            with_item = worth[room - lengths[:n]] + prices[:n]
            best = int(with_item.argmax())
            if with_item[best] > worth[room] + 1e-12:
                worth[room], last[room] = with_item[best], best
    # The next smaller room whose last item counts.
    taken = np.maximum.accumulate(np.where(last >= 0, np.arange(size + 1), 0))
    counts, columns = np.eye(len(lengths)), np.arange(len(lengths))
    room = taken[size - lengths]
    while (open_ := room > 0).any():
        columns, room = columns[open_], room[open_]
        item = last[room]
        counts[item, columns] += 1
        room = taken[room - lengths[item]]
    return counts


def first_patterns(lengths: np.ndarray, demand: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns that meet the demand, and how often to use each (not whole times).

    Fill a sequence with the longest items left, use it until one length runs out, repeat.
    Column ``j`` is the pattern that uses up length ``j``.
    """
    m, left = len(lengths), demand.astype(float)
    patterns, uses = np.diag((size // lengths).astype(float)), np.zeros(m)
    while (there := np.flatnonzero(left > 0)).size:
        counts, room, k = np.zeros(m), size, len(there)
        while k := int(np.searchsorted(lengths[there[:k]], room, side="right")):
            item = there[k - 1]
            counts[item] = int(min(room // lengths[item], max(1, left[item])))
            room -= int(counts[item]) * int(lengths[item])
            k -= 1
        ratio = np.where(counts > 0, left / np.where(counts > 0, counts, 1), np.inf)
        out = int(ratio.argmin())
        left -= ratio[out] * counts
        left[out] = 0
        left[left < 1e-9] = 0
        patterns[:, out], uses[out] = counts, ratio[out]
    return patterns, uses


def improved_patterns(pool: np.ndarray, lengths: np.ndarray, demand: np.ndarray, size: int, gap: float
                      ) -> tuple[np.ndarray, np.ndarray]:
    """Column generation: the linear program's patterns and uses, from the columns of ``pool`` and generated ones.

    The simplex method starts from patterns of a single length, whose matrix is
    diagonal, and its inverse is computed anew every 50 steps, so errors don't add up.  If
    the matrix turns out singular all the same, the patterns of the last sound one are the result.
    Columns are generated when those at hand save nothing more, at prices between the
    program's own and plain length, which keeps them from swinging.  Ends within
    ``gap`` of the optimum, or when 100 steps save less than a tenth of it.
    """
    patterns = np.diag((size // lengths).astype(float))
    bound, steps, sound = float(lengths @ demand) / size, 0, None
    while True:
        if steps % 50 == 0:
            try:
                inverse = np.linalg.inv(patterns)
            except np.linalg.LinAlgError:
                return sound
            uses = inverse @ demand
            if uses.min() < -1e-6 * demand.max():
                return sound
            uses, prices = np.maximum(uses, 0), inverse.sum(axis=0)
            if steps % 100 == 0:
                if steps and uses.sum() > (1 - gap / 10) * before:
                    return patterns, uses
                before = uses.sum()
            values, sound = prices @ pool, (patterns.copy(), uses)
        if uses.sum() <= (1 + gap) * bound:
            return patterns, uses
        if values.max() <= 1 + 1e-6:
            for own in (0.3, 1):
                fair = np.maximum(own * prices + (1 - own) * lengths / size, 0)
                pool = filled_best(fair, lengths, size)
                # Prices under which no set of items is worth more than a sequence give a lower bound.
                bound = max(bound, float(fair @ demand) / float((fair @ pool).max()))
                values = prices @ pool
                if values.max() > 1 + 1e-6:
                    break
            else:
                return patterns, uses
        enters = int(values.argmax())
        change = inverse @ pool[:, enters]
        if change.max() <= 1e-6:
            return sound
        ratio = np.where(change > 1e-6, uses / np.where(change > 1e-6, change, 1), np.inf)
        # Of those that run out first, the one with the largest change keeps the matrix far from singular.
        leaves = int(np.where(ratio <= ratio.min() + 1e-9, change, 0).argmax())
        step, row, saved_each = uses[leaves] / change[leaves], inverse[leaves] / change[leaves], values[enters] - 1
        uses = np.maximum(uses - step * change, 0)
        uses[leaves] = step
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        prices = prices - saved_each * row
        values = values - saved_each * (row @ pool)
        patterns[:, leaves] = pool[:, enters]
        steps += 1


def solve_patterns(lengths: np.ndarray, demand: np.ndarray, size: int, gap: float = 0.001
                   ) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many whole times to use each, without exceeding any demand.

    The sequences are at most ``1 + gap`` times as many as the optimum, before uses
    are rounded down, unless the program all but stood still before.  If the first
    patterns are that good, no column can save more than the gap and none is generated.
    """
    if not len(lengths):
        return []
    patterns, uses = first_patterns(lengths, demand, size)
    if uses.sum() * size > (1 + gap) * float(lengths @ demand):
        better, fewer = improved_patterns(patterns, lengths, demand, size, gap)
        if fewer.sum() < uses.sum():
            patterns, uses = better, fewer
    whole = np.floor(uses + 1e-6)
    # Rounding errors must not ask for more items than there are: each pattern gives way by its scarcest length.
    asked = patterns @ whole
    share = np.where(asked > demand, demand / np.maximum(asked, 1), 1)
    whole = np.floor(whole * np.where(patterns > 0, share[:, None], 1).min(axis=0) + 1e-9).astype(np.int64)
    return [(patterns[:, j].astype(np.int64), int(whole[j])) for j in np.flatnonzero(whole)]


def slots(lengths: np.ndarray, demand: np.ndarray, size: int) -> tuple[list[tuple], int, int]:
    """Where the items of each length go, by their rank; the sequences used; the tokens laid end to end.

    A row says that items ``first`` to ``past - 1`` of a length lie ``per_sequence``
    to a sequence, from ``sequence`` on and place ``at`` in it.  If ``per_sequence``
    is 0, they lie end to end from token ``at`` of the stream behind the patterns.
    """
    rows, taken, sequence, stream = [], np.zeros(len(lengths), np.int64), 0, 0
    for pattern, times in solve_patterns(lengths, demand, size):
        # Emptier sequences would cost padding; their items are cut to fit instead.
        if size - int(pattern @ lengths) > size // 100:
            continue
        at = 0
        for k in np.flatnonzero(pattern):
            n = int(pattern[k])
            rows.append((int(lengths[k]), int(taken[k]), int(taken[k] + n * times), n, sequence, at))
            taken[k] += n * times
            at += n * int(lengths[k])
        sequence += times
    for k in np.flatnonzero(demand > taken):
        rows.append((int(lengths[k]), int(taken[k]), int(demand[k]), 0, sequence, stream))
        stream += int(demand[k] - taken[k]) * int(lengths[k])
    return rows, sequence, stream


def stream_cuts(at: int, n: int, stream: int, size: int) -> list[tuple[int, int, int]]:
    """(sequence, place there, length) of the pieces of ``n`` tokens from token ``at`` of the stream.

    A short sequence needs no padding at a power of two, so the end of the stream is
    split into such sequences.
    """
    out, whole = [], stream // size * size
    while n:
        if at < whole:
            sequence, place, end = at // size, at % size, size
        else:
            sequence, place = whole // size, at - whole
            sizes = [1 << b for b in reversed(range(size.bit_length())) if (stream - whole) >> b & 1]
            while place >= sizes[0]:
                sequence, place = sequence + 1, place - sizes.pop(0)
            end = sizes[0]
        out.append((sequence, place, min(n, end - place)))
        at, n = at + out[-1][2], n - out[-1][2]
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 1024, max_words: int = KEPT_WORDS) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    Each text is encoded whole and followed by ``end_id``; a null text is empty, and
    repeated rows are packed each for itself.  Returns a row for each piece: doc_id,
    start (its document's tokens before it), length, doc_tokens, sequence_id, offset
    (its place there) and ids (little-endian, 32 bits).  Other columns are not read.
    Each worker keeps the ids of up to ``max_words`` words.
    """
    spark, make = docs.sparkSession, encoder_factory(docs.sparkSession, tokenizer_path, max_words)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = make(), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        ranks, full = [0] * size, 0
        for batch in batches:
            ids = [found + end for _, found in encoded(batch.column("text"), encoder)]
            n = [len(x) // encoder.width for x in ids]
            seen, fulls = [], []
            for x in n:
                seen.append(ranks[x % size])
                fulls.append(full)
                ranks[x % size] += 1
                full += x // size
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "part": pa.array([part] * len(n), pa.int32()),
                "n": pa.array(n, pa.int64()), "rank": pa.array(seen, pa.int64()), "full_before": pa.array(fulls, pa.int64()),
                "ids": pa.array(ids, pa.binary())})

    table = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        tokens, "doc_id long, part int, n long, rank long, full_before long, ids binary")
        .withColumn("row", F.monotonically_increasing_id()), "packing-tokens")
    items = table.select("row", "part", "rank", "full_before", (F.col("n") % size).cast("int").alias("length"),
                         F.floor(F.col("n") / size).alias("n_full"))

    # Ranks within a task become ranks among all items of a length.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = saved(items.groupBy("part", "length").agg(F.count("*").alias("n"), F.sum("n_full").alias("n_full"))
                   .withColumn("ahead", F.coalesce(F.sum("n").over(before), F.lit(0))), "packing-counts")
    demand = sorted((r.length, r.n) for r in counts.where("length > 0").groupBy("length").agg(F.sum("n").alias("n")).collect())
    rows, packed, stream = slots(np.array([x for x, _ in demand], np.int64), np.array([n for _, n in demand], np.int64), size)
    plan = spark.createDataFrame(rows, SLOT_SCHEMA)
    # One row for each task of the encoding.
    full = (counts.groupBy("part").agg(F.sum("n_full").alias("n_full"))
            .select("part", F.coalesce(F.sum("n_full").over(Window.orderBy("part").rowsBetween(
                Window.unboundedPreceding, -1)), F.lit(0)).alias("full_ahead")))
    ranked = (items.join(counts.select("part", "length", "ahead"), ["part", "length"]).join(F.broadcast(full), "part")
              .withColumn("rank", F.col("rank") + F.col("ahead")))
    # The plan has a few rows for each of fewer than ``size`` lengths.
    slot = F.broadcast(plan.withColumnRenamed("length", "of"))
    full_from = packed + stream // size + size.bit_length()
    placed = (ranked.join(slot, (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past")), "left")
              .select("row", (F.col("full_ahead") + F.col("full_before") + full_from).alias("full_at"),
                      (F.col("rank") - F.col("first")).alias("turn"), "per_sequence", "sequence", "at"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            out: list[tuple] = []
            for i in range(batch.num_rows):
                doc_id, n, ids, full_at, turn, each, sequence, at = (c[i].as_py() for c in batch.columns)
                ids = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4")
                start, rest = n // size * size, n % size
                places = [(k * size, size, full_at + k, 0) for k in range(n // size)]
                if rest and each:
                    places.append((start, rest, sequence + turn // each, at + turn % each * rest))
                elif rest:
                    for k, place, length in stream_cuts(at + turn * rest, rest, stream, size):
                        places.append((start, length, sequence + k, place))
                        start += length
                out += [(doc_id, a, m, n, s, o, ids[a:a + m].tobytes()) for a, m, s, o in places]
                if len(out) >= 2000 or i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, pa.int64()) for x in list(zip(*out, strict=True))[:6]] + [pa.array([x[6] for x in out], pa.binary())],
                        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
                    out = []

    # The placements are small rows: they are hashed, and the tokens stream past unsorted.
    return (table.select("row", "doc_id", "n", "ids").join(placed.hint("shuffle_hash"), "row")
            .select("doc_id", "n", "ids", "full_at", "turn", "per_sequence", "sequence", "at")
            .mapInArrow(pieces, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))
