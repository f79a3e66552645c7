"""Token files in directly addressable codes.

An id is split into chunks of eight bits, lowest first.  Level 0 holds the first
chunk of every id, level 1 the second chunk of those that need one, and so on.
A bitmap beside each level marks the ids that continue, and a directory holds the
number of marks before every 512th bit, so the place of an id's next chunk is one
directory entry plus the marks in at most 64 bytes.  Any id can thus be read
without decoding its block.

The files are Parquet, one row for each block of consecutive documents, so they
can be written to and read from any store that Spark reaches, and the output of a
lost task is never seen.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.token_encoder import encoded, encoder_factory

#: Bits of a bitmap that one entry of its rank directory stands for.
RANK_BITS = 512
BLOCK_SCHEMA = "part int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, codes binary"


def pack_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of the ids (each below 2**32)."""
    rest, levels = ids.astype(np.uint32), []
    while True:
        more = rest >= 256
        marks = np.packbits(more, bitorder="little")
        steps = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint64) if len(more) else []
        ranks = np.concatenate([[0], np.cumsum(steps)[:-1]]).astype("<u8") if len(more) else np.zeros(0, "<u8")
        levels.append(struct.pack("<Q", len(rest)) + ranks.tobytes() + marks.tobytes() + (rest & 255).astype(np.uint8).tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            return struct.pack("<B", len(levels)) + b"".join(levels)


class PackedIds:
    """Reads ids from the output of ``pack_ids``."""

    def __init__(self, codes: bytes):
        self.levels, at = [], 1
        for _ in range(codes[0]):
            n, = struct.unpack_from("<Q", codes, at)
            ranks = np.frombuffer(codes, "<u8", -(-n // RANK_BITS), at + 8)
            marks = np.frombuffer(codes, np.uint8, -(-n // 8), at + 8 + ranks.nbytes)
            at += 8 + ranks.nbytes + marks.nbytes
            self.levels.append((ranks, marks, np.frombuffer(codes, np.uint8, n, at)))
            at += n

    def __len__(self) -> int:
        return len(self.levels[0][2])

    def __getitem__(self, i: int) -> int:
        """The ``i``-th id, by one step in each of its levels."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = shift = 0
        for ranks, marks, chunks in self.levels:
            value |= int(chunks[i]) << shift
            if not marks[i >> 3] >> (i & 7) & 1:
                break
            block = i // RANK_BITS
            before = np.unpackbits(marks[block * RANK_BITS // 8:(i >> 3) + 1], bitorder="little")
            i, shift = int(ranks[block]) + int(before[:i - block * RANK_BITS].sum()), shift + 8
        return value

    def all(self) -> np.ndarray:
        """Every id, in order."""
        out = np.zeros(0, np.uint32)
        for _, marks, chunks in reversed(self.levels):
            here = chunks.astype(np.uint32)
            if len(out):
                here[np.unpackbits(marks, count=len(here), bitorder="little").astype(bool)] |= out << np.uint32(8)
            out = here
        return out


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, block_tokens: int = 1 << 19) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to ``path`` in ascending doc_id.

    Each document ends with ``end_id``.  A null text is empty; null ids come
    first; rows with the same id are kept, in the order of their texts' hashes.
    Columns other than these two are not read.  A block closes at the first
    document that takes it to ``block_tokens``.
    """
    make = encoder_factory(docs.sparkSession, tokenizer_path)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = make(), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4")
        start, size, ids, doc_ids, lengths = 0, 0, [], [], []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "start": pa.array([start], pa.int64()),
                "n_tokens": pa.array([size], pa.int64()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())), "codes": pa.array([pack_ids(np.concatenate(ids))], pa.binary())})

        for batch in batches:
            keys = batch.column("doc_id")
            for row, found in encoded(batch.column("text"), encoder):
                ids += [np.frombuffer(found, encoder.dtype), end]
                doc_ids.append(keys[row].as_py())
                lengths.append(len(ids[-2]) + 1)
                size += lengths[-1]
                if size >= block_tokens:
                    yield block()
                    start, size, ids, doc_ids, lengths = start + size, 0, [], [], []
        if doc_ids:
            yield block()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_tie"))
     .repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie").drop("_tie")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: doc_id, start (ids before it in all files), ids (little-endian, 32 bits)."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each writing task, so this window and its broadcast stay small.
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead")))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("ahead"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, ends = PackedIds(row["codes"]).all().astype("<u4"), np.cumsum(row["lengths"])
                starts = ends - np.array(row["lengths"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["start"] + starts, pa.int64()),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())})

    return placed.select("start", "doc_ids", "lengths", "codes").mapInArrow(documents, "doc_id long, start long, ids binary")
