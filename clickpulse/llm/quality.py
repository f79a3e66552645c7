"""Quality rules: counts within each text, and lines that a host repeats across documents.

Lines that many documents of one host share, such as menus and notices, say nothing
about a document.  They are counted over the whole table and taken out, and the rules
judge what is left as well: a document of which too little is left is rejected.  Exact copies of a document count once: they
are for deduplication to handle, and don't make their lines boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import mixed, saved, segment_sums, span_hashes, text_chunks, word_spans

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it has occurred before."""
    _, first, which, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return n[which] > 1, again


@dataclass
class Measured:
    """Counts of each text, and its lines: borders, owning text, hash of the normal form, whether it has a word."""

    counts: dict[str, np.ndarray]
    borders: np.ndarray
    owner: np.ndarray
    normal: np.ndarray
    held: np.ndarray


def measured(raw: np.ndarray, bounds: np.ndarray) -> Measured:
    """All texts ``raw[bounds[i]:bounds[i + 1]]`` at once."""
    symbols = np.isin(np.arange(256), list(b"#*$%&|<>"))
    n = len(bounds) - 1
    starts, ends, words = word_spans(raw, bounds)
    letters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])  # code points before each byte
    chars = letters[ends] - letters[starts]
    salt = mixed(np.arange(n, dtype=np.uint64))
    owner = np.repeat(np.arange(n), np.diff(words))

    # Words in three-word windows that their text holds twice or more.
    hashes, covered = span_hashes(raw, starts, ends), np.zeros(len(starts), bool)
    if len(starts) > 2:
        window = mixed(mixed(mixed(hashes[:-2]) + hashes[1:-1]) + hashes[2:]) + salt[owner[:-2]]
        inside = np.flatnonzero(owner[:-2] == owner[2:])
        twice = inside[repeats(window[inside])[0]]
        for k in range(3):
            covered[twice + k] = True

    # Lines with a word: from one line break or text border to the next.
    breaks = np.flatnonzero(raw == 10)
    line_starts = np.union1d(bounds[:-1], breaks[breaks < len(raw)] + 1)
    line_starts = line_starts[line_starts < len(raw)]
    borders = np.append(line_starts, len(raw))
    line_ends = borders[1:] - (raw[borders[1:] - 1] == 10)
    line_words = np.append(np.searchsorted(starts, line_starts), len(starts))
    held = np.diff(line_words) > 0
    line_owner = np.searchsorted(bounds, line_starts, side="right") - 1
    exact = span_hashes(raw, line_starts[held], line_ends[held]) + salt[line_owner[held]]
    again = np.zeros(len(line_starts), bool)
    again[np.flatnonzero(held)[repeats(exact)[1]]] = True

    # A line's normal form: its words in order, in lower case, each digit as 0.
    plain = np.where((raw >= 65) & (raw <= 90), raw + 32, raw)
    plain = np.where((raw >= 48) & (raw <= 57), 48, plain).astype(np.uint8)
    place = np.arange(len(starts)) - np.repeat(line_words[:-1], np.diff(line_words))
    each = mixed(span_hashes(plain, starts, ends) + mixed(place.astype(np.uint64)))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(each)])
    normal = mixed(total[line_words[1:]] - total[line_words[:-1]]).view(np.int64)
    return Measured({"n_words": np.diff(words), "word_chars": segment_sums(chars, words), "n_symbols": segment_sums(symbols[raw].astype(np.int64), bounds),
                     "n_dup_lines": np.bincount(line_owner, again, n).astype(np.int64), "n_repeat_words": segment_sums(covered.astype(np.int64), words)},
                    borders, line_owner, normal, held)


def list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct normalised lines of each text."""
    for batch in batches:
        for rows, raw, bounds in text_chunks(batch.column("text")):
            found = measured(raw, bounds)
            starts = np.searchsorted(found.owner, np.arange(len(bounds)))
            lines = [np.unique(found.normal[i:j][found.held[i:j]]) for i, j in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c)[rows] for c in ("host", "copy")}, "lines": pa.array(lines, pa.list_(pa.int64()))})


def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of each text, the text without its ``shared`` lines, and the counts of that rest."""
    for batch in batches:
        for rows, raw, bounds in text_chunks(batch.column("text")):
            whole, shared = measured(raw, bounds), batch.column("shared")[rows]
            salt = mixed(np.arange(len(bounds), dtype=np.uint64))
            keys = pc.list_flatten(shared).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + salt[pc.list_parent_indices(shared).to_numpy()]
            cut = whole.held & np.isin(whole.normal.view(np.uint64) + salt[whole.owner], keys)
            left = np.repeat(~cut, np.diff(whole.borders))
            rest, rest_bounds = raw[left], np.concatenate([[0], np.cumsum(left)])[bounds].astype(np.int64)
            again = measured(rest, rest_bounds).counts if cut.any() else whole.counts
            text = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(rest_bounds), pa.py_buffer(rest)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id")[rows], **{c: pa.array(whole.counts[c], pa.int64()) for c in COUNTS}, "rest": text.cast(pa.string()),
                **{f"rest_{c}": pa.array(again[c], pa.int64()) for c in COUNTS}})


def judge_quality(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeated: float = 0.5,
                  max_documents: int = 10, min_left: float = 0.5) -> DataFrame:
    """Counts and verdicts for each row of ``docs`` (doc_id, text and the ``host`` column).

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` of them in
    repeated three-word windows.  ``rest``: the text without lines found in more than
    ``max_documents`` different documents of the host, however many it has;
    ``boilerplate_chars``: the characters in words of those lines.
    ``kept``: neither the text nor its rest fails, and the rest has at least ``min_left`` of the characters.
    A null text is empty; rows without a host share one; repeated rows are judged alike.
    Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                        F.xxhash64("text").alias("copy"), "text")
    lines = saved(texts.select("host", "copy", "text").mapInArrow(list_lines, "host string, copy long, lines array<long>"), "text-lines")
    each = lines.dropDuplicates(["host", "copy"]).select("host", "copy", F.explode("lines").alias("line"))
    common = each.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents).select("host", "line")
    shared = each.join(common, ["host", "line"], "left_semi").groupBy("host", "copy").agg(F.collect_list("line").alias("shared"))
    judged = texts.join(shared, ["host", "copy"], "left").select("doc_id", "text", "shared").mapInArrow(
        take_out, "doc_id long, " + "".join(f"{c} long, " for c in COUNTS) + "rest string, " + ", ".join(f"rest_{c} long" for c in COUNTS))

    def failed(part: str) -> Column:
        return (F.col(f"{part}n_words") < min_words) | (F.col(f"{part}n_repeat_words") > max_repeated * F.col(f"{part}n_words"))

    return judged.select("doc_id", *COUNTS, "rest", (F.col("word_chars") - F.col("rest_word_chars")).alias("boilerplate_chars"), failed("").alias("base_failed"),
                         (~failed("") & ~failed("rest_") & (F.col("rest_word_chars") >= min_left * F.col("word_chars"))).alias("kept"))
