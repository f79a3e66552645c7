"""Byte-level BPE by prefix dynamic programming.

For every prefix of a text, one token only can come last in the prefix's encoding:
the one that ends there and forms a valid pair with the last token of the prefix
before it.  A pair is valid if encoding its joined bytes gives the pair back.
Storing that token for each prefix gives the encoding of every prefix at once, so
text can be appended without a second look at what went before, and after an edit
only the tokens up to the next unchanged cut are found anew.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.common import per_worker
from clickpulse.llm.token_encoder import WordIds, read_text_file

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The rank of a merge that doesn't happen.
NEVER = 1 << 40


class PrefixTokens:
    """The encoding of a growing or edited byte string, as the last token of each prefix."""

    def __init__(self, bpe: ByteBpe, data: bytes = b""):
        self.bpe, self.data, self.last = bpe, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the text; nothing stored before changes."""
        self.data += more
        self.bpe.extend(self.data, self.last)

    def truncate(self, length: int) -> None:
        """Keep the first ``length`` bytes."""
        self.data = self.data[:length]
        del self.last[length + 1:]

    def edit(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of ``data[start:end]``, keeping all prefixes up to ``start``.

        Behind the edit, a token depends on no more than the longest token's bytes
        before it and what those depend on, so once that many stored tokens in a
        row come out as before, the rest is as before.
        """
        kept = self.last[end + 1:]
        self.data = self.data[:start] + new + self.data[end:]
        del self.last[start + 1:]
        same, behind = 0, start + len(new)
        while len(self.last) <= len(self.data):
            at = len(self.last)
            self.bpe.extend(self.data, self.last, at)
            same = same + 1 if at > behind and self.last[at] == kept[at - behind - 1] else 0
            if same >= self.bpe.longest:
                self.last += kept[at - behind:]

    def tokens(self, length: int | None = None) -> list[int]:
        """The encoding of the first ``length`` bytes (all, if None)."""
        at, out = len(self.data) if length is None else length, []
        while at:
            out.append(self.last[at])
            at -= len(self.bpe.token_bytes[self.last[at]])
        return out[::-1]


class ByteBpe:
    """A byte-level vocabulary given as the ranks of its byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, max_words: int = 400_000):
        self.ranks, self.longest = ranks, max(map(len, ranks))
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        # The rank of each token, and -1 for what only ends tokens.
        self.ending = {t[i:]: -1 for t in ranks for i in range(len(t))} | ranks
        self.pattern, self.max_words = regex.compile(pattern), max_words
        self.pieces: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.edges: dict[int, tuple | None] = {}
        lengths = np.array([len(t) for t in self.token_bytes])
        self.token_ends, self.flat = np.cumsum(lengths), np.frombuffer(b"".join(self.token_bytes), np.uint8)
        self.token_lengths = lengths
        self.encode_all = WordIds(self.encode_plain, max_words).encode if pattern == SPLIT_PATTERN else self.encode_plain

    def growth(self, token: int) -> tuple[list[tuple[bytes, float]], list[tuple[bytes, float]]] | None:
        """What stands at a token's left and right edge while its bytes merge, each with the rank of the merge that ends it.

        None for a token that merging its bytes doesn't give; no encoding holds it.
        """
        if token in self.edges:
            return self.edges[token]
        data = self.token_bytes[token]
        parts, left, right = [data[i:i + 1] for i in range(len(data))], [], []
        while len(parts) > 1:
            found = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = min(found)
            if best == NEVER:
                break
            i = found.index(best)
            if i == 0:
                left.append((parts[0], best))
            if i == len(parts) - 2:
                right.append((parts[-1], best))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        whole = len(parts) == 1
        self.edges[token] = (left + [(data, NEVER)], right + [(data, NEVER)]) if whole else None
        return self.edges[token]

    def fits(self, a: int, b: int) -> bool:
        """Whether token ``b`` can follow token ``a``: no merge ever joins what stands at their border.

        A text's start, -1, goes with every token that merging gives.
        """
        if (known := self.pairs.get((a, b))) is None:
            if len(self.pairs) > 1_000_000:
                self.pairs.clear()
            known = self.growth(b) is not None
            if known and a >= 0:
                left, right = iter(self.growth(a)[1]), iter(self.growth(b)[0])
                (x, x_ends), (y, y_ends) = next(left), next(right)
            while known and a >= 0:
                joins = self.ranks.get(x + y, NEVER)
                # Of equal merges, the leftmost comes first.
                if joins < x_ends and joins <= y_ends and joins != NEVER:
                    known = False
                elif x_ends == y_ends == NEVER:
                    break
                elif x_ends <= y_ends:
                    x, x_ends = next(left)
                else:
                    y, y_ends = next(right)
            self.pairs[a, b] = known
        return known

    def extend(self, data: bytes, last: list[int], upto: int | None = None) -> None:
        """Add the last token of each longer prefix of ``data`` to ``last``."""
        ending, pairs = self.ending, self.pairs
        for end in range(len(last), (len(data) if upto is None else upto) + 1):
            for start in range(end - 1, -1, -1):
                token = ending.get(data[start:end])
                if token is None:
                    raise ValueError(f"no token gives {data[:end]!r}")
                if token >= 0:
                    pair = last[start], token
                    fits = pairs.get(pair)
                    if self.fits(*pair) if fits is None else fits:
                        last.append(token)
                        break

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of the whole text.  A lone surrogate counts as a question mark."""
        return self.encode_all([text])[0]

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """Encode each match of the split pattern for itself."""
        matches = list(map(self.pattern.findall, texts))
        if len(self.pieces) > self.max_words:
            self.pieces.clear()
        self.learn(set().union(*matches).difference(self.pieces))
        return [b"".join(map(self.pieces.__getitem__, m)) for m in matches]

    def learn(self, pieces: set[str]) -> None:
        """Keep the ids of new pieces.  In their order, each starts from the prefixes it shares with the one before."""
        state = PrefixTokens(self)
        for data, piece in sorted((p.encode("utf-8", "replace"), p) for p in pieces):
            if data in self.ranks:  # a whole token stands for itself
                ids = [self.ranks[data]]
            else:
                shared = 0
                for x, y in zip(state.data, data):
                    if x != y:
                        break
                    shared += 1
                state.truncate(shared)
                state.append(data[shared:])
                ids = state.tokens()
            self.pieces[piece] = np.array(ids, "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that little-endian 32-bit ids stand for."""
        ids = np.frombuffer(ids, "<u4")
        lengths = self.token_lengths[ids]
        # Each output byte's place in the joined tokens.
        shift = np.repeat(self.token_ends[ids] - np.cumsum(lengths), lengths)
        return self.flat[shift + np.arange(len(shift))].tobytes()


def parse_ranks(text: str) -> dict[bytes, int]:
    """Ranks from lines of a base64 byte string and its rank."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in text.splitlines() if line.strip())}


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Each row's doc_id with ids (little-endian, 32 bits) of its whole text, and decoded, the bytes they stand for.

    A null text is empty; repeated rows stay; other columns are not read.  The rank
    file is read here and sent to the executors.
    """
    text = read_text_file(ranks_path)
    shared, key = docs.sparkSession.sparkContext.broadcast(text), f"byte_bpe_{zlib.crc32(text.encode()):08x}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = per_worker(key, lambda: ByteBpe(parse_ranks(shared.value)))
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids = bpe.encode_all([t.as_py() or "" for t in part.column("text")])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()),
                                                  pa.array(map(bpe.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids binary, decoded binary")
