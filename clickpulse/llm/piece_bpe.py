"""SentencePiece BPE encoding and decoding by rounds of merges over arrays.

A space becomes ``▁``, and one more stands before a text.  No piece has a ``▁`` behind
another character, so a text's words, each with the ``▁`` before it, are encoded one by
one.  All new words of a batch are merged together: their symbols lie in one flat array,
and a round finds the best pair of each word, merges it, and closes the gaps.  Words
without a pair to merge leave the array.

The library merges one pair at a time, the best first and the leftmost of equals.  A round
may merge all occurrences of a word's best pair at once only if the new piece can't make a
pair as good as itself; the vocabulary tells which pieces are like that.  For the others a
round merges the leftmost occurrence alone.
"""

from __future__ import annotations

import codecs
import heapq
import itertools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import per_worker

SPACE = "▁"
#: Ids of words that a worker keeps, and the longest word it keeps.
KEPT_WORDS, KEPT_CHARS = 300_000, 40
#: A word of more symbols is merged pair by pair, since it could need a round for each pair.
LONG_WORD = 2_000
NONE = np.iinfo(np.int64).max


def _each_bad_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("clickpulse-each-byte", _each_bad_byte)


class PieceBpe:
    """Encodes and decodes with the vocabulary of a SentencePiece BPE model.

    The model must fall back to bytes, put a space before a text and not change it otherwise.
    """

    def __init__(self, model: bytes):
        import sentencepiece
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = library.vocab_size()
        pieces = library.id_to_piece(list(range(n)))
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.byte_ids = np.array(library.piece_to_id([f"<0x{b:02X}>" for b in range(256)]), np.int64)
        if not all(library.is_byte(int(i)) for i in self.byte_ids):
            raise ValueError("the model has no pieces for bytes")
        probe = "  ﬁx  Ａ\t½ \n"
        if library.decode(library.encode(probe)) != probe:
            raise ValueError("the model changes texts before it encodes them")

        normal = [i for i in range(n) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        if any(SPACE in pieces[i].lstrip(SPACE) for i in normal):
            raise ValueError("the model has pieces across words")
        # Symbols are piece ids, then characters that only occur within pieces, then all other characters.
        self.symbols = {pieces[i]: i for i in normal}
        for c in sorted(set().union(*(pieces[i] for i in normal)).difference(self.symbols)):
            self.symbols[c] = n + len(self.symbols)
        self.characters = {i: c for c, i in self.symbols.items() if i >= n}
        self.other = n + len(self.symbols) + 1
        self.width = self.other + 0x110000
        self.piece_count = n
        chars = {ord(p): i for p, i in self.symbols.items() if len(p) == 1}
        self.char_symbols = np.arange(0x110000, dtype=np.int64) + self.other
        self.char_symbols[list(chars)] = list(chars.values())

        scores = np.array([library.get_score(i) for i in range(n)])
        ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        alone = np.bincount(ranks[normal], minlength=len(ranks))[ranks] == 1
        pairs = {}
        for i in normal:
            for cut in range(1, len(pieces[i])):
                a, b = self.symbols.get(pieces[i][:cut]), self.symbols.get(pieces[i][cut:])
                if a is not None and b is not None:
                    pairs[a * self.width + b] = i
                    for part in (a, b):
                        if part < n and ranks[i] <= ranks[part]:
                            alone[part] = False
        self.keys = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.ranks, self.at_once = ranks, alone

        self.texts = [b"" if library.is_control(i) else pieces[i].replace(SPACE, " ").encode() for i in range(n)]
        for b, i in enumerate(self.byte_ids.tolist()):
            self.texts[i] = bytes([b])
        self.texts[library.unk_id()] = " ⁇ ".encode()
        self.is_control = np.array([library.is_control(i) for i in range(n)])
        self.spaced = {i for i in normal if pieces[i].startswith(SPACE)}
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*")
        self.known: dict[str, bytes] = {}

    def pair_pieces(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.made[at], -1)

    def merge_words(self, symbols: np.ndarray, word: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The final symbols of ``count`` words in a row, and where each word's begin and end.

        ``word`` says whose each symbol is, in ascending order.
        """
        done, owner = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        made, rank = np.full(len(symbols), -1), np.full(len(symbols), NONE)
        look = np.arange(len(symbols))
        while len(symbols):
            # Pairs by their left symbol: only those beside a merge have changed.
            right = np.minimum(look + 1, len(symbols) - 1)
            pieces = self.pair_pieces(symbols[look], symbols[right])
            pieces[(word[look] != word[right]) | (look == right)] = -1
            made[look], rank[look] = pieces, np.where(pieces >= 0, self.ranks[pieces], NONE)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best, sizes = np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word))
            best = np.repeat(best, sizes)
            gone = best == NONE
            if gone.any():
                done.append(symbols[gone])
                owner.append(word[gone])
            # Positions of each word's best pair, the leftmost first; in a run of overlapping pairs, every other one merges.
            found = np.flatnonzero((rank == best) & ~gone)
            nth = np.arange(len(found))
            run = np.maximum.accumulate(np.where(np.diff(found, prepend=-2) != 1, nth, 0))
            first = np.diff(word[found], prepend=-1) != 0
            found = found[first | (((nth - run) % 2 == 0) & self.at_once[made[found]])]
            symbols[found] = made[found]
            gone[found + 1] = True
            place, stay = np.cumsum(~gone) - 1, np.flatnonzero(~gone)
            symbols, word, made, rank = symbols[stay], word[stay], made[stay], rank[stay]
            changed = np.zeros(len(stay), bool)
            changed[place[found]] = changed[np.maximum(place[found] - 1, 0)] = True
            look = np.flatnonzero(changed)
        whose = np.concatenate(owner)
        return np.concatenate(done)[np.argsort(whose, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(whose, minlength=count))])

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The final symbols of one word, merging the best pair, leftmost first, until none is left."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        made = self.pair_pieces(np.array(symbols[:-1]), np.array(symbols[1:])).tolist()
        heap = [(int(self.ranks[p]), i, p, symbols[i], symbols[i + 1]) for i, p in enumerate(made) if p >= 0]
        heapq.heapify(heap)
        pieces = dict(zip(self.keys.tolist(), self.made.tolist(), strict=True))
        while heap:
            _, i, piece, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = piece, -1, after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(symbols) and (p := pieces.get(symbols[a] * self.width + symbols[b])) is not None:
                    heapq.heappush(heap, (int(self.ranks[p]), a, p, symbols[a], symbols[b]))
        return [s for s in symbols if s >= 0]

    def ids(self, symbols: list[int]) -> bytes:
        """Little-endian 32-bit ids; a character without a piece becomes its bytes."""
        out: list[int] = []
        for s in symbols:
            out += [s] if s < self.piece_count else self.byte_ids[list((self.characters.get(s) or chr(s - self.other)).encode())].tolist()
        return np.array(out, "<u4").tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        symbols = self.char_symbols[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        sizes = np.array([len(w) for w in words])
        long_, ends = sizes > LONG_WORD, np.cumsum(sizes)
        short = ~np.repeat(long_, sizes)
        merged, bounds = self.merge_words(symbols[short], np.repeat(np.arange(len(words)), sizes)[short], len(words))
        packed, at = merged.astype("<u4").tobytes(), (bounds * 4).tolist()
        out = [packed[a:b] for a, b in itertools.pairwise(at)]
        for w in np.unique(np.searchsorted(bounds, np.flatnonzero(merged >= self.piece_count), side="right") - 1).tolist():
            out[w] = self.ids(merged[bounds[w]:bounds[w + 1]].tolist())
        for w in np.flatnonzero(long_).tolist():
            out[w] = self.ids(self.merge_long(symbols[ends[w] - sizes[w]:ends[w]].tolist()))
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text, between the ids for begin and end."""
        words = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        if new:
            self.known.update(zip(new, self.encode_words(new), strict=True))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        ids = [begin + b"".join(map(self.known.__getitem__, w)) + end for w in words]
        for w in new:
            if len(w) > KEPT_CHARS:
                del self.known[w]
        return ids

    def decode(self, ids: bytes) -> str:
        """The text that little-endian 32-bit ids stand for; bytes that are no UTF-8 become U+FFFD."""
        found, out = np.frombuffer(ids, "<u4"), []
        # Bytes on both sides of a control id are no common character.
        for part in np.split(found, np.flatnonzero(self.is_control[found])):
            part = part[self.is_control[part[:1]].sum():].tolist()
            text = b"".join(map(self.texts.__getitem__, part)).decode("utf-8", "clickpulse-each-byte")
            # The first piece's space is the one put before the text.
            out.append(text[1:] if part and not any(out) and part[0] in self.spaced else text)
        return "".join(out)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Each row's doc_id with ids (little-endian, 32 bits) of its whole text, and decoded, the text they stand for.

    The ids are those of the ``sentencepiece`` library without sampling, between the ids for
    begin and end.  A null text is empty; repeated rows stay; other columns are not read.
    The model's file is read here and sent to the executors.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    shared, key = docs.sparkSession.sparkContext.broadcast(model), f"piece_bpe_{zlib.crc32(model):08x}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = per_worker(key, lambda: PieceBpe(shared.value))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = bpe.encode([t.as_py() or "" for t in part.column("text")])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()),
                                                  pa.array(map(bpe.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids binary, decoded string")
