"""Token ids of whole texts by the ``tokenizers`` library, each word encoded once.

A byte-level BPE tokenizer never lets a token cross from a word into the white
space after it, so a text's ids are its words' ids in a row.  Words repeat, so
each worker keeps the ids of the words it has met and hands the library only new
ones, many at a time.

The library spends more time on preparing a word than on merging its bytes.  So new
words are split here wherever that is certain to give the library's own pieces, and
its model gets many pieces as one string.  Between them stands a byte that it never
merges with anything.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from clickpulse.llm.common import per_worker

#: Unicode white space, as the split pattern of byte-level tokenizers has it.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Words whose ids a worker keeps.  They take some 100 MB; fewer cost time instead.
KEPT_WORDS = 900_000

#: Longer words, such as whole texts without spaces, are not kept.
KEPT_CHARS = 100

#: White space by its bytes in UTF-8: single bytes, first bytes of several, and those characters.
WIDE_WHITE = set(re.findall(rf"(?![\0-\x7f])[{SPACES}]", "".join(map(chr, range(0x3001)))))
WHITE_BYTES, WIDE_WHITE_LEADS = np.zeros((2, 256), bool)
WHITE_BYTES[[*range(9, 14), 32]] = True
WIDE_WHITE_LEADS[[c.encode()[0] for c in WIDE_WHITE]] = True

#: Pieces that the model gets as one string; more take longer to merge than they save.
JOINED_PIECES = 50

#: The character that byte-level vocabularies have for each byte: itself if it is visible, else one from U+0100 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = "".join(chr(b if b in VISIBLE else 256 + b - sum(v < b for v in VISIBLE)) for b in range(256))


def certain_pieces() -> re.Pattern[str]:
    """The split pattern of byte-level tokenizers, for characters whose class is the same in every Unicode version.

    If its matches make up a whole text, they are the pieces that the tokenizer splits it into.
    """
    letters = "".join(c for c in map(chr, range(1 << 16)) if c.isalpha() and unicodedata.ucd_3_2_0.category(c)[0] == "L")
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[0-9]+| ?[!-/:-@\[-`{{-~]+|\n+(?!\S)|\n+")


class WordIds:
    """Encodes texts through the kept ids of their words.

    A word begins with the space before it.  White space in front of that space, or
    a space with more white space behind it, belongs to the word before.  ``encode``
    gives the ids of each string of a list; it is called for new words.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], max_words: int):
        self.plain, self.max_words = encode, max_words
        self.kept: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        column = pa.array(texts, pa.large_string())
        bounds = np.frombuffer(column.buffers()[1], np.int64, len(texts) + 1)
        if not bounds[-1]:
            return [b""] * len(texts)
        raw = np.frombuffer(column.buffers()[2], np.uint8, bounds[-1])
        spaces = np.flatnonzero(raw[:-1] == 32)
        behind = raw[spaces + 1]
        parts = ~WHITE_BYTES[behind]
        for i in np.flatnonzero(WIDE_WHITE_LEADS[behind]).tolist():
            parts[i] = raw[spaces[i] + 1:spaces[i] + 4].tobytes().decode(errors="ignore")[:1] not in WIDE_WHITE
        begins = np.zeros(len(raw) + 1, bool)
        begins[spaces[parts]] = True
        # What follows a text's last space is another text.
        begins[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = False
        begins[bounds] = True
        starts = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), column.buffers()[2]).dictionary_encode()
        packed = pa.array(self.ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
        ends = np.frombuffer(packed.buffers()[1], np.int64)[np.searchsorted(starts, bounds)].tolist()
        data = packed.buffers()[2].to_pybytes()
        return [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def ids(self, words: list[str]) -> list[bytes]:
        """The ids of different words."""
        if len(self.kept) > self.max_words:
            self.kept.clear()
        found = list(map(self.kept.get, words))
        at = [i for i, ids in enumerate(found) if ids is None]
        new = [words[i] for i in at]
        for i, ids in zip(at, self.plain(new), strict=True):
            found[i] = ids
            if len(words[i]) <= KEPT_CHARS:
                self.kept[words[i]] = ids
        return found


class WordEncoder:
    """Encodes texts to little-endian ids of ``width`` bytes each."""

    def __init__(self, tokenizer_json: str, max_words: int = KEPT_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = 2 if max(vocabulary.values(), default=0) < 1 << 16 else 4
        self.dtype = f"<u{self.width}"
        # A byte-level token has one character for each of its bytes.
        self.n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, i in vocabulary.items():
            self.n_bytes[i] = len(token)
        self.edge = re.compile(rf"\A [^{SPACES}](?:.*[^{SPACES}])?\Z", re.DOTALL)
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                   and not split.get("add_prefix_space") and not spec.get("normalizer"))
        # Control characters are in no letter, number or mark, so one that no merge has can stand between pieces.
        model = spec["model"]
        merged = set(chain.from_iterable(chain.from_iterable(model.get("merges") or [])))
        alone = [b for b in range(9) if BYTE_CHARS[b] in vocabulary and BYTE_CHARS[b] not in merged]
        options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        by_piece = (by_word and alone and model.get("type") == "BPE" and not any(model.get(x) for x in options)
                    and all(t["special"] for t in spec.get("added_tokens") or []))
        if by_piece:
            self.model, self.pieces = Tokenizer(self.tokenizer.model), certain_pieces().findall
            self.between, self.between_id = chr(alone[0]), vocabulary[BYTE_CHARS[alone[0]]]
        self.words = WordIds(self.by_piece if by_piece else self.many, max_words)
        self.encode = self.words.encode if by_word else self.each

    def each(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def many(self, texts: list[str]) -> list[bytes]:
        """As ``each``; but words with a space before them are joined, encoded at once and cut apart by their bytes."""
        out: list[bytes | None] = [None] * len(texts)
        joined = [i for i, t in enumerate(texts) if self.edge.match(t)]
        for at in range(0, len(joined), 20_000):
            part = joined[at:at + 20_000]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join([texts[i] for i in part])], add_special_tokens=False)[0].ids, np.int64)
            ends = np.cumsum([len(texts[i].encode()) for i in part])
            cuts = (np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1) * self.width
            packed, last = ids.astype(self.dtype).tobytes(), 0
            for i, cut in zip(part, cuts.tolist(), strict=True):
                out[i], last = packed[last:cut], cut
        rest = [i for i, x in enumerate(out) if x is None]
        for i, ids in zip(rest, self.each([texts[i] for i in rest]), strict=True):
            out[i] = ids
        return out

    def by_piece(self, texts: list[str]) -> list[bytes]:
        """As ``each``; but texts that are certain to be split right here go to the model piece by piece."""
        parts = [p if "".join(p) == t else None for t, p in zip(texts, map(self.pieces, texts), strict=True)]
        rest = [t for t, p in zip(texts, parts, strict=True) if p is None]
        others = iter(self.many(rest))
        # A word with a comma or a line behind it has often been met without.
        ids = {p: self.words.kept.get(p) for p in set(chain.from_iterable(filter(None, parts)))}
        new = [p for p, found in ids.items() if found is None]
        ids.update(zip(new, self.merged(new), strict=True))
        return [next(others) if p is None else b"".join(map(ids.__getitem__, p)) for p in parts]

    def merged(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces that the tokenizer wouldn't split."""
        joined = [self.between.join([*pieces[i:i + JOINED_PIECES], ""]) for i in range(0, len(pieces), JOINED_PIECES)]
        joined = [codecs.charmap_decode(x.encode(), "strict", BYTE_CHARS)[0] for x in joined]
        found = self.model.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), self.dtype)
        ends, packed = (np.flatnonzero(ids == self.between_id) * self.width).tolist(), ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *(e + self.width for e in ends[:-1])], ends, strict=True)] if pieces else []


def read_text_file(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder_factory(spark: SparkSession, tokenizer_path: str, max_words: int = KEPT_WORDS):
    """A function that gives a worker its encoder.

    The tokenizer's file is read here and sent to the executors (a few megabytes
    for any vocabulary), so they need no copy of it.
    """
    text = read_text_file(tokenizer_path)
    shared, key = spark.sparkContext.broadcast(text), f"encoder_{zlib.crc32(text.encode()):08x}_{max_words}"
    return lambda: per_worker(key, lambda: WordEncoder(shared.value, max_words))


def encoded(texts: pa.Array, encoder: WordEncoder, chars: int = 1 << 21) -> Iterator[tuple[int, bytes]]:
    """(row, ids) of every row, some ``chars`` of text at a time; a null text is empty."""
    rows: list[str] = []
    first = size = 0
    for i in range(len(texts)):
        rows.append(texts[i].as_py() or "")
        size += len(rows[-1])
        if size >= chars or i == len(texts) - 1:
            yield from enumerate(encoder.encode(rows), first)
            rows, first, size = [], i + 1, 0
