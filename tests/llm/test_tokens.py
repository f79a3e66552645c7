"""Encoding, packing and token files against the public tokenizer libraries.  All texts are made up."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickpulse.llm import byte_bpe, packing, token_encoder, token_files
from clickpulse.session import new_work_dir

JSON, RANKS = (os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}") for kind in ("json", "tiktoken"))
SCHEMA = "doc_id long, text string, ids string, part int"
TEXTS = [(7, "The cat sat,\n\n  on the   mat. "), (3, None), (3, ""), (5, "a \n b\n \nc  "), (5, "a \n b\n \nc  "), (None, "<|endoftext|> naïve 日本"),
         (1, " ".join(f"word{i}" for i in range(900))), (2, "x" * 5000), (9, "\x1c!\xa0!\u3000 '\u017ft's")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in TEXTS], SCHEMA)


def expected(end: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(JSON)
    tokenizer.encode_special_tokens = True
    return [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, end]) for i, t in TEXTS]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def test_token_files_give_back_every_document_in_order(spark, docs):
    path = new_work_dir(spark, "test-files")
    token_files.write_token_files(docs, path, JSON, end_id=2, block_tokens=100)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert in_order((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == in_order(expected(2))
    assert [r.doc_id for r in rows] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.ids) // 4 for r in rows])[:-1]]


@pytest.fixture(scope="module")
def encoder():
    return token_encoder.WordEncoder(token_encoder.read_text_file(JSON), max_words=500)


def test_texts_of_any_characters_are_encoded_as_by_the_library(encoder):
    chance = random.Random(5)
    parts = ["a", "the", "word", " ", " ", " ", "\n", "'s", "'", "12", ".", "é", "я", "日", "٠", "²", "\xa0", "\u3000", "\u2009", "“", "\t",
             "\0", "\1", "𝐀", "_", "ª", "<|endoftext|>", "\r", "\x85", "\x1c"]
    for _ in range(300):
        texts = ["".join(chance.choices(parts, k=chance.choice([0, 1, 2, 12]))) for _ in range(40)]
        assert encoder.encode(texts) == encoder.each(texts)


def test_letters_are_never_split(encoder):
    split, pieces = encoder.tokenizer.pre_tokenizer.pre_tokenize_str, token_encoder.certain_pieces()
    letters = "".join(c for c in map(chr, range(1 << 16)) if c.isalpha() and pieces.fullmatch(c))
    assert len(letters) > 40_000 and len(split(letters)) == 1


def test_the_model_gets_only_new_pieces(encoder, monkeypatch):
    asked, merged = [], encoder.merged
    monkeypatch.setattr(encoder, "merged", lambda pieces: asked.extend(pieces) or merged(pieces))
    encoder.words.kept.clear()
    encoder.encode(["a zorble b", "a zorble, zorble.\nzorble b"])
    assert sorted(asked) == sorted(["a", " zorble", " b", ",", ".", "\n", "zorble"])


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=1500))
def test_any_packed_id_is_read_alone(ids):
    packed = token_files.PackedIds(token_files.pack_ids(np.array(ids, np.uint32)))
    assert packed.all().tolist() == ids
    assert [packed[i] for i in range(0, len(ids), 7)] == ids[::7]


def test_packed_pieces_hold_each_token_once(docs):
    pieces = packing.pack_documents(docs, JSON, end_id=0, size=64).collect()
    sequences, texts = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        texts.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 64 or end & (end - 1) == 0 or end >= 63
    for (doc_id, n), parts in texts.items():
        want = [ids for i, ids in expected(0) if i == doc_id and len(ids) == n]
        assert sum(len(ids) for _, ids in parts) == n * len(want)
        assert all(ids == want[0][start:start + len(ids)] for start, ids in parts)


@pytest.mark.parametrize("lengths", [[600] * 500, [1], list(range(1, 1024)) * 3, [700] * 30 + [300] * 7 + [24] * 50])
def test_slots_cover_every_item_and_pad_little(lengths):
    kinds, demand = np.unique(lengths, return_counts=True)
    rows, used, stream = packing.slots(kinds, demand, 1024)
    covered = {int(k): [] for k in kinds}
    for length, first, past, *_ in rows:
        covered[length] += range(first, past)
    assert all(sorted(covered[int(k)]) == list(range(n)) for k, n in zip(kinds, demand))
    assert used * 1024 + stream <= 1.002 * sum(lengths)


def test_generated_patterns_beat_the_first_ones():
    # Longest first puts a 27 with each 51; the optimum has 51 + 26 + 23 and 27 + 27 + 23 + 23.
    for lengths, demand, size in (([23, 26, 27, 51], [1200, 600, 600, 600], 100), (range(250, 420), [100 + i % 7 for i in range(170)], 1024)):
        lengths, demand = np.array(lengths), np.array(demand)
        first, plan = packing.first_patterns(lengths, demand, size)[1].sum(), packing.solve_patterns(lengths, demand, size)
        placed = sum(times * pattern for pattern, times in plan)
        least = lengths @ demand / size
        assert (placed <= demand).all() and all(pattern @ lengths <= size for pattern, _ in plan)
        # What rounding left over counts as full sequences.
        assert sum(times for _, times in plan) + (demand - placed) @ lengths / size < min(1.01 * least, 0.97 * first)


@pytest.mark.parametrize("n, seed", [(40_000, 0), (40_000, 1), *[(n, seed) for n in (100, 300, 1000) for seed in range(4)]])
def test_a_plan_is_found_soon_for_any_lengths(n, seed):
    chance = np.random.default_rng(seed)
    lengths, demand = np.unique(1 + chance.lognormal(6.4, 1, n).astype(int) % 1023, return_counts=True)
    start = time.process_time()
    plan = packing.solve_patterns(lengths, demand, 1024)
    assert time.process_time() - start < 20
    # With few items, rounding down leaves many of them over.
    assert n < 40_000 or sum(times for _, times in plan) * 1024 > 0.97 * lengths @ demand
    assert (sum(times * pattern for pattern, times in plan) <= demand).all()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = new_work_dir(spark, "test-files")
    token_files.write_token_files(none, path, JSON, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack_documents(none, JSON, end_id=0).count() == 0
    assert byte_bpe.encode_documents(none, RANKS).count() == 0


@pytest.fixture(scope="module")
def bpe():
    with open(RANKS) as file:
        return byte_bpe.ByteBpe(byte_bpe.parse_ranks(file.read()))


def test_bpe_documents_match_the_library_and_decode_back(docs, bpe):
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rows = byte_bpe.encode_documents(docs, RANKS).collect()
    assert in_order((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in rows) == in_order(
        (i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in TEXTS)


def test_appends_and_edits_equal_a_new_encoding(bpe):
    chance = random.Random(4)
    for _ in range(60):
        data = "".join(chance.choices(["the", "ing", "re", "a", "é", "tion", "zz", "lo"], k=40)).encode()
        grown = byte_bpe.PrefixTokens(bpe, data[:20])
        grown.append(data[20:])
        assert grown.last == byte_bpe.PrefixTokens(bpe, data).last
        a, new = chance.randrange(len(data) - 5), chance.choice([b"", b"x", b"thing"])
        grown.edit(a, a + 5, new)
        assert grown.last == byte_bpe.PrefixTokens(bpe, data[:a] + new + data[a + 5:]).last
