"""SentencePiece encoding and decoding against the library.  All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from clickpulse.llm import piece_bpe

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def bpe():
    with open(MODEL, "rb") as file:
        return piece_bpe.PieceBpe(file.read())


def same(bpe, library, texts):
    ids = bpe.encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == library.encode(texts, add_bos=True, add_eos=True)
    assert [bpe.decode(i) for i in ids] == [library.decode(i) for i in library.encode(texts)]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(st.sampled_from("ab  et\nxs▁é日0=-*_\x00\U0001F600") | st.characters(exclude_categories=["Cs"]), max_size=60), max_size=5))
def test_any_text(bpe, library, texts):
    same(bpe, library, texts)


def test_repeats_and_long_words(bpe, library):
    chance = random.Random(3)
    same(bpe, library, ["".join(chance.choices(["a", " ", "=", "aa", "-", "__", "the"], k=90)) for _ in range(500)])
    same(bpe, library, ["x" * 5000, " " * 1900, " " * 9000, "=-" * 4000, "ab" * 900, "".join(chance.choices("abcdefgh", k=9000))])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 31_999) | st.integers(0, 258), max_size=8))
def test_any_ids_decode_alike(bpe, library, ids):
    assert bpe.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_documents(spark, library):
    rows = [(1, "The cat  sat.\n"), (2, None), (2, ""), (None, "naïve 日本"), (1, "The cat  sat.\n"), (5, "word " * 20_000)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, ids string")
    found = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in piece_bpe.encode_pieces(docs, MODEL).collect()]
    wanted = [(i, library.encode(t or "", add_bos=True, add_eos=True), t or "") for i, t in rows]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)
    assert piece_bpe.encode_pieces(docs.limit(0), MODEL).count() == 0
