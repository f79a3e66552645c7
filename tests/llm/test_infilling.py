"""Fill-in-the-middle examples against a plain version.  All texts are made up."""

from __future__ import annotations

import hashlib
import re

import pytest

from clickpulse.llm import infilling

TEXTS = [(1, "a\nb\n\nc"), (2, "\n" * 60_000), (3, "x" * 100_000), (4, "$1 \\ ${p}\r\n \U0001F600\n<P"), (5, "a\n<P>\n"), (6, None), (7, ""), (None, "a\nb\n"),
         (8, "a\n<\nS>\n<M\n>"), (9, "\U0001F600\n" * 3), (9, "\U0001F600\n" * 3), *[(i, "one\ntwo\n\nthree\nfour " * 5) for i in range(10, 60)]]


def plain(i: int | None, text: str | None, seed: int, percent: int) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


@pytest.mark.parametrize("seed, percent", [(7, 100), (8, 100), (9, 50)])
def test_examples_match_and_read_back(spark, seed, percent):
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, n int").repartition(3)
    rows = infilling.fill_in_middle(docs, seed, percent=percent).withColumn("back", infilling.restored("output", "form")).collect()
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows), key=repr) == sorted(
        ((i, *plain(i, t, seed, percent)) for i, t in TEXTS), key=repr)
    assert all(r.back == (r.text or "") for r in rows)
    assert infilling.fill_in_middle(docs.limit(0), seed).count() == 0
