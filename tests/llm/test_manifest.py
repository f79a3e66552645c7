"""The Merkle manifest against a tree built one node at a time.  All rows are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clickpulse.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[tuple[str, list[list]]]) -> tuple[str, list[list]]:
    """The root of ``nodes`` (digest, the paths below it); adds each level to the paths."""
    while len(nodes) > 1:
        level = []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            digests = [d for d, _ in run]
            for k, (_, below) in enumerate(run):
                for path in below:
                    path.append(("".join(digests[:k]), "".join(digests[k + 1:])))
            level.append((sha("".join(digests)), [path for _, below in run for path in below]))
        nodes = level
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"x": 1}, {"x": 8, None: 1}, {"y": 9, "x": 64, "é": 2, "": 3}, {"x": 600, "y": 513, None: 65},
                                   {f"g{i}": 1 + i % 3 for i in range(520)}])
def test_proofs_match_a_plain_tree(spark, sizes):
    chance, rows = random.Random(5), []
    for group, n in sizes.items():
        ids = [None, *range(n)][:n] if n > 2 else list(range(n))
        rows += [(i, group, sha(f"{group}/{i}"), "clash") for i in ids]
    rows.append(rows[0])
    chance.shuffle(rows)
    found = manifest.merkle_proofs(spark.createDataFrame(rows, "id long, lang string, leaf string, root string"), "lang", "id", "leaf")
    found = found.withColumns({"to": manifest.folded("leaf", "path"), "others": manifest.siblings_digest("path")}).collect()

    subroots, wanted = [], []
    for group in sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode())):
        leaves = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        paths = [[] for _ in leaves]
        subroots.append(tree([(r[2], [path]) for r, path in zip(leaves, paths)]))
        wanted += [(r[:3], subroots[-1][0], path) for r, path in zip(leaves, paths)]
    root = tree(subroots)[0]
    assert sorted((((r.id, r.lang, r.leaf), r.subroot, [tuple(p) for p in r.path]) for r in found), key=repr) == sorted(wanted, key=repr)
    assert len(found) == len(rows) and all(r.root == r.to == root for r in found)
    assert {r.others for r in found} == {sha("".join(a + b for a, b in path)) for *_, path in wanted}


def test_leaves_tell_values_apart(spark):
    row = spark.createDataFrame([(12, None, "é:1")], "a int, b string, c string").select(
        manifest.leaf_digest(*map(F.col, "abc")).alias("x"), manifest.leaf_digest(F.col("a"), F.lit("")).alias("y")).first()
    assert (row.x, row.y) == (sha("2:12-4:é:1"), sha("2:120:"))


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.merkle_proofs(spark.createDataFrame([], "id long, lang string, leaf string"), "lang", "id", "leaf").count() == 0
