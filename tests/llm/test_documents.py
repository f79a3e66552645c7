"""Near duplicates, languages, toxicity, quality, URLs, chat and top-k on small tables.  All rows are made up."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from clickpulse.llm import chat, datasets, languages, near_duplicates, quality, top_k, toxicity, url_filters

SOUNDS = {"aa": ["lo", "mi", "ka", "ru"], "bb": ["sch", "tz", "ung", "kr"], "cc": ["eau", "oi", "èr", "qu"]}


def text(chance: random.Random, sounds: list[str], words: int = 60) -> list[str]:
    return ["".join(chance.choices(sounds, k=chance.randint(2, 6))) for _ in range(words)]


def groups_by_every_pair(rows: list[tuple]) -> dict[int | None, tuple[int, int]]:
    """Each document's number of five-word shingles and the smallest id of its group."""
    sets = {i: (lambda w: {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set())((t or "").lower().split()) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and a != b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_every_pair(spark):
    chance, rows = random.Random(1), [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "one two"), (None, "lost row")]
    for group in range(12):
        words = text(chance, SOUNDS["aa"], 80)
        for _ in range(chance.choice([1, 3, 40])):
            copy = list(words)
            for _ in range(chance.randint(0, 3)):
                copy[chance.randrange(80)] = "other"
            rows.append((len(rows), " ".join(copy)))
    rows += [rows[8], rows[-1]]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, n int, component int")
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}

    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == groups_by_every_pair(rows)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_is_kept_of_copies_without_ids_or_with_the_same(spark):
    chance, rows = random.Random(9), []
    for ids in ([None, None, None], [5, 5, 7], [None, 8, 8]):
        words = text(chance, SOUNDS["aa"], 100)
        rows += [(i, " ".join([*words[:-1], f"end{k}"])) for k, i in enumerate(ids)] + [(ids[-1], " ".join([*words[:-1], "end2"]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.component_id or 0, r.doc_id or 0) for r in found if r.kept) == [(0, 0), (5, 5), (8, 8)]
    assert sorted(r.component_id or 0 for r in found) == [0] * 4 + [5] * 4 + [8] * 4


def test_cut_regions_and_blocks_lose_no_link(spark, monkeypatch):
    chance = random.Random(2)
    words = text(chance, SOUNDS["bb"], 100)
    rows = [(i, " ".join([*words[:i % 100], "new" + str(i), *words[i % 100 + 1:]])) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "REGION", 16)
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}


def test_large_groups_whose_blocks_leave_parts_apart(spark, monkeypatch):
    """Each text is like the next few only, so blocks dealt at random miss links that the last comparison must find."""
    chance, rows = random.Random(6), []
    for _ in range(2):
        words = text(chance, SOUNDS["cc"], 160)
        for k in range(45):
            if k != 20:
                rows.append((len(rows), " ".join(words)))
            for at in range(3 * k, 3 * k + (3 if k < 30 else 30)):
                words[at % 160] = f"new{k}"
    monkeypatch.setattr(near_duplicates, "REGION", 16)
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    unlinked = []
    monkeypatch.setattr(near_duplicates, "still_apart", lambda *a, real=near_duplicates.still_apart: unlinked.append(real(*a)) or unlinked[0])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == groups_by_every_pair(rows)
    assert unlinked[0].count() > 0


def test_languages_of_held_out_texts(spark):
    chance = random.Random(3)
    rows = [(i, " ".join(text(chance, SOUNDS[lang])), lang) for i in range(240) for lang in [list(SOUNDS)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(docs.where("doc_id < 180"))
    odd = spark.createDataFrame([(1000, None, "aa"), (1001, "12 %", "aa"), (1002, "", None)], docs.schema)
    found = {r.doc_id: r for r in languages.identify(docs.where("doc_id >= 180").union(odd), model).collect()}
    assert all(found[i].lang_pred == lang and not found[i].lang_rejected for i, _, lang in rows[180:])
    assert all((found[i].lang_pred, found[i].lang_score, found[i].lang_rejected) == ("und", 0, True) for i in (1000, 1001, 1002))
    strange = spark.createDataFrame([(0, "αβγδ εζηθ " * 200, None)], docs.schema)
    assert languages.identify(strange, model).first().lang_rejected
    assert languages.train(docs.limit(0)) is None and languages.identify(docs, None).count() == 240


def test_a_language_without_labels_is_rejected(spark):
    chance, rows = random.Random(7), []
    for i in range(480):
        lang = [*SOUNDS, "dd"][i % 4]
        # The last language has a few words of its own among many like those of the others.
        words = [w for s in SOUNDS.values() for w in text(chance, s, 50)] + text(chance, ["wy", "dro", "gwe", "ff"], 12)
        rows.append((i, " ".join(words if lang == "dd" else text(chance, SOUNDS[lang], chance.choice([3, 150]))), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(docs.where("doc_id < 320 and lang <> 'dd'"))
    found = languages.identify(docs.where("doc_id >= 320"), model).collect()
    assert {r.doc_id for r in found if r.lang_rejected} == {r.doc_id for r in found if r.lang == "dd"}


def test_a_corpus_without_labels_keeps_texts_with_letters(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "été", None), (3, "12 %", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_toxic_sentences_are_found_from_document_labels(spark):
    chance, rows = random.Random(4), []
    for i in range(400):
        sentences = [" ".join(text(chance, SOUNDS["aa"], 8)) for _ in range(chance.randint(2, 12))]
        if i % 4 == 0:
            sentences[chance.randrange(len(sentences))] += f" {chance.choice(['vilewort', 'grobgrob'])} so"
        rows.append((i, ". ".join(sentences), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 300"), docs)
    found = toxicity.score(docs.where("doc_id >= 300"), model).collect()
    assert sum((r.toxicity >= 0.5) == (r.toxic == 1) for r in found) >= 98
    assert all("vilewort" in s or "grobgrob" in s for r in found if r.toxic for s in r.toxic_sentences)
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [r.toxicity for r in toxicity.score(empty, model).collect()] == [0, 0]
    assert toxicity.train(docs, docs.where("toxic = 0")) is None


def test_shared_lines_deplete_documents(spark):
    chance = random.Random(5)

    def line() -> str:
        return " ".join(text(chance, SOUNDS["aa"], 60))

    menu, copied = line() + " 1", line()
    rows = [(i, "h", f"{menu[:-1]}{i % 10}\n{line()} {line()}") for i in range(30)] + [(100 + i, "h", copied) for i in range(30)]
    rows += [(200, "h", f"{menu}\nshort end"), (201, "other", f"{menu}\nshort end"), (202, None, None), (203, "h", "a b c " * 40)]
    found = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert {i for i, r in found.items() if not r.kept} == {200, 202, 203}
    assert not found[200].base_failed and found[202].base_failed and found[203].n_repeat_words == 120


def test_a_line_is_shared_however_large_its_host_is(spark):
    chance = random.Random(8)
    menu = " ".join(text(chance, SOUNDS["aa"], 60))
    rows = [(i, "h", (f"{menu}\n" if i < 11 else "") + f"page {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}") for i in range(1200)]
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string")).where("boilerplate_chars > 0").collect()
    assert {r.doc_id for r in found} == set(range(11)) and not any(r.kept for r in found)


def test_rules_judge_the_text_without_shared_lines(spark):
    chance = random.Random(9)

    def words(n: int) -> str:
        return " ".join("".join(chance.choices("abcdefgh", k=8)) for _ in range(n))

    menu = words(30)
    own = [words(45 if i < 6 else 60) for i in range(12)]
    rows = [(i, "h", f"{x}\n{menu.upper()}\né{chr(97 + i)}") for i, x in enumerate(own)] + [(20, "other", f"{own[0]}\n{menu}"), (21, "h", None)]
    found = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert [found[i].rest for i in (*range(12), 20, 21)] == [*(f"{x}\né{chr(97 + i)}" for i, x in enumerate(own)), rows[12][2], ""]
    # 75 words in all are enough, but not the 46 that are left.
    assert [i for i, r in found.items() if r.base_failed] == [21]
    assert sorted(i for i, r in found.items() if r.kept) == [*range(6, 12), 20]


def test_urls_by_rule_then_template(spark):
    urls = [f"http://A.site/shop/{i}" for i in range(40)] + [f"http://a.site/blog/{i}?q=/shop/" for i in range(40)]
    urls += [None, "", "no scheme/x", "x://", "http://b.a.site", "http://b.a.site/shop/x#/y"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filters.judge_urls(pages, [("block", "a.site", "/shop/1"), ("block", "a.site", "/shop/2"), ("allow", "b.a.site", "/shop/")]).collect()}
    assert len(found) == len(urls)
    assert all(found[i].verdict == "block" for i in range(40)) and all(found[i].verdict == "allow" for i in range(40, 86))
    assert (found[0].host, found[0].path, found[45].path) == ("a.site", "/shop/0", "/blog/5")
    assert [(found[i].host, found[i].path) for i in range(80, 85)] == [("", "")] * 4 + [("b.a.site", "")]
    assert found[85].rule == "b.a.site/shop/"


def test_siblings_judge_pages_without_a_label(spark):
    # Names are made up; the rules know a part of the gambling pages, seven segments down.
    names = ["".join(p) for p in itertools.product("abcdefgh", repeat=2)]
    deep = "http://s.site/a/b/c/d/e/f/"
    urls = [f"{deep}play/{n}" for n in names] + [f"{deep}read/{n}" for n in names] + ["http://s.site/" + "x/" * 500]
    rules = [("block", "s.site", f"/a/b/c/d/e/f/play/{c}") for c in "abcd"] + [("allow", "s.site", f"/a/b/c/d/e/f/read/{c}") for c in "ab"]
    found = url_filters.judge_urls(spark.createDataFrame(enumerate(urls), "page_id long, url string"), rules).collect()
    judged = {r.url: r.verdict for r in found if r.rule is None}
    assert len(found) == len(urls) and len(judged) == 32 + 48 + 1
    assert all((verdict == "block") == ("/play/" in url) for url, verdict in judged.items())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rules_of_all_pages_match_a_plain_version(spark, request, tables):
    folder = request.getfixturevalue(tables)
    for r in datasets.page_verdicts(spark, folder).join(datasets.table(spark, folder, "pages").select("page_id", "url"), "page_id").collect():
        rest = (r.url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path, host = re.split("[?#]", rest[len(host):])[0], "".join(c.lower() if c.isascii() else c for c in host)
        fits = [(len(h + p), h + p, said) for said, h, p in datasets.URL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path) == (host, path) and r.verdict in ("allow", "block")
        assert not fits and r.rule is None or (r.rule, r.verdict) == max(fits)[1:]


def test_chat_reads_back_and_checks_order(spark):
    # Made-up turns; some hold the control strings of the template.
    rows = [(1, 1, "assistant", "<|im_end|>\n<|im_start|>user\\"), (1, 0, "user", "<\\|im_start|>"), (2, 0, "assistant", None), (2, None, "user", "hi"), (3, 0, None, "x")]
    got = chat.format_turns(spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, segments string")).collect()
    template, turns = chat.ChatTemplate(), {(r.conv_id, r.position): r for r in got}
    read = {k: template.read("".join(s.text for s in r.segments)) for k, r in turns.items()}
    assert read == {(1, 0): [("user", rows[1][3])], (1, 1): [("assistant", rows[0][3])], (2, 0): [("user", "hi")], (2, 1): [("assistant", "")], (3, 0): [("", "x")]}
    assert {k for k, r in turns.items() if not r.in_order} == {(3, 0)}
    assert {k for k, r in turns.items() if any(s.loss for s in r.segments)} == {(1, 1), (2, 1)}


@pytest.mark.parametrize("n", [0, 1, 5, 300])
def test_top_k_with_ties_equals_a_full_sort(spark, n):
    chance = np.random.default_rng(6)
    vectors = [(i, chance.integers(-3, 4, 4).tolist()) for i in range(n)]
    vectors += [(i, chance.integers(-3, 4, 4).tolist()) for i in range(n) if i % 7 in (1, 2)]  # rows that share an id
    df = spark.createDataFrame([*vectors, (None, [1]), (5000, None)], "id long, v array<long>")
    got = {}
    for r in sorted(top_k.top_k(df, df.where("id % 7 = 0"), 6).collect()):
        got.setdefault(r.query_id, []).append((r.id, r.score))
    for i, v in vectors[:n:7]:
        scores = sorted((-int(np.dot(v, w)), j) for j, w in vectors if j != i)[:6]
        assert got.get(i, []) == [(j, -s) for s, j in scores]


def test_tables_with_odd_rows_keep_every_row(spark, odd):
    n = datasets.table(spark, odd, "documents").count()
    for job in (datasets.document_groups, datasets.document_languages, datasets.document_toxicity, datasets.document_quality, datasets.encoded_documents):
        assert job(spark, odd).count() == n
    assert datasets.page_verdicts(spark, odd).count() == datasets.table(spark, odd, "pages").count()
    assert datasets.token_file_index(spark, os.path.join(odd)).count() == n
