"""Operators on small hand-built inputs, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickpulse.functions import (
    decimal_text, int_div, int_mean, is_decimal_text, parse_utc, shortest_double_text, split_fields)
from clickpulse.operators.aggregates import frequency_map, ordered_values
from clickpulse.operators.layout import checkpoint_table, rebalance, route_by_parity
from clickpulse.operators.positions import even_slices, number_rows, zip_by_position
from clickpulse.operators.relational import cogroup, flag_membership, subtract_keep_duplicates


def test_split_fields_drops_trailing_empty_items(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",,",), (",a",), (None,)], "s string")
    got = [r[0] for r in df.select(split_fields("s", ",")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], None]


def test_split_fields_escapes_regex_separators(spark):
    df = spark.createDataFrame([("a|b||",), ("x.y.",)], "s string")
    assert [r[0] for r in df.select(split_fields("s", "|")).collect()] == [["a", "b"], ["x.y."]]
    assert [r[0] for r in df.select(split_fields("s", ".")).collect()] == [["a|b||"], ["x", "y"]]


def test_parse_utc_is_strict(spark):
    values = ["2024-03-01 05:14:25", "2024-3-01 05:14:25", "2024/03/01 05:14:25", "2024-02-30 00:00:00",
              "2024-03-01 05:14:25 ", "2024-03-01 05-14-25", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_utc("s")).collect()]
    assert got[0] == dt.datetime(2024, 3, 1, 5, 14, 25)
    assert got[1:] == [None] * 6


def test_parse_utc_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        v = spark.range(1).select(F.unix_seconds(parse_utc(F.lit("1970-01-01 00:00:10")))).first()[0]
        assert v == 10
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_int_mean_truncates_toward_zero_across_partitions(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", -3), ("b", -4), ("c", None)],
                               "k string, v bigint").repartition(3)
    got = dict(df.groupBy("k").agg(int_mean("v").alias("m")).collect())
    assert got == {"a": 2, "b": -3, "c": None}
    assert spark.range(1).select(int_div(F.lit(7), F.lit(0))).first()[0] is None


def test_decimal_text_and_detection(spark):
    df = spark.createDataFrame([("1.50",), ("-2.2500",), ("100",), ("0.000",), ("n/a",), ("1e3",)], "s string")
    rows = df.select(is_decimal_text("s"), F.when(is_decimal_text("s"), decimal_text("s"))).collect()
    assert [tuple(r) for r in rows] == [(True, "1.5"), (True, "-2.25"), (True, "100"), (True, "0"),
                                        (False, None), (False, None)]


def test_shortest_double_text(spark):
    df = spark.createDataFrame([(0.125,), (2 / 3,), (1.0,), (1e-7,)], "x double")
    assert [r[0] for r in df.select(shortest_double_text("x")).collect()] == [
        "0.125", "0.6666666666666666", "1", "0.0000001"]


def test_number_rows_and_slices(spark):
    df = spark.createDataFrame([(v,) for v in [40, 10, 30, 20, 50]], "v bigint").repartition(3)
    numbered = number_rows(df, [F.col("v")], total_col="n", partitions=4)
    rows = sorted((r.pos, r.v, r.n) for r in numbered.collect())
    assert rows == [(0, 10, 5), (1, 20, 5), (2, 30, 5), (3, 40, 5), (4, 50, 5)]
    sliced = even_slices(numbered, 2, F.col("n")).orderBy("pos").collect()
    assert [r.slice for r in sliced] == [0, 0, 1, 1, 1]
    four = spark.createDataFrame([(v,) for v in [1, 2, 3, 4]], "v bigint")
    five_slices = even_slices(number_rows(four, [F.col("v")], total_col="n"), 5, F.col("n"))
    assert sorted((r.v, r.slice) for r in five_slices.collect()) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_zip_by_position(spark):
    left = number_rows(spark.createDataFrame([(v,) for v in [1, 2, 3, 5]], "l bigint"), [F.col("l")])
    right = number_rows(spark.createDataFrame([(i, v) for i, v in enumerate([3, 5, 4, 6])], "i int, r bigint"),
                        [F.col("i")]).drop("i")
    got = sorted((r.l, r.r) for r in zip_by_position(left, right).collect())
    assert got == [(1, 3), (2, 5), (3, 4), (5, 6)]


def test_subtract_keeps_left_duplicates_and_matches_nulls(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,), (None,)], "v int")
    right = spark.createDataFrame([(2,), (None,)], "v int")
    assert sorted(r.v for r in subtract_keep_duplicates(left, right, ["v"]).collect()) == [1, 1, 3]


def test_joins_and_cogroup(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 4)], "k string, v int")
    right = spark.createDataFrame([("c", 3), ("d", 4), ("e", 5), ("f", 6), ("f", 6)], "k string, w int")
    assert sorted(r.k for r in left.join(right, "k").collect()) == ["c", "d"]
    assert sorted(r.k for r in left.join(right, "k", "right").collect()) == ["c", "d", "e", "f", "f"]
    grouped = {r.k: (r.vs, r.ws) for r in cogroup(left, right, "k", "v", "w", "vs", "ws").collect()}
    assert len(grouped) == 6 and grouped["a"] == ([1], []) and grouped["f"] == ([], [6, 6])
    nulls = spark.createDataFrame([("x", None), ("x", "b"), ("x", None), ("x", "a")], "k string, n string")
    g = cogroup(nulls, right.limit(0), "k", "n", "w", "ns", "ws").first()
    assert g.ns == [None, None, "a", "b"] and g.ws == []


def test_flag_membership_does_not_multiply_rows(spark):
    events = spark.createDataFrame([("a",), ("b",), ("a",)], "user_id string")
    known = spark.createDataFrame([("a",), ("a",), (None,)], "user_id string")
    got = sorted(tuple(r) for r in flag_membership(events, known, "user_id", "known").collect())
    assert got == [("a", True), ("a", True), ("b", False)]


def test_frequency_map_and_ordered_values(spark):
    df = spark.createDataFrame([("a",), ("b",), ("v",), ("a",), ("d",)], "w string").repartition(3)
    assert frequency_map(df, "w").first()[0] == {"a": 2, "b": 1, "v": 1, "d": 1}
    one = spark.createDataFrame([("a",), ("a",), ("a",)], "w string").coalesce(1)
    assert frequency_map(one, "w").first()[0] == {"a": 3}
    seq = spark.createDataFrame([("s", 2, "y"), ("s", 1, "x"), ("s", 3, "x")], "k string, t int, v string")
    assert seq.groupBy("k").agg(ordered_values("v", "t").alias("vs")).first().vs == ["x", "y", "x"]


def test_route_by_parity_puts_even_first(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (6, "e"), (8, "f"), (-3, "g")],
                               "k bigint, v string")
    parts = route_by_parity(df, "k").rdd.glom().map(lambda rows: sorted(r.k for r in rows)).collect()
    assert parts == [[2, 4, 6, 8], [-3, 1, 3]]


def test_rebalance_and_checkpoint_keep_rows(spark):
    df = spark.createDataFrame([(i, "hot" if i % 3 else f"u{i}") for i in range(1000)], "i int, user string")
    even = rebalance(df, 16)
    sizes = even.rdd.glom().map(len).collect()
    # Each input partition deals its rows round-robin from its own start, so
    # outputs differ by at most one row per input partition.
    assert len(sizes) == 16 and sum(sizes) == 1000
    assert max(sizes) - min(sizes) <= df.rdd.getNumPartitions()
    saved = checkpoint_table(df)
    assert sorted(saved.collect()) == sorted(df.collect())


def test_scan_delimited_pipe_extract(spark):
    from pyspark.sql import types as T

    from clickpulse.sources.text import scan_delimited
    # Made-up daily extract lines: codes with leading zeros and text, numbers to sum.
    lines = ["20210113|10014|00123|1|2|3|4|5|6", "20210113|10014|无|16|0|0|0|0|0", "20210113|10014|A7|x|0|0|0|0"]
    schema = T.StructType([T.StructField("day", T.StringType()), T.StructField("entity_id", T.StringType()),
                           T.StructField("code", T.StringType())]
                          + [T.StructField(f"m{i}", T.LongType()) for i in range(1, 7)])
    df = scan_delimited(spark.createDataFrame([(v,) for v in lines], "value string"), "|", schema)
    rows = df.collect()
    assert [r.code for r in rows] == ["00123", "无", "A7"]
    assert [r.m1 for r in rows] == [1, 16, None] and rows[2].m6 is None
    assert df.agg(F.sum("m1")).first()[0] == 17


def test_starting_offsets_json(spark):
    import json

    from clickpulse.sources.kafka import saved_starts, starting_offsets_json
    offsets = spark.createDataFrame(
        [("g", "views^0", "104"), ("g", "views^1", "[B@1e60e7ee"), ("g", "views^2", "7"), ("h", "views^0", "1")],
        "group_id string, topic_partition string, offset_value string")
    got = json.loads(starting_offsets_json(saved_starts(offsets, "g")).first()[0])
    assert got == {"views": {"0": 104, "2": 7}}
    every = json.loads(starting_offsets_json(saved_starts(offsets, "g"), 4).first()[0])
    assert every == {"views": {"0": 104, "1": -2, "2": 7, "3": -2}}


def test_observe_counts_during_a_pass(spark):
    from clickpulse.operators.aggregates import observe_counts
    df = spark.createDataFrame([("a",), ("b",), ("v",), ("a",), ("d",)], "w string").repartition(3)
    observed, obs = observe_counts(df, "w", ["a", "b", "z"])
    assert observed.count() == 5
    assert obs.get == {"a": 2, "b": 1, "z": 0}
