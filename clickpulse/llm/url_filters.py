"""URL filtering by host and path rules, and by a tree of path templates.

Where no rule fits, a URL is judged by its template.  The paths of each host form a
tree.  From the top down, path segments that name single pages become wildcards, and
branches of one parent whose labelled pages are alike are merged.  A template is
blocked if, after smoothing, enough of its labelled pages are.

Everything here is DataFrame operations, so it runs inside Spark's own engine.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import saved


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_verdicts(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest of ``rules`` (verdict, host, path) that fits; null if none does.

    A rule fits its host and all subdomains of it, if the path starts with its own.
    """
    rule = verdict = F.lit(None).cast("string")
    for said, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.when(fits, rule_host + rule_path).otherwise(rule)
        verdict = F.when(fits, said).otherwise(verdict)
    return rule, verdict


def path_shape(path: Column) -> Column:
    """The segments of a path, with every run of digits, and every long hexadecimal name, as one sign."""
    short = F.regexp_replace(path, r"(?i)[0-9a-f]{8}-?[0-9a-f-]{8,}|[0-9]+", "#")
    return F.filter(F.split(short, "/"), lambda s: s != "")


def template_verdicts(pages: DataFrame, min_pages: int = 20, min_share: float = 0.02, smoothing: float = 2.0, blocked_from: float = 0.8) -> DataFrame:
    """Templates and verdicts for every (host, shape) of ``pages`` (host, shape, label).

    ``label`` is 1 for a page known as blocked, 0 for one known as allowed, else null.
    Returns host, shape, template, purity and verdict.  A segment stays in the template
    if at least ``min_pages`` pages and ``min_share`` of those below its parent have it;
    the rest share the branch ``*``, labelled or not.  Sibling branches merge into one
    if both have labelled pages and the same tenths of them, after smoothing, are blocked;
    the step's name lists them and those tenths, like ``es|fr~9``.  Paths are followed to their
    end, unless fewer than ``min_pages`` pages are left in a branch: no segment below it could stay.
    ``smoothing`` allowed and blocked pages, half each, are added to each count, so
    a template without labelled pages is allowed.
    """
    # Paths that differ only in numbers are one row from here on.
    shapes = pages.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("label").alias("labelled"), F.coalesce(F.sum("label"), F.lit(0)).alias("blocked"))
    tree = saved(shapes.withColumns({"template": F.lit(""), "more": F.lit(True)}), "url-tree")
    purity = (F.sum("blocked") + smoothing / 2) / (F.sum("labelled") + smoothing)
    parent = ["host", "template"]
    for level in itertools.count():
        below = tree.where(F.col("more") & (F.size("shape") > level)).withColumn("segment", F.get("shape", F.lit(level)))
        if below.isEmpty():
            break
        segments = below.groupBy(*parent, "segment").agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")])
        stays = (F.col("pages") >= min_pages) & (F.col("pages") >= min_share * F.col("all"))
        named = segments.join(segments.groupBy(*parent).agg(F.sum("pages").alias("all")), parent).withColumn("name", F.when(stays, F.col("segment")).otherwise("*"))
        # Branches with the same mates are one; those without a labelled page stay apart.
        mates = F.when(F.sum("labelled") > 0, F.concat(F.lit("~"), F.floor(purity * 10).cast("string"))).otherwise(F.concat(F.lit("/"), "name"))
        branches = named.groupBy(*parent, "name").agg(mates.alias("mates"), F.sum("pages").alias("pages"))
        names = F.array_join(F.array_sort(F.collect_set("name")), "|")
        merged = branches.groupBy(*parent, "mates").agg(
            F.when(F.col("mates").startswith("~"), F.concat(names, "mates")).otherwise(names).alias("step"), (F.sum("pages") >= min_pages).alias("goes_on"))
        steps = (named.select(*parent, "segment", "name").join(branches.select(*parent, "name", "mates"), [*parent, "name"])
                 .join(merged, [*parent, "mates"]).select(*parent, "segment", "step", "goes_on"))
        # Paths that have ended, or whose branch has, get no further step.
        segment = F.when(F.col("more"), F.get("shape", F.lit(level)))
        tree = saved(tree.withColumn("segment", segment).join(steps, [*parent, "segment"], "left").select(
            "host", "shape", "pages", "labelled", "blocked", F.concat_ws("/", "template", "step").alias("template"),
            F.coalesce("goes_on", F.lit(False)).alias("more")), "url-tree")
    verdicts = tree.groupBy("host", "template").agg(purity.alias("purity"))
    return tree.select("host", "shape", "template").join(verdicts, ["host", "template"]).withColumn(
        "verdict", F.when(F.col("purity") >= blocked_from, "block").otherwise("allow"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add host, path, rule, template, purity and verdict (allow or block) to each row of ``pages`` by its ``url``.

    The rule's verdict holds; pages that rules judge are the labelled pages of their
    templates, which judge the others.  A null url has an empty host and path.  Columns
    that have one of the new names are replaced.
    """
    own = [c for c in pages.columns if c not in {"host", "path", "rule", "template", "purity", "verdict"}]
    parts = pages.select(*own, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, said = rule_verdicts(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumns({"rule": rule, "_said": said, "_shape": path_shape(F.col("path"))})
    known = F.when(F.col("_said") == "block", 1).when(F.col("_said") == "allow", 0)
    judged = template_verdicts(ruled.select("host", F.col("_shape").alias("shape"), known.alias("label")))
    judged = judged.select(F.col("host").alias("_host"), F.col("shape").alias("_of"), "template", "purity", F.col("verdict").alias("_by_template"))
    return (ruled.join(judged, (F.col("host") == F.col("_host")) & (F.col("_shape") == F.col("_of")), "left")
            .select(*own, "host", "path", "rule", "template", "purity", F.coalesce("_said", "_by_template").alias("verdict")))
