"""User profiles from JSON lines, SQL-callable functions, and user-level joins.

Each line should hold one JSON object with an integer ``user_id``; ``name``,
``age``, ``city_id`` and ``tags`` are optional and loosely typed.  Lines are
parsed into Spark's semi-structured VARIANT type on the JVM, and each field
keeps its value only when its JSON type is the expected one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.operators.relational import cogroup
from clickpulse.plans.actions import read_actions, site_actions
from clickpulse.session import new_work_dir
from clickpulse.sources.tables import read_table
from clickpulse.sources.text import scan_text

#: SQL name of the integer-mean aggregate.
INT_AVG_NAME = "int_avg"
#: SQL name of the name-prefix function.
NAME_PREFIX_NAME = "name_prefix"
#: Buckets the integer mean is pre-aggregated into before the named aggregate runs.
INT_AVG_BUCKETS = 1024


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _type_of(v: Column, name: str) -> Column:
    return F.schema_of_variant(_field(v, name))


def checked_profiles(lines: DataFrame) -> DataFrame:
    """``lines`` with the value ``v`` of each, and why it is no profile (``_reason``, NULL if it is one)."""
    # The JSON parser stops behind the first value.  With the line as the first of two
    # items, anything more in it shifts or hides the second.
    both = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit(',"end of line"]')))
    parsed = lines.select("line_no", "line", both.alias("both")).select("line_no", "line", F.when(
        F.try_variant_get("both", "$[1]", "string") == "end of line", F.try_variant_get("both", "$[0]", "variant")).alias("v"))
    v = F.col("v")
    top = F.schema_of_variant(v)
    is_object = F.coalesce(top.startswith("OBJECT"), F.lit(False))
    uid_ok = F.coalesce(_type_of(v, "user_id") == "BIGINT", F.lit(False))
    reason = (F.when(v.isNull(), F.lit("not valid JSON"))
              .when(~is_object, F.lit("not a JSON object"))
              .when(~uid_ok, F.lit("user_id is not an integer")))
    return parsed.withColumn("_reason", reason)


def parse_profiles(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed profiles and quarantined lines (``line_no``, ``line``, ``reason``).

    Valid: the line is one JSON object whose ``user_id`` is an integer number.
    ``age`` and ``city_id`` are kept only when they are integer numbers (quoted
    numbers and decimals become NULL, negatives are kept); ``name`` only when a
    string; ``tags`` as a list of strings, or a single string as a one-item list.
    """
    checked, v = checked_profiles(lines), F.col("v")

    def integer(name: str) -> Column:
        return F.when(_type_of(v, name) == "BIGINT", F.variant_get(v, f"$.{name}", "bigint"))

    tags_type = _type_of(v, "tags")
    tag_list = F.variant_get(v, "$.tags", "array<string>")
    # A list counts only when every item is a string (a JSON null item is not).
    tags = (F.when(tags_type.isin("ARRAY<STRING>", "ARRAY<VOID>")
                   & F.forall(tag_list, lambda t: t.isNotNull()), tag_list)
            .when(tags_type == "STRING", F.array(F.variant_get(v, "$.tags", "string"))))
    good = checked.where(F.col("_reason").isNull()).select(
        "line_no",
        F.variant_get(v, "$.user_id", "bigint").alias("user_id"),
        F.when(_type_of(v, "name") == "STRING", F.variant_get(v, "$.name", "string")).alias("name"),
        integer("age").alias("age"),
        integer("city_id").alias("city_id"),
        tags.alias("tags"))
    bad = checked.where(F.col("_reason").isNotNull()).select("line_no", "line", F.col("_reason").alias("reason"))
    return good, bad


def profiles_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed profiles, one row per valid JSON line."""
    return parse_profiles(read_table(spark, folder, "profile_json"))[0]


def profiles_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Typed profiles from JSON-lines files in ``folder``; files have no line numbers."""
    lines = scan_text(spark, folder).select(F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
    return parse_profiles(lines)[0].drop("line_no")


def profile_files_load(spark: SparkSession, folder: str, view: str = "profiles", invalid_target: str | None = None) -> DataFrame:
    """Typed profiles from JSON-lines files in ``folder``, for SQL as the view ``view`` too.

    LF, CR and CRLF end a line.  Equal lines give equal rows.  Invalid lines are written to
    ``invalid_target`` with the reason.
    """
    lines = spark.read.text(folder).select(F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
    good, bad = parse_profiles(lines)
    bad.select("line", "reason").write.mode("errorifexists").parquet(invalid_target or new_work_dir(spark, "invalid-profiles"))
    profiles = good.drop("line_no")
    profiles.createOrReplaceTempView(view)
    return profiles


def profiles_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Profile lines that are not valid JSON objects with an integer ``user_id``."""
    return parse_profiles(read_table(spark, folder, "profile_json"))[1]


def load_profile_table(spark: SparkSession, folder: str, target: str, quarantine_target: str) -> None:
    """Write the typed profiles and the quarantine."""
    good, bad = parse_profiles(read_table(spark, folder, "profile_json"))
    good.write.mode("errorifexists").parquet(target)
    bad.write.mode("errorifexists").parquet(quarantine_target)


# --------------------------------------------------------------------------- SQL functions

@F.pandas_udf(T.LongType())
def _int_avg(total: pd.Series, n: pd.Series) -> int:
    """Integer mean of weighted partial sums, truncated toward zero."""
    s, c = int(total.fillna(0).sum()), int(n.fillna(0).sum())
    if c == 0:
        return None
    q = abs(s) // c
    return q if s >= 0 else -q


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``int_avg(total, n)`` and ``name_prefix(name)`` for SQL.

    ``int_avg`` is an aggregate: the integer mean (toward zero) of all values
    summarized by ``(total, n)`` pairs - ``int_avg(x, 1)`` over raw values, or
    over partial sums and counts.  Feeding it partials keeps every Python call
    small; see :func:`profile_int_avg_age`.  ``name_prefix`` is a SQL function,
    inlined by the optimizer.
    """
    spark.udf.register(INT_AVG_NAME, _int_avg)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {NAME_PREFIX_NAME}(s STRING) "
              "RETURNS STRING RETURN concat('name', s)")


def profile_int_avg_age(spark: SparkSession, folder: str) -> DataFrame:
    """Integer mean age of all profiles through the SQL aggregate ``int_avg``.

    Ages are first summed and counted per hash bucket with built-in aggregates
    (partial aggregation map-side), then ``int_avg`` combines at most
    ``INT_AVG_BUCKETS`` partials, so no task ever holds all ages.
    """
    register_sql_functions(spark)
    profiles_load(spark, folder).createOrReplaceTempView("profiles")
    return spark.sql(f"""
        WITH partial AS (
            SELECT sum(age) AS total, count(age) AS n
            FROM profiles
            GROUP BY pmod(xxhash64(line_no), {INT_AVG_BUCKETS})
            UNION ALL SELECT CAST(NULL AS BIGINT), 0L)  -- so that there is a row without any profile
        SELECT {INT_AVG_NAME}(total, n) AS avg_age FROM partial""")


def profile_name_prefixed(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile name prefixed with ``name`` through the SQL function ``name_prefix``."""
    register_sql_functions(spark)
    profiles_load(spark, folder).createOrReplaceTempView("profiles")
    return spark.sql(f"SELECT line_no, {NAME_PREFIX_NAME}(name) AS labeled FROM profiles")


def profile_tags_flat(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tag of each profile, repeats and order within a list kept."""
    return profiles_load(spark, folder).select("line_no", "user_id", F.explode("tags").alias("tag"))


# --------------------------------------------------------------------------- users

def user_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct action rows per user."""
    return (site_actions(spark, folder).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("actions")))


def _profile_side(spark: SparkSession, folder: str) -> DataFrame:
    return profiles_load(spark, folder).select("user_id", "line_no", "name", "age")


def user_profile_join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user action counts with profiles, users on both sides only."""
    return (user_action_counts(spark, folder).join(_profile_side(spark, folder), "user_id", "inner")
            .select("user_id", "actions", "line_no", "name", "age"))


def user_profile_join_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every acting user with their profiles where present."""
    return (user_action_counts(spark, folder).join(_profile_side(spark, folder), "user_id", "left")
            .select("user_id", "actions", "line_no", "name", "age"))


def user_profile_join_right(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile with the user's action count where the user acted."""
    return (user_action_counts(spark, folder).join(_profile_side(spark, folder), "user_id", "right")
            .select("line_no", "user_id", "name", "age", "actions"))


def user_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Every user of either side with their distinct sessions and profile names."""
    sessions = read_actions(spark, folder).select("user_id", "session_id")
    names = profiles_load(spark, folder).select("user_id", "name")
    return cogroup(sessions, names, "user_id", "session_id", "name", "sessions", "names",
                   left_distinct=True)
