"""Strict, time-zone independent time parsing.

Log times carry no zone and are UTC by convention.  Parsing appends an
explicit ``+0000`` offset so the instant never depends on the session zone, and
Spark's datetime parser is strict: padded fields, a valid calendar date and no
trailing text are required, otherwise the result is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Layout of site action times and video event times.
ACTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Layout of access-log times.
ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(c: Column | str, fmt: str = ACTION_TIME_FORMAT) -> Column:
    """Parse text written in ``fmt`` as a UTC instant; NULL when it does not fit."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("+0000")), F.lit(fmt + "Z"))


def ntz_as_utc(c: Column | str) -> Column:
    """Turn a zone-less timestamp holding UTC wall-clock time into an instant."""
    spark = SparkSession.getActiveSession()
    zone = spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"
    c = _col(c)
    if zone in ("UTC", "Etc/UTC", "Z", "GMT", "+00:00"):
        return c.cast("timestamp")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), c).cast("timestamp")


def batch_start(ts: Column | str, seconds: int = 3) -> Column:
    """Start of the ``seconds``-long batch holding ``ts``, counted from the epoch."""
    micros = F.unix_micros(_col(ts))
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))
