"""Plain Python readers of the test tables, to check queries against."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq

TIME = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", re.ASCII)


def table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def strict_time(text: str | None) -> dt.datetime | None:
    """The time that ``yyyy-MM-dd HH:mm:ss`` text stands for, or None."""
    if text is None or not TIME.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def valid_views(records: list[dict]) -> list[dict]:
    """Valid video views, one for each topic position."""
    found = {}
    for r in records:
        f = (r["record_value"] or "").split("\t")
        time = strict_time(f[0])
        if len(f) >= 9 and time and f[2] and f[8]:
            place = (r["topic"], r["kafka_partition"], r["kafka_offset"])
            seconds = int(f[6]) if re.fullmatch("[0-9]+", f[6]) and int(f[6]) < 2 ** 63 else None
            found[place] = {"place": place, "time": time, "user": f[2], "video": f[8], "seconds": seconds}
    return list(found.values())


def distinct_actions(folder: str) -> list[dict]:
    """Action rows without exact repeats."""
    rows = table_rows(folder, "visit_actions")
    return list({tuple(r.values()): r for r in rows}.values())
