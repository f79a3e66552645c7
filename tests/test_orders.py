"""Open orders and the daily category report against plain versions."""

from __future__ import annotations

from collections import defaultdict

import pytest

from clickpulse.plans import orders
from tests.plain import distinct_actions, strict_time


def kind(r: dict) -> int | None:
    return 0 if r["click_category_id"] != "-1" else 1 if r["order_category_ids"] != "null" else 2 if r["pay_category_ids"] != "null" else None


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_open_orders(spark, request, tables):
    folder = request.getfixturevalue(tables)
    ordered, paid = defaultdict(list), {}
    for r in distinct_actions(folder):
        time, ids = strict_time(r["action_time"]), {1: r["order_product_ids"], 2: r["pay_product_ids"]}.get(kind(r), "null")
        for product in set(ids.split(",")) - {""} if time and ids != "null" else ():
            key = (r["user_id"], product)
            if kind(r) == 1:
                ordered[key].append(time)
            else:
                paid[key] = max(time, paid.get(key, time))
    left = {key: [t for t in times if key not in paid or t > paid[key]] for key, times in ordered.items()}
    found = orders.abandoned_orders(spark, folder).collect()
    assert found and {(r.user_id, r.product_id): (r.orders, r.first_ordered.replace(tzinfo=None), r.last_ordered.replace(tzinfo=None)) for r in found} == {
        key: (len(times), min(times), max(times)) for key, times in left.items() if times}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_daily_report_in_any_order_of_files(spark, request, scratch_dir, tables):
    folder = request.getfixturevalue(tables)
    wanted, rows = defaultdict(lambda: [0, 0, 0]), distinct_actions(folder)
    for r in rows:
        k, time = kind(r), strict_time(r["action_time"])
        if time and k is not None:
            ids = [r["click_category_id"]] if k == 0 else r["order_category_ids" if k == 1 else "pay_category_ids"].rstrip(",").split(",")
            for category in ids:
                wanted[time.date(), category][k] += 1
    days = sorted({r["action_date"] for r in rows}, reverse=True)
    found = orders.category_daily_refresh(spark, folder, f"{scratch_dir}/report", [*days[1::2], *days[::2], *days[:2]])
    listed = {(r.day, r.category_id): [r.clicks, r.orders, r.pays] for r in found.collect()}
    assert listed == wanted and found.count() == len(wanted)
