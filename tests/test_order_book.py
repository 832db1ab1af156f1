"""The order book on made-up order versions, against looking up every order on every day."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

from shopstar import schemas
from shopstar.plans import ingest, order_book


def _row(order_id, status, changed, dropped, amount="2.00"):
    return (str(order_id), "1", "1", "2024-01-01 00:00:00", "1", "2", amount, status, changed, f"orders_{dropped}.csv")


def _book(spark, rows) -> dict:
    found = order_book.daily_order_book(ingest.check_order_rows(spark.createDataFrame(rows, schemas.ORDER_FILES))).collect()
    assert len({(r.calendar_date, r.order_status) for r in found}) == len(found)
    return {(str(r.calendar_date), r.order_status): (r.num_orders, r.order_value) for r in found}


def test_a_late_file_changes_the_days_since_the_change(spark):
    rows = [
        _row(1, "Pending", "2024-02-01 23:59:59", "2024-02-02"),
        _row(1, "Shipped", "2024-02-03 00:00:00", "2024-02-05", "3.00"),
        _row(2, "pending", "2024-02-09 00:00:00", "2024-02-05"),
        _row(3, "lost", "2024-02-02 00:00:00", "2024-02-05"),
    ]
    assert _book(spark, rows) == {
        ("2024-02-02", "pending"): (1, D("2.00")),
        ("2024-02-03", "shipped"): (1, D("3.00")),
        ("2024-02-04", "shipped"): (1, D("3.00")),
        ("2024-02-05", "shipped"): (1, D("3.00")),
    }


def test_equals_a_lookup_of_every_order_on_every_day(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 2, 1)
    rows = []
    for _ in range(400):
        changed = start + dt.timedelta(hours=rng.randrange(-48, 12 * 24, 6))
        dropped = max(start, changed + dt.timedelta(days=rng.randrange(3)))
        rows.append(_row(rng.randrange(60), rng.choice(schemas.ORDER_STATUSES), str(changed), f"{dropped:%Y-%m-%d}", f"{rng.randrange(1, 4)}.50"))
    rows += rows[:50]
    want = defaultdict(lambda: (0, D(0)))
    dropped = sorted(r[9][7:17] for r in rows)
    day = dt.date.fromisoformat(dropped[0])
    while str(day) <= dropped[-1]:
        standing = {}
        for r in rows:
            if r[8][:10] <= str(day):
                standing[r[0]] = max(standing.get(r[0], ("",)), (r[8], r[9], r[7], D(r[6])))
        for _, _, status, amount in standing.values():
            n, value = want[(str(day), status)]
            want[(str(day), status)] = (n + 1, value + amount)
        day += dt.timedelta(days=1)
    assert _book(spark, rows) == dict(want)


def test_no_drops_give_no_rows(spark):
    assert _book(spark, []) == {}
