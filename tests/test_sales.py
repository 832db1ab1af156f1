"""Cube, baskets, persons and channels on hand-built orders, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D
from functools import partial
from itertools import combinations, product

import pytest

from shopstar.operators.spread import spread
from shopstar.plans import sales, warehouse
from tests.builders import T0, header, line, source

DAY = dt.date(2024, 2, 3)


def _cube(lines: list[tuple]) -> dict[tuple, tuple]:
    """Every group of (order, customer, day, category, country, status, quantity, total) with its five totals."""
    groups = defaultdict(list)
    for row in lines:
        _, _, day, category, country, status, _, _ = row
        for period in ((None, None), (day.year, None), (day.year, f"{day:%Y-%m}")):
            for keep in product((True, False), repeat=3):
                groups[(*period, *(v if k else None for v, k in zip((category, country, status), keep, strict=True)))].append(row)
    return {
        key: (len(own), len({r[0] for r in own}), len({r[1] for r in own}), sum(r[6] for r in own), sum(r[7] for r in own)) for key, own in groups.items()
    }


@pytest.mark.parametrize("cells_per_task", [sales.CELLS_PER_TASK, 3])
def test_cube_counts_orders_and_customers_once_in_every_group(spark, monkeypatch, cells_per_task):
    monkeypatch.setattr(sales, "CELLS_PER_TASK", cells_per_task)
    rng = random.Random(5)
    customers = [(i, "A", "B", f"{i}@example.com", None, None, c, DAY, T0) for i, c in ((1, "Norway"), (2, None), (3, "Peru"))]
    days = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), DAY]
    heads = [header(o, rng.choice([1, 2, 3]), rng.choice(days), "1.00", rng.choice(["completed", " Shipped", None])) for o in range(30)]
    # One order has two headers, so it counts in two months.
    heads += [header(0, 1, days[0], "1.00"), header(0, 1, days[2], "1.00")]
    items = [line(i, rng.randrange(32), rng.choice([10, 11, 12]), rng.choice([1, 2]), "10.00") for i in range(90)]
    src = source(spark, customers=customers, headers=heads, items=items)
    category, country = {10: 1, 11: 2, 12: 2}, {1: "Norway", 2: "Unknown", 3: "Peru"}
    lines = [
        (o, h[1], h[2], category[p], country[h[1]], (h[4] or "unknown").strip().lower(), q, total)
        for _, o, p, q, _, total in items for h in heads if h[0] == o
    ]
    found = {tuple(r)[:5]: tuple(r)[5:] for r in sales.sales_cube(warehouse.build_star(spark, src)).collect()}
    assert found == _cube(lines)


def test_cube_with_repeated_customers_and_headers(spark):
    # Customer 1 is stored with two countries and customer 2 twice with one, so their lines count twice, but orders and customers once.
    countries = [(1, "Norway"), (1, "Peru"), (2, "Peru"), (2, "Peru"), (3, None)]
    customers = [(i, "A", "B", f"{i}@example.com", None, None, c, DAY, T0) for i, c in countries]
    # Order 4 has two headers alike, and order 5 has headers of two customers.
    heads = [header(o, c, DAY, "1.00") for o, c in ((1, 1), (2, 2), (3, 3), (4, 1), (4, 1), (5, 2), (5, 3), (6, 1))]
    items = [line(i, 1 + i % 6, (10, 11, 12)[i % 3 if i < 12 else 0], 1, "10.00") for i in range(18)]
    category = {10: 1, 11: 2, 12: 2}
    lines = [
        (o, h[1], h[2], category[p], country or "Unknown", h[4].strip().lower(), q, total)
        for _, o, p, q, _, total in items for h in heads if h[0] == o for c, country in countries if c == h[1]
    ]
    found = {tuple(r)[:5]: tuple(r)[5:] for r in sales.sales_cube(warehouse.build_star(spark, source(spark, customers=customers, headers=heads, items=items))).collect()}
    assert found == _cube(lines)


def test_cube_refuses_lines_without_a_date(spark):
    src = source(spark, headers=[header(1, 1, DAY, "1.00"), header(2, 1, None, "1.00")], items=[line(1, 1, 10, 1, "10.00"), line(2, 2, 10, 1, "10.00")])
    with pytest.raises(Exception, match="no date"):
        sales.sales_cube(warehouse.build_star(spark, src)).collect()


@pytest.mark.parametrize("customers_of_order_1", [[1], [1, 2]])
def test_cube_deals_out_by_order_only_what_has_several_headers(spark, monkeypatch, customers_of_order_1):
    dealt = []
    monkeypatch.setattr(sales, "spread", lambda df, rows, *keys, **sizes: dealt.append((keys[0], rows)) or spread(df, rows, *keys, **sizes))
    heads = [header(1, c, DAY, "1.00") for c in customers_of_order_1] + [header(2, 1, DAY, "1.00")]
    src = source(spark, headers=heads, items=[line(i, 1 + i % 2, 10, 1, "10.00") for i in range(6)])
    total = sales.sales_cube(warehouse.build_star(spark, src)).where("year is null and category_id is null and country is null and order_status is null").first()
    assert (total.num_orders, total.num_customers) == (2, len(customers_of_order_1))
    assert [rows for key, rows in dealt if key == "order_id"] == ([] if len(customers_of_order_1) == 1 else [2])


@pytest.mark.parametrize("rows_per_task", [100_000, 30])
def test_large_baskets_are_paired_in_blocks_without_losing_a_pair(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(sales, "spread", partial(spread, per_task=rows_per_task))
    rng = random.Random(6)
    baskets = {o: set(rng.choices(range(60), k=rng.choice([1, 2, 5, 50]))) for o in range(40)}
    rows = [(o, p) for o, own in baskets.items() for p in own for _ in range(rng.choice([1, 2]))] + [(None, 1), (3, None)]
    found = sales.products_bought_together(spark.createDataFrame(rows, "order_id long, product_id long"), max_basket=7).collect()
    together, single = defaultdict(int), defaultdict(int)
    for own in baskets.values():
        for pair in combinations(sorted(own), 2):
            together[pair] += 1
        for p in own:
            single[p] += 1
    assert {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b) for r in found} == {(a, b): (n, single[a], single[b]) for (a, b), n in together.items()}
    assert all(abs(r.lift - r.orders_together * 40 / r.orders_a / r.orders_b) < 1e-9 for r in found)


def test_accounts_with_one_email_are_one_person(spark):
    rows = [(5, " Ann@x.org", 3), (2, "ann@X.org ", 3), (3, "ann@x.org", 4), (4, " ", 1), (6, "", 1), (7, "änn@x.org", 1)]
    customers = [(i, "A", "B", mail, None, None, None, dt.date(2023, 1, d), T0) for i, mail, d in rows]
    heads = [header(1, 5, DAY, "9.00"), header(2, 3, DAY, "9.00"), header(3, 6, DAY, "9.00")]
    items = [line(1, 1, 10, 1, "5.00"), line(2, 1, 10, 1, "5.00"), line(3, 2, 11, 1, "7.00"), line(4, 3, 11, 1, "2.00")]
    src = source(spark, customers=customers, headers=heads, items=items)
    accounts = sales.surviving_accounts(src.customers)
    assert {r.customer_id: r.survivor_id for r in accounts.collect()} == {5: 2, 2: 2, 3: 2, 4: 4, 6: 6, 7: 7}
    found = {r.customer_id: (r.email_key, r.num_accounts, r.num_orders, r.lifetime_value) for r in sales.merged_customers(accounts, warehouse.order_facts(src)).collect()}
    assert found == {2: ("ann@x.org", 3, 2, D("17.00")), 4: ("", 1, 0, D("0.00")), 6: ("", 1, 1, D("2.00")), 7: ("änn@x.org", 1, 0, D("0.00"))}


def test_web_orders_are_left_out_with_a_reason(spark):
    products = [(10, "Lamp", 1, D("10.00"), 5, T0), (11, "Lost", 99, D("1.00"), 5, T0), (12, "None", None, D("1.00"), 5, T0)]
    src = source(spark, products=products, headers=[header(1, 1, DAY, "5.00")], items=[line(1, 1, 10, 1, "5.00")])
    web = [(o, c, p, DAY, 1, D("2.00"), D("2.00"), "pending", o) for o, c, p in ((1, 1, 10), (2, 77, 10), (3, 1, 88), (4, 1, 11), (5, None, 88), (6, 2, 12))]
    orders = spark.createDataFrame(
        web, "order_id long, customer_id long, product_id long, order_date date, quantity int, unit_price decimal(10,2), item_total decimal(12,2), order_status string, order_item_id long"
    )
    checked = sales.checked_web_orders(orders, src)
    assert {r.order_id: r.reason for r in checked.collect()} == {1: None, 2: "missing_customer", 3: "missing_product", 4: "missing_category", 5: "missing_customer", 6: "missing_category"}
    both = sales.all_channel_facts(warehouse.order_facts(src), checked).collect()
    assert sorted((r.sales_channel, r.line_id, r.date_id, r.total_amount) for r in both) == [("order_entry", 1, 20240203, D("5.00")), ("web_drop", 1, 20240203, D("2.00"))]
