"""Each check finds exactly the defects injected into small hand-built sources."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from shopstar import schemas
from shopstar.plans import quality, warehouse
from tests.builders import D, header, line, source

DAY = dt.date(2024, 3, 1)


def test_orphans_negative_amounts_and_mismatches(spark):
    src = source(
        spark,
        headers=[
            header(1, 1, DAY, "30.00"),
            header(2, 99, DAY, "10.00"),          # customer missing
            header(3, None, DAY, "-5.00"),        # NULL customer, negative total
            header(4, 2, DAY, "10.01"),           # one cent off: passes
            header(5, 2, DAY, "10.02"),           # two cents off: fails
            header(6, 3, DAY, "7.00"),            # no lines: compared with 0
        ],
        items=[
            line(100, 1, 10, 1, "10.00"), line(101, 1, 11, 1, "20.00"),
            line(102, 2, 10, 1, "10.00"),
            line(103, 4, 10, 1, "10.00"), line(104, 5, 10, 1, "10.00"),
            line(105, 77, 10, 1, "10.00"),        # order missing
            line(106, 77, 55, 1, "10.00"),        # order and product missing: order wins
            line(107, 1, 55, 1, "10.00", "-1.00"),  # product missing, negative line of a real order
            line(108, 1, None, 1, "10.00"),       # NULL product
            line(109, 88, 10, 1, "10.00", "-3.00"),  # negative line without an order: ignored
        ],
    )
    assert sorted(r["order_id"] for r in quality.orphan_orders(src).collect()) == [2, 3]
    items = {r["order_item_id"]: r["issue"] for r in quality.orphan_order_items(src).collect()}
    assert items == {
        105: "ORPHANED - Order does not exist", 106: "ORPHANED - Order does not exist",
        107: "ORPHANED - Product does not exist", 108: "ORPHANED - Product does not exist",
        109: "ORPHANED - Order does not exist",
    }
    negatives = sorted((r["order_id"], r["total_amount"]) for r in quality.negative_amounts(src).collect())
    assert negatives == [(1, D("-1.00")), (3, D("-5.00"))]
    mism = {r["order_id"]: (r["items_total"], r["discrepancy"]) for r in quality.order_total_mismatches(src).collect()}
    # order 1: 30.00 against 10 + 20 - 1 + 10 = 39.00
    assert mism == {1: (D("39.00"), D("-9.00")), 3: (D("0.00"), D("-5.00")), 5: (D("10.00"), D("0.02")),
                    6: (D("0.00"), D("7.00"))}
    verdicts = {r["check_name"]: (r["findings"], r["passed"]) for r in quality.verify_source_integrity(src).collect()}
    assert verdicts == {
        "orphan_orders": (2, False), "orphan_order_items": (5, False), "orphan_products": (0, True),
        "negative_amounts": (2, False), "order_total_mismatches": (4, False),
    }


def test_constraint_checks(spark):
    src = source(
        spark,
        categories=[(1, "Home", "x" * 501, None, None), (2, "Toys", None, 42, None), (3, None, None, None, None)],
        products=[(10, "Lamp", 1, Decimal("0.00"), None, None), (11, "K" * 256, None, Decimal("-1.00"), 1, None)],
        customers=[
            (1, "Ann", "Lee", " Ann@Example.com", None, None, None, dt.date(2023, 1, 1), None),
            (2, "Bo", "Kim", "ann@example.com ", None, None, None, dt.date(2023, 1, 1), None),
            (3, "Cy", "Ng", None, None, None, None, None, None),
        ],
        headers=[header(1, 5, DAY, "-1.00")],
        items=[line(100, 1, 10, 0, "0.00", "0.00"), line(101, 2, 12, 1, "1.00")],
    )
    nulls = {(r["table_name"], r["column_name"]): r["null_count"] for r in quality.not_null_violations(src).collect()}
    assert nulls == {
        ("categories", "category_name"): 1, ("products", "category_id"): 1, ("products", "stock_quantity"): 1,
        ("products", "updated_date"): 2, ("customers", "email"): 1, ("customers", "registration_date"): 1,
        ("customers", "updated_date"): 3,
    }
    dupes = [tuple(r) for r in quality.duplicate_customer_emails(src).collect()]
    assert dupes == [("ann@example.com", 2, [1, 2])]
    fks = sorted(tuple(r) for r in quality.foreign_key_violations(src).collect())
    assert fks == [("categories", "parent_category_id", 2, 42), ("order_headers", "customer_id", 1, 5),
                   ("order_items", "order_id", 101, 2), ("order_items", "product_id", 101, 12)]
    rules = sorted(tuple(r) for r in quality.rule_violations(src).collect())
    assert rules == [("order_headers", 1, "total_amount >= 0"), ("order_items", 100, "item_total > 0"),
                     ("order_items", 100, "quantity > 0"), ("order_items", 100, "unit_price > 0"),
                     ("products", 10, "unit_price > 0"), ("products", 11, "unit_price > 0")]
    widths = sorted(tuple(r) for r in quality.type_violations(src).collect())
    assert widths == [("categories", "description", 1, 501), ("products", "product_name", 11, 256)]


def test_reconciliation_tolerances_and_empty_tables(spark):
    src = source(spark, headers=[header(1, 1, DAY, "30.01")],
                 items=[line(100, 1, 10, 1, "10.00"), line(101, 1, 11, 1, "20.00", "20.01")])
    got = {r["check_name"]: (r["source_value"], r["warehouse_value"], r["passed"])
           for r in quality.reconcile_warehouse(src).collect()}
    assert got == {"fact_count": (D("2.00"), D("2.00"), True), "revenue": (D("30.01"), D("30.01"), True),
                   "measures": (D("30.00"), D("30.01"), False)}
    text = {r["check_name"]: tuple(r)[1:] for r in quality.formatted_reconciliation(quality.reconcile_warehouse(src)).collect()}
    assert text["fact_count"] == ("2", "2", "PASS") and text["measures"] == ("30.00", "30.01", "FAIL")
    empty = source(spark)
    verdicts = {r["check_name"]: r["passed"] for r in quality.reconcile_warehouse(empty).collect()}
    assert verdicts == {"fact_count": True, "revenue": False, "measures": False}


def test_fact_grain_keeps_lines_and_reports_pairs(spark):
    src = source(spark, headers=[header(1, 1, DAY, "30.00")],
                 items=[line(100, 1, 10, 1, "10.00"), line(101, 1, 10, 2, "10.00"), line(102, 1, 11, 1, "20.00")])
    star = warehouse.build_star(spark, src)
    assert star.order_facts.count() == 3
    assert [tuple(r) for r in quality.fact_grain_check(star).collect()] == [(1, 10, 2)]


def test_facts_without_dimension_counts_rows_per_key(spark):
    # made-up orders: one is dated before the calendar begins
    src = source(spark, headers=[header(1, 1, dt.date(2024, 5, 1), "10.00"), header(2, 1, dt.date(1999, 5, 1), "40.00")],
                 items=[line(1, 1, 10, 1, "10.00"), line(2, 2, 11, 1, "20.00"), line(3, 2, 12, 1, "20.00")])
    found = {r["key_column"]: r["fact_rows"] for r in quality.facts_without_dimension(warehouse.build_star(spark, src)).collect()}
    assert found == {"date_id": 2, "category_id": 0, "product_id": 0, "customer_id": 0}


def test_stored_star_constraints(spark):
    src = source(
        spark,
        headers=[header(1, 1, dt.date(2031, 1, 1), "5.00"), header(2, 2, DAY, "5.00")],
        items=[line(1, 1, 10, 1, "5.00"), line(2, 1, 11, 1, "5.00"), line(3, 2, 10, 0, "5.00"), line(4, 2, 10, -1, "0.00"), line(5, 2, 10, 2, "5.00")],
    )
    star = warehouse.build_star(spark, src)
    # A dimension that was loaded before its customer and category arrived.
    star = replace(star, customer_dim=star.customer_dim.where("customer_id != 2"), category_dim=star.category_dim.where("category_id != 2"))
    found = sorted((r.row_id, r.constraint_name) for r in quality.star_constraint_violations(star).where("table_name = 'order_facts'").collect())
    assert found == sorted(
        [(1, "fk_order_facts_date"), (2, "fk_order_facts_date"), (2, "fk_order_facts_category")] + [(i, "fk_order_facts_customer") for i in (3, 4, 5)]
        + [(i, f"ck_order_facts_{c}") for i in (3, 4) for c in ("quantity", "total")] + [(4, "ck_order_facts_unit_price")]
    )
    products = quality.star_constraint_violations(star).where("table_name = 'product_dim'").collect()
    assert sorted(r.row_id for r in products) == [11, 12]


def test_rows_that_share_a_unique_value(spark):
    marks = [(1, 1, "at", None, "x", None), (2, 1, " AT", None, "x", None), (3, 2, None, None, "x", None), (4, 2, None, None, "x", None), (5, 2, "at", None, "x", None)]
    tables = dict(source(spark).tables())
    tables["source_config"] = spark.createDataFrame([], schemas.SOURCE_CONFIG)
    tables["watermarks"] = spark.createDataFrame(marks, schemas.WATERMARKS)
    found = sorted((r.key_columns, r.row_id, r.num_rows) for r in quality.unique_key_violations(tables).collect())
    assert found == [("source_id, watermark_column", i, 2) for i in (1, 2, 3, 4)]
