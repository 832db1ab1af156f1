"""Ingestion semantics on small hand-built drops, run events and snapshots.

Every id, name, email and time below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.plans import history, ingest, runlog
from shopstar.sources.lake import Lake
from tests.builders import D


def orders(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_FILES)


def test_quarantine_lists_every_broken_rule_alphabetically(spark):
    raw = orders(spark, [
        ("1", "7", "3", "2024-10-01 10:00:00", "2", "10.005", "20.01", " Pending", "2024-10-02 00:00:00", "orders_2024-10-02.csv"),
        ("", "", "x", "2024/10/01 10:00", "three", "-1", "", "lost", "", "orders_2024-10-02.csv"),
        ("2", "7", "3", "2024-10-01 10:00:00", "0", "5", "-1", "SHIPPED", "2024-09-01 00:00:00", "orders_2024-10-03.csv"),
    ])
    checked = ingest.check_order_rows(raw)
    got = [(r["order_id"], r["is_valid"], r["reasons"]) for r in ingest.quarantine_view(checked).collect()]
    assert got == [
        (1, True, []),
        (None, False, ["bad_amount", "bad_modified_date", "bad_order_date", "bad_quantity", "bad_status",
                       "bad_unit_price", "missing_customer_id", "missing_order_id", "missing_product_id"]),
        (2, False, ["bad_amount", "bad_quantity"]),
    ]
    parsed = ingest.parse_order_files(raw).collect()
    assert parsed[0]["unit_price"] == D("10.01") and parsed[0]["order_status"] == "pending"
    assert [r["parse_error"] for r in parsed] == [False, True, False]
    log = {r["file_name"]: tuple(r)[3:7] for r in ingest.data_quality_log(checked, 1, "bronze", dt.datetime(2025, 1, 1)).collect()}
    assert log == {
        "orders_2024-10-02.csv": (2, 1, 1, "bad_amount, bad_modified_date, bad_order_date, bad_quantity, bad_status, "
                                  "bad_unit_price, missing_customer_id, missing_order_id, missing_product_id"),
        "orders_2024-10-03.csv": (1, 0, 1, "bad_amount, bad_quantity"),
    }


def test_merge_keeps_newest_valid_version_in_any_order(spark):
    raw = orders(spark, [
        ("1", "7", "3", "2024-10-01 10:00:00", "2", "10", "20", "pending", "2024-10-02 00:00:00", "orders_2024-10-02.csv"),
        ("1", "7", "3", "2024-10-01 10:00:00", "2", "10", "20", "Shipped", "2024-10-05 00:00:00", "orders_2024-10-06.csv"),
        ("1", "7", "3", "2024-10-01 10:00:00", "2", "10", "20", "Completed", "2024-10-05 00:00:00", "orders_2024-10-07.csv"),
        ("1", "7", "3", "2024-10-01 10:00:00", "-2", "10", "20", "cancelled", "2024-12-01 00:00:00", "orders_2024-12-02.csv"),
        ("2", "8", "3", "2024-10-01 10:00:00", "0", "10", "20", "pending", "2024-10-02 00:00:00", "orders_2024-10-02.csv"),
    ])
    valid = ingest.check_order_rows(raw).where("is_valid")
    at_once = [(r["order_id"], r["order_status"], r["file_name"]) for r in ingest.merge_latest_orders(valid).collect()]
    assert at_once == [(1, "completed", "orders_2024-10-07.csv")]
    files = sorted(r[0] for r in raw.select("file_name").distinct().collect())
    silver = None
    for f in files:
        part = ingest.check_order_rows(raw.where(F.col("file_name") == f)).where("is_valid")
        silver = ingest.merge_latest_orders(part, silver)
    twice = ingest.merge_latest_orders(valid, silver)
    assert [(r["order_id"], r["order_status"], r["file_name"]) for r in twice.collect()] == at_once


def test_day_bookmarks_and_missed_late_changes(spark):
    raw = orders(spark, [
        ("1", "7", "3", "x", "1", "1", "1", "pending", "2024-10-15 00:00:00", "orders_2024-10-16.csv"),  # on the bookmark
        ("2", "7", "3", "x", "1", "1", "1", "pending", "2024-10-16 08:00:00", "orders_2024-10-16.csv"),
        ("3", "7", "3", "x", "1", "1", "1", "pending", "2024-10-16 07:00:00", "orders_2024-10-17.csv"),  # late: missed
        ("4", "7", "3", "x", "1", "1", "1", "pending", "2024-10-16 09:00:00", "orders_2024-10-17.csv"),
        ("5", "7", "3", "x", "1", "1", "1", "pending", "bad", "orders_2024-10-17.csv"),
    ])
    initial = dt.datetime(2024, 10, 15)
    loaded = sorted(r["order_id"] for r in ingest.bookmark_loaded_rows(raw, "last_modified_date", initial).collect())
    assert loaded == ["2", "4"]
    missed = [tuple(r) for r in ingest.missed_late_changes(raw, "last_modified_date", initial).collect()]
    assert missed == [("3", "2024-10-16 07:00:00", "orders_2024-10-17.csv", dt.datetime(2024, 10, 16, 8))]


def test_resume_after_stop_and_replay_give_the_same_rows(spark, scratch):
    raw = orders(spark, [
        (str(i), "7", "3", "x", "1", "1", "1", "pending", f"2024-10-{15 + i:02d} 12:00:00", f"orders_2024-10-{16 + i:02d}.csv")
        for i in range(6)
    ] + [("9", "7", "3", "x", "1", "1", "1", "pending", "2024-10-16 00:00:00", "orders_2024-10-20.csv")])
    initial = dt.datetime(2024, 10, 15)
    full = Lake(spark, os.path.join(scratch, "resume-full"))
    expected = sorted(tuple(r) for r in ingest.resume_order_ingest(full, raw, initial).collect())
    stopped = Lake(spark, os.path.join(scratch, "resume-stopped"))
    ingest.resume_order_ingest(stopped, raw.where(F.col("file_name") < "orders_2024-10-19.csv"), initial)
    resumed = sorted(tuple(r) for r in ingest.resume_order_ingest(stopped, raw, initial).collect())
    again = sorted(tuple(r) for r in ingest.resume_order_ingest(stopped, raw, initial).collect())
    replayed = sorted(tuple(r) for r in ingest.replay_order_day(stopped, raw, "2024-10-18", initial).collect())
    assert resumed == expected == again == replayed
    assert "9" not in {r[0] for r in expected}


def test_watermarks_move_forward_only(spark):
    marks = spark.createDataFrame([
        (1, 1, "last_modified_date", "2024-10-08 00:00:00", "2024-10-15 00:00:00", dt.datetime(2024, 10, 15)),
        (2, 3, "updated_at", None, "1900-01-01 00:00:00", dt.datetime(2024, 9, 20)),
        (3, 4, "return_date", None, "2024-12-01 00:00:00", dt.datetime(2024, 9, 20)),
    ], schemas.WATERMARKS)
    batch = spark.createDataFrame([(1, "last_modified_date", dt.datetime(2024, 11, 1, 5)), (4, "return_date", dt.datetime(2024, 11, 1))],
                                  ingest.BATCH_MAXIMUM)
    got = {r["source_id"]: tuple(r)[2:] for r in ingest.advance_watermarks(marks, [batch], dt.datetime(2025, 1, 1)).collect()}
    assert got == {
        1: ("2024-10-15 00:00:00", "2024-11-01 05:00:00", dt.datetime(2025, 1, 1)),
        3: (None, "1900-01-01 00:00:00", dt.datetime(2024, 9, 20)),
        4: (None, "2024-12-01 00:00:00", dt.datetime(2024, 9, 20)),
    }


def test_execution_log_folds_events(spark):
    t = dt.datetime(2024, 10, 1)
    ev = spark.createDataFrame([
        (1, "r1", "p", "load", 1, "start", "STARTED", None, None, None, t),
        (1, "r1", "p", "load", 1, "end", "failed ", 5, 1, "boom", t + dt.timedelta(minutes=1)),
        (1, "r1", "p", "load", 1, "end", "success", 9, 0, None, t + dt.timedelta(minutes=2)),
        (2, "r2", "p", "copy", None, "start", "STARTED", None, None, None, t),
        (3, "r3", "p", "copy", 2, "end", "SUCCESS", 4, 0, None, t),
    ], schemas.RUN_EVENTS)
    log = {r["execution_id"]: (r["status"], r["rows_processed"], r["rows_failed"], r["error_message"])
           for r in runlog.execution_log(ev).collect()}
    assert log == {1: ("SUCCESS", 9, 0, None), 2: ("STARTED", 0, 0, None)}
    summary = sorted(runlog.run_status_summary(runlog.execution_log(ev)).collect(), key=repr)
    assert [tuple(r) for r in summary] == [(1, "SUCCESS", 1, 9, 0), (None, "STARTED", 1, 0, 0)]
    halves = runlog.merge_parts(runlog.run_parts(ev.where("event_type = 'end'")).unionByName(
        runlog.run_parts(ev.where("event_type = 'start'"))))
    assert sorted(runlog.log_from_parts(halves).collect(), key=repr) == sorted(
        runlog.execution_log(ev).collect(), key=repr)


def test_customer_history_closes_missing_and_ignores_case(spark):
    def snap(day):
        return f"customers/{day}/customers_full.csv"

    rows = [
        ("1", "A_B", "a@x.io", "North", "Active", "1", "2022-01-01 00:00:00", "2022-01-01 00:00:00", snap("2024-10-06")),
        ("1", "A_B", "A@X.io ", "NORTH", "Active", "1", "2022-01-01 00:00:00", "", snap("2024-10-20")),
        ("1", "A_B", "a@x.io", "South", "Active", "1", "2022-01-01 00:00:00", "", snap("2024-11-03")),
        ("2", "C_D", "c@x.io", "East", "Active", "1", "2022-01-01 00:00:00", "", snap("2024-10-06")),
        ("2", "C_D", "c@x.io", "East", "Active", "1", "2022-01-01 00:00:00", "", snap("2024-11-03")),
        ("x", "E_F", "e@x.io", "East", "Active", "1", "2022-01-01 00:00:00", "", snap("2024-11-03")),
    ]
    raw = spark.createDataFrame(rows, schemas.CUSTOMER_FILES)
    got = sorted(tuple(r) for r in history.customer_contact_history(raw).collect())
    d = dt.date
    assert got == [
        (1, "North", "a@x.io", d(2024, 10, 6), d(2024, 11, 3), False),
        (1, "South", "a@x.io", d(2024, 11, 3), None, True),
        (2, "East", "c@x.io", d(2024, 10, 6), d(2024, 10, 20), False),
        (2, "East", "c@x.io", d(2024, 11, 3), None, True),
    ]
    conformed = {r["customer_id"]: (r["first_name"], r["last_name"], r["state"]) for r in
                 ingest.conform_csv_customers(ingest.latest_snapshot(raw)).collect()}
    assert conformed == {1: ("A", "B", "South"), 2: ("C", "D", "East")}


def test_product_history_versions_on_price_changes(spark):
    def p(price, at, day):
        return ("7", "Kite", "Toys", price, "1", "2022-01-01 00:00:00", at, f"products_{day}.csv")
    raw = spark.createDataFrame([
        p("10", "2024-10-01 08:00:00", "2024-10-02"),
        p("12", "2024-10-01 09:00:00", "2024-10-02"),   # later the same day: this one counts
        p("12.001", "2024-10-03 09:00:00", "2024-10-04"),  # rounds to the same price: extends
        p("9", "2024-10-05 09:00:00", "2024-10-06"),
        p("-1", "2024-10-06 09:00:00", "2024-10-07"),   # not a price above 0: ignored
    ], schemas.PRODUCT_FILES)
    got = sorted(tuple(r) for r in history.product_price_history(raw).collect())
    d = dt.date
    assert got == [(7, D("9.00"), d(2024, 10, 5), None, True), (7, D("12.00"), d(2024, 10, 1), d(2024, 10, 5), False)]


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, 7, None)], "order_id bigint, customer_id bigint, order_status string")
    out = ingest.apply_defaults(rows, "order_headers", dt.datetime(2025, 1, 1, 6))
    row = out.first()
    assert row["order_status"] is None
    assert row["last_modified_date"] == dt.datetime(2025, 1, 1, 6) and row["order_date"] == dt.date(2025, 1, 1)


def test_snapshot_merges_fold_to_the_batch_history(spark):
    def snap(day):
        return f"customers/{day}/customers_full.csv"

    rows = [
        ("1", "A_B", "a@x.io", "North", "Active", "1", "", "", snap("2024-10-06")),
        ("1", "A_B", "A@X.IO", "north ", "Active", "1", "", "", snap("2024-10-20")),
        ("2", "C_D", "c@x.io", None, "Active", "1", "", "", snap("2024-10-06")),
        ("2", "C_D", "c@x.io", "East", "Active", "1", "", "", snap("2024-11-03")),
        ("3", "E_F", "e@x.io", "West", "Active", "1", "", "", snap("2024-10-20")),
        ("3", "E_F", "e@x.io", "West", "Active", "1", "", "", snap("2024-10-20")),
    ]
    raw = spark.createDataFrame(rows, schemas.CUSTOMER_FILES)
    merged = history.empty_customer_history(spark)
    for day in (dt.date(2024, 10, 6), dt.date(2024, 10, 20), dt.date(2024, 11, 3)):
        merged = history.merge_snapshot(merged, history.snapshot_rows(raw, day), day)
    assert sorted(merged.collect(), key=repr) == sorted(history.customer_contact_history(raw).collect(), key=repr)
    assert merged.where("customer_id = 1 AND is_current").count() == 0


def test_snapshots_load_once_and_a_late_one_corrects_the_history(spark, tmp_path, monkeypatch):
    def snap(day, *customers):
        return [(str(i), "A_B", "a@x.io", region, "Active", "1", "", "", f"customers/{day}/customers_full.csv") for i, region in customers]

    lake = Lake(spark, str(tmp_path))
    arrived = [
        snap("2024-10-06", (1, "North"), (2, "East")),
        snap("2024-11-03", (1, "South"), (3, "West")),
        snap("2024-10-20", (1, "North"), (2, "West")),
        snap("2024-11-17", (2, "West"), (3, "West")),
    ]
    written = []
    append = lake.append
    monkeypatch.setattr(lake, "append", lambda df, name, batch, *parts: (written.append(batch[:10]), append(df, name, batch, *parts)))
    rows = []
    for new in arrived:
        rows += new
        raw = spark.createDataFrame(rows, schemas.CUSTOMER_FILES)
        for _ in range(2):
            found = history.load_snapshots(lake, raw)
            assert sorted(found.collect(), key=repr) == sorted(history.customer_contact_history(raw).collect(), key=repr)
    assert written == ["2024-10-06", "2024-11-03", "2024-10-20", "2024-11-03", "2024-11-17"]
    # Open versions of earlier snapshots are skipped by folder, so the scan is all there is to the plan.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(NOT is_current" in plan and "DataFilters: []" in plan


def test_daily_price_merges_fold_to_the_batch_history(spark):
    def p(pid, price, at, day):
        return (pid, "Kite", "Toys", price, "1", "2022-01-01 00:00:00", at, f"products_{day}.csv")

    raw = spark.createDataFrame([
        p("7", "10", "2024-10-01 08:00:00", "2024-10-02"), p("7", "12", "2024-10-01 09:00:00", "2024-10-02"),
        p("7", "12.004", "2024-10-03 09:00:00", "2024-10-04"), p("7", "9", "2024-10-05 09:00:00", "2024-10-06"),
        p("7", "12", "2024-10-07 09:00:00", "2024-10-08"), p("8", "5", "2024-10-03 10:00:00", "2024-10-04"),
        p("8", "0", "2024-10-05 10:00:00", "2024-10-06"), p("9", "3", "2024-10-07 10:00:00", "2024-10-08"),
    ], schemas.PRODUCT_FILES)
    merged = history.empty_price_history(spark)
    for day in sorted({dt.date(2024, 10, d) for d in (1, 3, 5, 7)}):
        merged = history.merge_price_changes(merged, history.daily_price_changes(raw, day), day)
    assert sorted(merged.collect(), key=repr) == sorted(history.product_price_history(raw).collect(), key=repr)


def test_product_and_customer_rows_list_every_broken_rule(spark):
    good = ("1", "Lamp", "Home", "0.004", "3", None, " 2024-01-02 03:04:05 ", "p.csv")
    products = [good, (None, " ", None, "-1", "many", None, "2024-01-02", "p.csv"), ("x", "Lamp", "Home", "free", "3", None, None, "p.csv")]
    found = ingest.check_product_rows(spark.createDataFrame(products, schemas.PRODUCT_FILES)).collect()
    assert [r.reasons for r in found] == [
        [], ["bad_stock_quantity", "bad_unit_price", "bad_updated_at", "missing_category", "missing_product_id", "missing_product_name"],
        ["bad_unit_price", "bad_updated_at", "missing_product_id"],
    ]
    names = {"Ann_Lee": [], "Ann_": ["bad_customer_name"], "_Lee": ["bad_customer_name"], "Ann": ["bad_customer_name"], None: ["bad_customer_name"], "A_b_": []}
    rows = [("1", name, "a@x.org", None, None, None, "2024-01-02 03:04:05", "2024-01-02 03:04:05", "c.csv") for name in names]
    found = ingest.check_customer_rows(spark.createDataFrame(rows, schemas.CUSTOMER_FILES)).collect()
    assert {r.customer_name: r.reasons for r in found} == names


def test_the_row_updated_last_counts_in_a_snapshot(spark):
    rows = [("1", "A_b", "a@x.org", region, None, None, None, f"2024-01-0{day} 00:00:00", "customers/2024-02-01/customers_full.csv") for region, day in (("West", 1), ("East", 2))]
    files = spark.createDataFrame(rows, schemas.CUSTOMER_FILES)
    assert [r.region for r in history.customer_contact_history(files).collect()] == ["East"]
    assert [r.region for r in history.snapshot_rows(files, dt.date(2024, 2, 1)).collect()] == ["East"]
