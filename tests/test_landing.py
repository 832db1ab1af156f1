"""Daily runs over landed files: bookmarks carried over, stops, replays and late files. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.functions import parse_timestamp
from shopstar.plans import ingest, landing
from shopstar.sources import drops
from shopstar.sources.lake import Lake

KINDS = {1: "order_files", 2: "customer_files"}
DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3, 4)]


def _land(root: Path, day: dt.date, changes: list[str]) -> None:
    lines = [",".join(schemas.ORDER_FILE_COLUMNS), *(f"{i},1,1,2024-01-01 00:00:00,1,1,1,pending,{t}" for i, t in enumerate(changes))]
    (root / "in").mkdir(parents=True, exist_ok=True)
    (root / f"in/orders_{day}.csv").write_text("\n".join(lines) + "\n")


def _snapshot(root: Path, day: dt.date, n: int) -> None:
    (root / f"in/{day}").mkdir(parents=True)
    (root / f"in/{day}/customers.csv").write_text("\n".join([",".join(schemas.CUSTOMER_FILE_COLUMNS), *([f"{day.day}" + "," * 7] * n)]) + "\n")


@pytest.fixture
def landed(tmp_path):
    root = tmp_path / "files"
    _land(root, DAYS[0], ["2024-02-27 10:00:00", "2024-02-29 10:00:00", "2024-02-29 10:00:00", "soon", ""])
    # A time after the run's date loads, but must not hide the next day's changes.
    _land(root, DAYS[1], ["2024-02-29 10:00:00", "2024-03-01 08:00:00", "2025-01-01 00:00:00"])
    _land(root, DAYS[2], ["2024-03-01 07:00:00", "2024-03-02 09:00:00"])
    _snapshot(root, DAYS[0], 2)
    _snapshot(root, DAYS[2], 3)
    return root


def _control(spark):
    config = [(1, "orders", "CSV", "in/orders_[YYYY-MM-DD].csv", "bronze_orders", "INCREMENTAL", "last_modified_date", "order_id", None, None, True),
              (2, "customers", "CSV", "in/[YYYY-MM-DD]/customers.csv", "bronze_customers", "FULL", None, "customer_id", None, None, True),
              (3, "returns", "CSV", "in/returns_[YYYY-MM-DD].csv", "bronze_returns", "INCREMENTAL", "at", None, None, None, None)]
    marks = [(1, 1, "last_modified_date", None, "2024-02-28 00:00:00", None), (2, 3, "at", None, "2024-01-05 00:00:00", None)]
    return spark.createDataFrame(config, schemas.SOURCE_CONFIG), spark.createDataFrame(marks, schemas.WATERMARKS)


def _run(spark, lake: Lake, root: Path, day=None) -> list[tuple]:
    runs = landing.load_landed_drops(lake, *_control(spark), KINDS, str(root), day)
    return sorted(((r.source_id, r.run_date.day, r.rows_read, r.bookmark_before and f"{r.bookmark_before:%m-%d %H}", r.bookmark_after and f"{r.bookmark_after:%m-%d %H}") for r in runs.collect()))


EXPECTED = [(1, 1, 2, "02-28 00", "02-29 10"), (1, 2, 2, "02-29 10", "03-01 08"), (1, 3, 1, "03-01 08", "03-02 09"), (2, 1, 2, None, None), (2, 3, 3, None, None)]


def _bronze(spark, lake: Lake) -> list[tuple]:
    return sorted((r.run_date.day, r.order_id) for r in spark.read.parquet(lake.path("bronze_orders")).collect())


def test_all_dates_at_once_equal_runs_with_stops_and_replays(spark, landed, tmp_path):
    whole, daily = Lake(spark, f"{tmp_path}/whole"), Lake(spark, f"{tmp_path}/daily")
    assert _run(spark, whole, landed) == EXPECTED
    assert _run(spark, daily, landed, DAYS[0]) == [EXPECTED[0], EXPECTED[3]]
    assert _run(spark, daily, landed) == EXPECTED
    assert _run(spark, daily, landed, DAYS[1]) == EXPECTED
    assert _run(spark, daily, landed, DAYS[0]) == EXPECTED
    assert _bronze(spark, whole) == _bronze(spark, daily) == [(1, "1"), (1, "2"), (2, "1"), (2, "2"), (3, "1")]
    for lake in (whole, daily):
        assert [r.customer_id for r in lake.read("bronze_customers").collect()] == ["3"] * 3
        marks = {(r.source_id, r.watermark_column): r.current_watermark_value for r in lake.read(ingest.BOOKMARKS).collect()}
        assert marks == {(1, "last_modified_date"): "2024-03-02 09:00:00", (3, "at"): "2024-01-05 00:00:00"}


def test_a_stop_between_data_and_bookmarks_changes_nothing(spark, landed, tmp_path, monkeypatch):
    lake = Lake(spark, f"{tmp_path}/lake")
    replace = lake.replace
    monkeypatch.setattr(lake, "replace", lambda df, name, **kw: 1 / 0 if name == landing.RUNS else replace(df, name, **kw))
    with pytest.raises(ZeroDivisionError):
        _run(spark, lake, landed)
    monkeypatch.undo()
    assert _run(spark, lake, landed) == EXPECTED
    assert len(_bronze(spark, lake)) == 5
    _land(landed, DAYS[3], ["2024-03-02 08:00:00", "2024-03-03 08:00:00"])
    assert _run(spark, lake, landed)[3] == (1, 4, 1, "03-02 09", "03-03 08")


def test_files_of_the_last_date_are_read_once(spark, landed, tmp_path, monkeypatch):
    read, dates = drops.read_landed_drops, []
    monkeypatch.setattr(drops, "read_landed_drops", lambda spark, pattern, columns, due, root: dates.append([d.day for d in due]) or read(spark, pattern, columns, due, root))
    lake = Lake(spark, f"{tmp_path}/lake")
    assert _run(spark, lake, landed) == EXPECTED
    assert sorted(dates) == [[1], [1, 2], [1, 2, 3], [3]]
    dates.clear()
    _land(landed, DAYS[3], ["2024-03-02 08:00:00", "2024-03-03 08:00:00"])
    assert _run(spark, lake, landed)[3] == (1, 4, 1, "03-02 09", "03-03 08")
    assert dates == [[4]]


def test_a_date_is_taken_from_the_file_name_once(spark, landed):
    columns = tuple(c for c in schemas.ORDER_FILE_COLUMNS if c != "file_name")
    rows = drops.read_landed_drops(spark, f"{landed}/in/orders_[YYYY-MM-DD].csv", columns, DAYS[:2], str(landed))
    marks = spark.createDataFrame([(DAYS[0], dt.datetime(2024, 2, 28))], "run_date date, bookmark timestamp_ntz")
    undated = rows.withColumn("run_date", F.lit(None).cast("date"))
    assert landing.changed_since(undated, marks, parse_timestamp("last_modified_date")).count() == 0
    found = landing.changed_since(rows, marks, parse_timestamp("last_modified_date"))
    assert sorted(r.order_id for r in found.collect()) == ["1", "2"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
