"""Daily sales kept from a stream of made-up order drops, against the totals over the merged orders."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.plans import ingest
from shopstar.sources import drops
from shopstar.sources.lake import Lake
from shopstar.streaming import daily_sales
from tests.conftest import spark_rows


def _drop(rng: random.Random, day: int) -> list[tuple]:
    return [
        (str(rng.randrange(12)), "1", str(rng.randrange(1, 3)), f"2024-01-0{rng.randrange(1, 4)} 10:00:00", rng.choice(("1", "3", "-1")), "2",
         f"{rng.randrange(1, 5)}.25", rng.choice(("Pending", "shipped", "lost")), f"2024-02-{rng.randrange(1, day + 1):02d} 00:00:00", f"orders_2024-02-{day:02d}.csv")
        for _ in range(10)
    ]


def _land(spark, landing: str, rows: list[tuple]) -> None:
    drops.csv_writer(spark.createDataFrame(rows, schemas.ORDER_FILES).coalesce(1).write.mode("append").partitionBy("file_name")).csv(landing)


def _expected(spark, rows: list[tuple]) -> list[tuple]:
    merged = ingest.merge_latest_orders(ingest.check_order_rows(spark.createDataFrame(rows, schemas.ORDER_FILES)).where("is_valid"))
    return spark_rows(merged.groupBy(F.to_date("order_date"), "order_status").agg(F.count("*"), F.sum("quantity"), F.sum("order_amount")))


def test_totals_follow_the_newest_versions_through_late_files_and_a_stop(spark, tmp_path, monkeypatch):
    rng, lake, landing, checkpoint = random.Random(3), Lake(spark, f"{tmp_path}/lake"), f"{tmp_path}/in", f"{tmp_path}/cp"
    seen: list[tuple] = []

    def run():
        return spark_rows(daily_sales.stream_daily_sales(spark, landing, lake, checkpoint, files_per_batch=1))

    for days in ((4, 2), (7,)):
        for day in days:
            rows = _drop(rng, day)
            _land(spark, landing, rows)
            seen += rows
        assert run() == _expected(spark, seen)

    # Stopped after the corrections of a batch are stored and before its totals are published: the batch runs again.
    rows = _drop(rng, 3)
    _land(spark, landing, rows)
    seen += rows
    with monkeypatch.context() as stopped:
        stopped.setattr(lake, "compact", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            run()
    assert run() == _expected(spark, seen)
    assert run() == _expected(spark, seen)
    bad = spark.read.parquet(lake.path("web_daily_sales_quarantine"))
    assert bad.count() == sum(r[4] == "-1" or r[7] == "lost" for r in seen)
    assert bad.where("size(reasons) = 0").count() == 0


def test_an_order_that_moves_takes_its_old_row_along(spark, tmp_path):
    lake, landing = Lake(spark, f"{tmp_path}/lake"), f"{tmp_path}/in"
    first = ("1", "1", "1", "2024-01-01 00:00:00", "2", "2", "4.00", "pending", "2024-02-01 00:00:00", "orders_2024-02-01.csv")
    for row in (first, (*first[:3], "2024-01-05 00:00:00", *first[4:7], "shipped", "2024-02-02 00:00:00", "orders_2024-02-02.csv")):
        _land(spark, landing, [row])
        (found,) = daily_sales.stream_daily_sales(spark, landing, lake, f"{tmp_path}/cp").collect()
        assert (str(found.order_date), found.order_status, found.num_orders, found.units) == (row[3][:10], row[7], 1, 2)


def test_neighbouring_orders_share_an_entry_of_the_state(spark, tmp_path):
    lake, landing, checkpoint = Lake(spark, f"{tmp_path}/lake"), f"{tmp_path}/in", f"{tmp_path}/cp"
    _land(spark, landing, [
        (str(order), "1", "1", "2024-01-01 00:00:00", "1", "2", "2.00", "pending", "2024-02-01 00:00:00", "orders_2024-02-01.csv") for order in range(256)
    ])
    assert daily_sales.stream_daily_sales(spark, landing, lake, checkpoint).first().num_orders == 256
    assert spark.read.format("statestore").load(f"{checkpoint}/totals").count() == 1
