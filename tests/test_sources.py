"""Drop files and lake tables: round trips keep every row and type; reruns replace."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.sources import drops
from shopstar.sources.lake import Lake
from shopstar.sources.tables import read_table


def test_csv_drops_round_trip_text_exactly(spark, sf001, scratch):
    raw = read_table(spark, sf001, "order_files").where(F.col("file_name") <= "orders_2024-10-05.csv")
    landing = os.path.join(scratch, "landing-roundtrip", "orders")
    for (name,) in raw.select("file_name").distinct().collect():
        day = name[len("orders_"):-len(".csv")]
        rows = raw.where(F.col("file_name") == name).drop("file_name")
        drops.write_csv_drop(rows, os.path.join(landing, f"orders_{day}.csv"))
    pattern = os.path.join(landing, "orders_[YYYY-MM-DD].csv")
    back = drops.read_csv_drop(spark, pattern, schemas.ORDER_FILE_COLUMNS, root=landing)
    back = back.withColumn("file_name", F.regexp_extract("file_name", r"^([^/]+\.csv)/", 1))
    assert sorted(back.collect(), key=repr) == sorted(raw.collect(), key=repr)
    one_day = drops.read_csv_drop(spark, pattern, schemas.ORDER_FILE_COLUMNS, run_date="2024-10-02", root=landing)
    assert one_day.count() == raw.where(F.col("file_name") == "orders_2024-10-02.csv").count()


def test_template_helpers():
    assert drops.expand_template("landing/orders/orders_[YYYY-MM-DD].csv", "2024-10-01") == \
        "landing/orders/orders_2024-10-01.csv"
    assert drops.expand_template("landing/c/[YYYY-MM-DD]/c.csv") == "landing/c/????-??-??/c.csv"
    import re
    assert re.match(drops.template_regex("orders_[YYYY-MM-DD].csv"), "orders_2024-10-01.csv")


def test_lake_versions_replace_and_batches_replay(spark, scratch):
    lake = Lake(spark, os.path.join(scratch, "lake-versions"))
    df = spark.range(5)
    lake.replace(df, "t")
    lake.replace(spark.range(3), "t")
    assert lake.read("t").count() == 3 and len(lake.versions("t")) == 2
    lake.write_batch(spark.range(4), "b", "day1")
    lake.write_batch(spark.range(2), "b", "day2")
    lake.write_batch(spark.range(4), "b", "day1")
    assert lake.read_batches("b").count() == 6


def test_reruns_do_not_double_tables(spark, sf0001):
    from shopstar import jobs

    first = {r["table_name"]: r["row_count"] for r in jobs.build_warehouse(spark, sf0001).collect()}
    second = {r["table_name"]: r["row_count"] for r in jobs.build_warehouse(spark, sf0001).collect()}
    assert first == second
    assert jobs.export_order_extract(spark, sf0001).count() == jobs.export_order_extract(spark, sf0001).count() \
        == first["order_facts"]


def test_counted_writes_report_rows_written(spark, scratch):
    lake = Lake(spark, os.path.join(scratch, "lake-counted"))
    assert lake.append_counted(spark.range(7), "c", "one") == 7
    assert lake.replace_counted(spark.range(4).where("id % 2 = 0"), "r") == 2
    assert lake.read("r").count() == 2
