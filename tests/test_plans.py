"""Physical plans: filters reach the scans, no Python runs per row, no fact-sized single task."""

from __future__ import annotations

import os
import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.operators.spread import look_up, looked_up, spread
from shopstar.plans import reports, warehouse
from shopstar.sources.lake import Lake
from shopstar.sources.tables import load_source

PLAIN_JOBS = [
    "customer_lifetime_value", "top_products", "revenue_by_category", "monthly_sales_trend", "revenue_by_country",
    "order_status_summary", "customer_segments", "top_customers_favorite_category", "customer_purchase_history",
    "year_over_year_revenue", "daily_running_totals", "cohort_revenue", "category_tree_revenue",
    "current_year_daily_sales", "approx_monthly_buyers", "approx_line_value_quantiles", "orphan_order_items",
    "order_total_mismatches", "foreign_key_violations", "parse_order_files", "conform_csv_products",
    "execution_log", "missed_late_changes", "scd2_customer_history", "scd2_product_history",
    "cohort_retention", "drop_arrival_lateness", "order_status_transitions", "order_price_vs_list",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_in_plans(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan


def test_year_filter_prunes_month_folders_and_row_groups(spark, sf0001, scratch):
    lake = Lake(spark, os.path.join(scratch, "plans-lake"))
    warehouse.build_warehouse(spark, load_source(spark, sf0001), lake)
    star = warehouse.load_star(lake)
    plan = plan_of(reports.current_year_daily_sales(star))
    assert "PartitionFilters: [isnotnull(period" in plan and "2024-01" in plan
    assert "GreaterThanOrEqual(date_id,20240101)" in plan


def test_top_lines_per_customer_are_limited_before_the_shuffle(spark, sf0001):
    plan = plan_of(jobs.customer_purchase_history(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(jobs.order_status_summary(spark, sf0001))
    items_scan = [line for line in plan.splitlines() if "order_items.parquet" in line][0]
    assert "order_item_id" not in items_scan and "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int,item_total" in items_scan


def test_global_ranks_rank_inside_buckets(spark, sf0001):
    plan = plan_of(jobs.product_rankings(spark, sf0001))
    ranking = [line for line in plan.splitlines() if "Window [" in line and "rank(" in line]
    assert ranking and all("[_part" in line for line in ranking)
    assert "row_number()" not in plan


@pytest.mark.parametrize("name", ["top_products_brief", "top_products", "revenue_by_category"])
def test_product_totals_come_before_the_join_with_products(spark, sf0001, name):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_of(getattr(jobs, name)(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    below = plan[plan.index("HashAggregate(keys=[product_id"):]
    assert below[below.index("SortMergeJoin"):].startswith("SortMergeJoin [order_id")


@pytest.mark.parametrize("name", ["fact_grain_check", "revenue_by_country", "monthly_sales_trend", "top_customers_favorite_category", "year_over_year_revenue"])
def test_lines_are_counted_per_order_in_tasks_of_a_bounded_size(spark, sf0001, monkeypatch, name):
    monkeypatch.setattr(warehouse, "spread", partial(spread, per_task=50))
    tasks = -(-load_source(spark, sf0001).order_items.count() // 50)
    by_order = re.findall(r"hashpartitioning\([^)]*\border_id#[^)]*, (\d+)\), (\w+)", plan_of(getattr(jobs, name)(spark, sf0001)))
    assert by_order and set(by_order) == {(str(tasks), "REPARTITION_BY_NUM")}


@pytest.mark.parametrize("name", ["revenue_by_country", "monthly_sales_trend", "top_customers_favorite_category", "year_over_year_revenue"])
def test_lines_stay_with_their_order_when_products_are_too_many_to_broadcast(spark, sf0001, monkeypatch, name):
    monkeypatch.setattr(warehouse, "spread", partial(spread, per_task=50))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        by_order = re.findall(r"hashpartitioning\([^)]*\border_id#[^)]*, \d+\), (\w+)", plan_of(getattr(jobs, name)(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert by_order and set(by_order) == {"REPARTITION_BY_NUM"}


@pytest.mark.parametrize("for_all, join", [(10, "BroadcastHashJoin"), (9, "ShuffledHashJoin")])
def test_rows_look_up_their_parents_without_being_sorted(spark, for_all, join):
    rows = spark.range(100).selectExpr("id", "if(id < 90, 3, id) AS parent")
    found = rows.join(looked_up(spark.range(10).selectExpr("id AS parent"), 100, per_task=50, for_all=for_all), "parent")
    plan = plan_of(found)
    assert join in plan and "Sort [" not in plan
    assert sorted(r.id for r in found.collect()) == list(range(90))


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_rows_of_a_common_parent_are_looked_up_in_several_tasks(spark, how):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = spark.range(1000).selectExpr("id", "CASE WHEN id < 900 THEN 3 WHEN id < 990 THEN id END AS parent")
    parents = spark.range(950).selectExpr("id AS parent")
    found = look_up(rows, parents, "parent", 1000, "id", how, per_task=50, for_all=9)
    assert set(found.columns) == {"parent", "id"}
    assert "ShuffledHashJoin" in plan_of(found)
    with_task = found.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.id for r in with_task) == list(range(950))
    assert len({r.task for r in with_task if r.parent == 3}) > 1
