"""Runnable jobs: each takes a Spark session and the folder holding the tables.

A job reads the tables it needs from ``root`` (``<root>/<name>.parquet``),
plans its work with the library and returns the result as a DataFrame. Jobs
that store tables write them into the session's lake (see
:class:`shopstar.sources.lake.Lake`) and return what they stored, read back.

Reports build the star lazily from the source here, so a job is
self-contained; a scheduled deployment runs :func:`build_warehouse` once and
points the reports at :func:`shopstar.plans.warehouse.load_star` instead.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.functions import timestamp_literal
from shopstar.plans import history as history_plans
from shopstar.plans import ingest, medallion, order_book, quality, reports, runlog, sales, warehouse
from shopstar.sources import drops
from shopstar.sources.lake import Lake
from shopstar.sources.tables import load_source, read_table


def _lake(spark: SparkSession, root: str) -> Lake:
    return Lake.for_source(spark, root)


def _star(spark: SparkSession, root: str) -> warehouse.Star:
    return warehouse.build_star(spark, load_source(spark, root))


# ------------------------------------------------------------- warehouse

def date_dim(spark: SparkSession, root: str) -> DataFrame:
    """Write the calendar dimension for the calendar years the orders span; read it back.

    The range comes from the earliest and latest order dates of the source
    (a one-row aggregate), widened to whole years.
    """
    span = load_source(spark, root).order_headers.agg(
        F.min("order_date").alias("lo"), F.max("order_date").alias("hi")
    ).first()
    lo = span["lo"] or warehouse.CALENDAR_START
    hi = span["hi"] or warehouse.CALENDAR_END
    cal = warehouse.date_dim(spark, dt.date(lo.year, 1, 1), dt.date(hi.year, 12, 31))
    return _lake(spark, root).replace(cal, "date_dim")


def category_dim(spark: SparkSession, root: str) -> DataFrame:
    """Load the category dimension and store it, replacing the previous version."""
    src = load_source(spark, root)
    return _lake(spark, root).replace(warehouse.category_dim(src.categories), "category_dim")


def product_dim(spark: SparkSession, root: str) -> DataFrame:
    """Load the product dimension (category name copied on) and store it."""
    src = load_source(spark, root)
    return _lake(spark, root).replace(warehouse.product_dim(src.products, src.categories), "product_dim")


def customer_dim(spark: SparkSession, root: str) -> DataFrame:
    """Load the customer dimension (missing locations read Unknown) and store it."""
    src = load_source(spark, root)
    return _lake(spark, root).replace(warehouse.customer_dim(src.customers), "customer_dim")


def order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Build the order-line fact and store it laid out by order month."""
    src = load_source(spark, root)
    stored = warehouse.write_order_facts(_lake(spark, root), warehouse.order_facts(src))
    return stored.select(*warehouse.FACT_COLUMNS)


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole star, then reconcile the stored fact with its source.

    Returns one row per written table with its row count; the reconciliation
    verdicts are stored beside the star as the ``reconciliation`` table.
    """
    src = load_source(spark, root)
    lake = _lake(spark, root)
    counts = warehouse.build_warehouse(spark, src, lake)
    lake.replace(quality.reconcile_warehouse(src, warehouse.load_star(lake).order_facts), "reconciliation")
    return counts


def layout_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact partitioned by order month, date-sorted in files; read it back."""
    src = load_source(spark, root)
    return warehouse.write_order_facts(_lake(spark, root), warehouse.order_facts(src), "order_facts_by_month")


# --------------------------------------------------------------- quality

def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_row_counts(load_source(spark, root))


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_orders(load_source(spark, root))


def orphan_order_items(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_order_items(load_source(spark, root))


def orphan_products(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_products(load_source(spark, root))


def negative_amounts(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_amounts(load_source(spark, root))


def order_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_total_mismatches(load_source(spark, root))


def fact_grain_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_grain_check(_star(spark, root))


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null_violations(load_source(spark, root))


def duplicate_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_customer_emails(load_source(spark, root))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.foreign_key_violations(load_source(spark, root))


def rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.rule_violations(load_source(spark, root))


def type_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.type_violations(load_source(spark, root))


def verify_source_integrity(spark: SparkSession, root: str) -> DataFrame:
    return quality.verify_source_integrity(load_source(spark, root))


def duplicate_key_values(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values in columns that the source and control tables declare unique."""
    return quality.duplicate_key_values({t: _raw(spark, root, t) for t, _ in schemas.UNIQUE_COLUMNS})


def facts_without_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Order facts whose date, category, product or customer has no dimension row."""
    return quality.facts_without_dimension(_star(spark, root))


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows that share a value declared unique, in source and control tables."""
    return quality.unique_key_violations({t: _raw(spark, root, t) for t, _ in schemas.UNIQUE_KEYS})


def star_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the stored star that break a constraint. The star is loaded first if it is not stored yet."""
    lake = _lake(spark, root)
    if not lake.exists("order_facts") or not lake.exists("date_dim"):
        warehouse.build_warehouse(spark, load_source(spark, root), lake)
    return quality.star_constraint_violations(warehouse.load_star(lake))


def reconcile_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return quality.reconcile_warehouse(load_source(spark, root))


def formatted_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.formatted_reconciliation(quality.reconcile_warehouse(load_source(spark, root)))


# --------------------------------------------------------------- reports

def order_detail(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_detail(load_source(spark, root), order_id=1)


def summary_statistics(spark: SparkSession, root: str) -> DataFrame:
    return reports.summary_statistics(load_source(spark, root))


def fact_sample(spark: SparkSession, root: str) -> DataFrame:
    return reports.fact_sample(_star(spark, root))


def top_products_brief(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products_brief(_star(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products(_star(spark, root))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_category(_star(spark, root))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_lifetime_value(_star(spark, root))


def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_sales_trend(_star(spark, root))


def seasonal_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.seasonal_sales(_star(spark, root))


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_country(_star(spark, root))


def order_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_status_summary(_star(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_segments(_star(spark, root))


def top_customers_favorite_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers_favorite_category(_star(spark, root))


def customer_purchase_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_purchase_history(_star(spark, root))


def year_over_year_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.year_over_year_revenue(_star(spark, root))


def product_rankings(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_rankings(_star(spark, root))


def daily_running_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_running_totals(_star(spark, root))


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.cohort_revenue(_star(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.cohort_retention(_star(spark, root))


def category_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_hierarchy(_star(spark, root))


def category_tree_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_tree_revenue(_star(spark, root))


def current_year_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.current_year_daily_sales(_star(spark, root))


def approx_monthly_buyers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_monthly_buyers(_star(spark, root))


def approx_line_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_line_value_quantiles(_star(spark, root))


def report_revenue_agreement(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_revenue_agreement(_star(spark, root))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales with all subtotals by period, category, country and status, stored for dashboards."""
    return _lake(spark, root).replace(sales.sales_cube(_star(spark, root)), "sales_cube")


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance."""
    return sales.products_bought_together(_star(spark, root).order_facts)


def merge_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Orders and lifetime value per person; the map from accounts to surviving accounts is stored."""
    src = load_source(spark, root)
    accounts = _lake(spark, root).replace(sales.surviving_accounts(src.customers), "surviving_accounts")
    return sales.merged_customers(accounts, warehouse.order_facts(src))


def unify_order_channels(spark: SparkSession, root: str) -> DataFrame:
    """One order-line fact of the order-entry system and the web shop; web orders left out are stored with their reason."""
    src, lake = load_source(spark, root), _lake(spark, root)
    web = lake.replace(sales.checked_web_orders(conform_csv_orders(spark, root), src), "web_order_lines_checked")
    lake.replace(web.where("reason is not null"), "web_orders_left_out")
    return lake.replace(sales.all_channel_facts(warehouse.order_facts(src), web), "order_facts_all_channels")


# ------------------------------------------------------------- ingestion
#
# How this deployment wires its sources: the order drops are source 1, the
# customer snapshots source 2 and the product drops source 3 of source_config.

ORDER_SOURCE = 1
CUSTOMER_SOURCE = 2
PRODUCT_SOURCE = 3
LOAD_TIME = dt.datetime(2025, 1, 1)
REFRESH_BOOKMARK = dt.datetime(2024, 12, 1)
EXTRACT_DATE = dt.date(2025, 1, 1)


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def active_sources(spark: SparkSession, root: str) -> DataFrame:
    """Sources a load run processes: every active configured source."""
    return ingest.active_sources(_raw(spark, root, "source_config"))


def parse_order_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed order drop rows with their file, drop date and parse flag."""
    return ingest.parse_order_files(_raw(spark, root, "order_files"))


def quarantine_order_files(spark: SparkSession, root: str) -> DataFrame:
    """Validity and reasons of every order drop row; bad rows go to a quarantine table."""
    checked = ingest.check_order_rows(_raw(spark, root, "order_files"))
    lake = _lake(spark, root)
    lake.replace(checked.where(~F.col("is_valid")), "quarantine_web_orders")
    return ingest.quarantine_view(checked)


def quarantine_product_files(spark: SparkSession, root: str) -> DataFrame:
    """Validity and reasons of every product drop row; bad rows go to a quarantine table."""
    checked = ingest.check_product_rows(_raw(spark, root, "product_files"))
    _lake(spark, root).replace(checked.where(~F.col("is_valid")), "quarantine_catalog_products")
    return ingest.quarantine_view(checked, "product_id", "updated_at")


def quarantine_customer_files(spark: SparkSession, root: str) -> DataFrame:
    """Validity and reasons of every customer snapshot row; bad rows go to a quarantine table."""
    checked = ingest.check_customer_rows(_raw(spark, root, "customer_files"))
    _lake(spark, root).replace(checked.where(~F.col("is_valid")), "quarantine_crm_customers")
    return ingest.quarantine_view(checked, "customer_id", "updated_date")


def data_quality_log(spark: SparkSession, root: str) -> DataFrame:
    """One quality-log row per order drop file, appended to the quality log."""
    config = ingest.source_row(_raw(spark, root, "source_config"), ORDER_SOURCE)
    checked = ingest.check_order_rows(_raw(spark, root, "order_files"))
    now = dt.datetime.now().replace(microsecond=0)
    log = ingest.data_quality_log(checked, ORDER_SOURCE, config["table_name"], now)
    return _lake(spark, root).write_batch(log, "etl_data_quality_log", now.strftime("%Y%m%d%H%M%S"))


def full_load_customers(spark: SparkSession, root: str) -> DataFrame:
    """Replace the bronze customer table with the newest full snapshot."""
    config = ingest.source_row(_raw(spark, root, "source_config"), CUSTOMER_SOURCE)
    snapshot = ingest.latest_snapshot(_raw(spark, root, "customer_files"))
    return ingest.full_load(_lake(spark, root), snapshot, config["table_name"])


#: The drops that each configured source delivers.
SOURCE_DROPS = {ORDER_SOURCE: "order_files", CUSTOMER_SOURCE: "customer_files", PRODUCT_SOURCE: "product_files"}


def _incremental(spark: SparkSession, root: str, source_id: int, drop_table: str) -> DataFrame:
    config = ingest.source_row(_raw(spark, root, "source_config"), source_id)
    watermarks = _raw(spark, root, "watermarks")
    column = config["watermark_column"]
    bookmark = ingest.stored_bookmark(watermarks, source_id, column)
    batch = ingest.changed_after(_raw(spark, root, drop_table), column, bookmark)
    lake = _lake(spark, root)
    written = ingest.append_batch(lake, batch, config["table_name"], ingest.batch_id_for(bookmark))
    state = ingest.advance_watermarks(watermarks, [ingest.batch_maximum(written, column, source_id)], LOAD_TIME)
    ingest.store_bookmarks(lake, state)
    return written


def incremental_load_orders(spark: SparkSession, root: str) -> DataFrame:
    """Append the order drop rows changed after the order bookmark; then move the bookmark."""
    return _incremental(spark, root, ORDER_SOURCE, "order_files")


def incremental_load_products(spark: SparkSession, root: str) -> DataFrame:
    """Append the product drop rows changed after the product bookmark; then move the bookmark."""
    return _incremental(spark, root, PRODUCT_SOURCE, "product_files")


def advance_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """The bookmark state after loading every active incremental source."""
    config = _raw(spark, root, "source_config")
    watermarks = _raw(spark, root, "watermarks")
    tables = {t: _raw(spark, root, t) for t in ("order_files", "product_files", "customer_files")}
    maxima = []
    for s in ingest.active_sources(config).where(F.upper("load_type") == "INCREMENTAL").collect():
        bookmark = ingest.stored_bookmark(watermarks, s["source_id"], s["watermark_column"])
        batch = ingest.changed_after(tables[ingest.drop_table_of(s, SOURCE_DROPS)], s["watermark_column"], bookmark)
        maxima.append(ingest.batch_maximum(batch, s["watermark_column"], s["source_id"]))
    state = ingest.advance_watermarks(watermarks, maxima, LOAD_TIME)
    ingest.store_bookmarks(_lake(spark, root), state)
    return state


def merge_latest_orders(spark: SparkSession, root: str) -> DataFrame:
    """The silver order table: newest valid version of every order."""
    checked = ingest.check_order_rows(_raw(spark, root, "order_files"))
    merged = ingest.merge_latest_orders(checked.where("is_valid"))
    return _lake(spark, root).replace(merged, "silver_web_orders")


def merge_latest_products(spark: SparkSession, root: str) -> DataFrame:
    """The silver product table: newest version of every product."""
    merged = ingest.merge_latest_products(_raw(spark, root, "product_files"))
    return _lake(spark, root).replace(merged, "silver_catalog_products")


def assign_category_keys(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive keys for the category names of the product drops."""
    return ingest.assign_category_keys(_raw(spark, root, "product_files"))


def conform_csv_products(spark: SparkSession, root: str) -> DataFrame:
    """Silver products in the order-entry shape with generated category keys."""
    raw = _raw(spark, root, "product_files")
    return ingest.conform_csv_products(ingest.merge_latest_products(raw), ingest.assign_category_keys(raw))


def conform_csv_customers(spark: SparkSession, root: str) -> DataFrame:
    """The newest customer snapshot in the order-entry customer shape."""
    return ingest.conform_csv_customers(ingest.latest_snapshot(_raw(spark, root, "customer_files")))


def conform_csv_orders(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders as order-entry headers with one line each."""
    checked = ingest.check_order_rows(_raw(spark, root, "order_files"))
    return ingest.conform_csv_orders(ingest.merge_latest_orders(checked.where("is_valid")))


def missed_late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Order changes a once-per-day bookmark load would skip."""
    bookmark = ingest.stored_bookmark(_raw(spark, root, "watermarks"), ORDER_SOURCE)
    return ingest.missed_late_changes(_raw(spark, root, "order_files"), "last_modified_date", bookmark)


def drop_arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """How late the rows of each order drop file arrive after their change time."""
    return ingest.drop_arrival_lateness(_raw(spark, root, "order_files"), "last_modified_date")


def resume_order_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily bookmark load for every drop day not yet loaded; all loaded rows."""
    bookmark = ingest.stored_bookmark(_raw(spark, root, "watermarks"), ORDER_SOURCE)
    return ingest.resume_order_ingest(_lake(spark, root), _raw(spark, root, "order_files"), bookmark)


def ingest_sources(spark: SparkSession, root: str) -> DataFrame:
    """Configured load run over every active CSV source."""
    tables = {t: _raw(spark, root, t) for t in ("order_files", "product_files", "customer_files")}
    return ingest.ingest_sources(
        _lake(spark, root), _raw(spark, root, "source_config"), _raw(spark, root, "watermarks"), tables, SOURCE_DROPS,
        as_of=LOAD_TIME, run_id="20250101000000",
    )


# ------------------------------------------------------------- run log

def execution_log(spark: SparkSession, root: str) -> DataFrame:
    """One execution-log row per run with a start event."""
    return runlog.execution_log(_raw(spark, root, "run_events"))


def run_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs and row counts per source and final status."""
    return runlog.run_status_summary(runlog.execution_log(_raw(spark, root, "run_events")))


# ------------------------------------------------------------- history

def scd2_product_history(spark: SparkSession, root: str) -> DataFrame:
    """List-price history of every product, stored as a new version of the product history."""
    history = history_plans.product_price_history(_raw(spark, root, "product_files"))
    return _lake(spark, root).replace(history, "product_dim_history")


def scd2_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Region and email history of every customer, stored as a new version of the customer history."""
    history = history_plans.customer_contact_history(_raw(spark, root, "customer_files"))
    return _lake(spark, root).replace(history, "customer_dim_history")


def order_price_vs_list(spark: SparkSession, root: str) -> DataFrame:
    """Merged CSV orders beside the list price valid on their order date, and the gap."""
    checked = ingest.check_order_rows(_raw(spark, root, "order_files"))
    orders = ingest.merge_latest_orders(checked.where("is_valid"))
    prices = history_plans.product_price_history(_raw(spark, root, "product_files"))
    return history_plans.list_price_at_order(orders, prices)


def price_history_as_known(spark: SparkSession, root: str) -> DataFrame:
    """What the price history said after each product drop, stored as a table of its own."""
    return history_plans.load_price_drops(_lake(spark, root).child("price_knowledge"), _raw(spark, root, "product_files"))


def region_sales_then_and_now(spark: SparkSession, root: str) -> DataFrame:
    """Web sales per month by the customers' region when they ordered and by their present one."""
    history = history_plans.customer_contact_history(_raw(spark, root, "customer_files"))
    return history_plans.region_sales_then_and_now(conform_csv_orders(spark, root), history)


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of status changes between consecutive valid versions of the drop orders."""
    return ingest.order_status_transitions(ingest.check_order_rows(_raw(spark, root, "order_files")))


def daily_order_book(spark: SparkSession, root: str) -> DataFrame:
    """Web orders standing in each status at the end of every day, and their value."""
    return order_book.daily_order_book(ingest.check_order_rows(_raw(spark, root, "order_files")))


def customer_history_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Customer history kept by merging each full snapshot, in drop order, into what is stored.

    Only snapshots that have arrived since the last run are read; the result equals
    the history rebuilt from all snapshots at once.
    """
    return history_plans.load_snapshots(_lake(spark, root), _raw(spark, root, "customer_files"))


# --------------------------------------------------- refresh and export

def incremental_fact_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load the fact as of the bookmark, then rewrite only the months of orders changed since."""
    src = load_source(spark, root)
    lake = _lake(spark, root)
    before = src.order_headers.where(F.col("last_modified_date") <= timestamp_literal(REFRESH_BOOKMARK))
    warehouse.load_live_facts(lake, warehouse.order_facts(src, headers=before))
    refreshed = warehouse.refresh_order_facts(lake, src, REFRESH_BOOKMARK)
    return refreshed.select(*warehouse.FACT_COLUMNS)


def export_order_extract(spark: SparkSession, root: str) -> DataFrame:
    """Export the fact as a dated, headed CSV extract and read it back."""
    src = load_source(spark, root)
    path = _lake(spark, root).path(f"exports/order_facts/run_date={EXTRACT_DATE.isoformat()}")
    drops.write_csv_drop(warehouse.order_facts(src), path)
    return drops.csv_reader(spark.read).schema(warehouse.FACT_SCHEMA).csv(path)


def medallion_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Raw drops through bronze, silver and the conformed source to the gold star."""
    tables = {t: _raw(spark, root, t) for t in ("order_files", "product_files", "customer_files")}
    return medallion.medallion_refresh(
        _lake(spark, root).child("medallion"), _raw(spark, root, "source_config"), _raw(spark, root, "watermarks"),
        tables, SOURCE_DROPS, _raw(spark, root, "categories"), LOAD_TIME, "20250101000000",
    )


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the drops that omit defaulted columns, completed; one row per order, product and category.

    Orders come without a status, products without stock and categories without
    their flag. The products' change time is given, and stays NULL where it is.
    """
    products = _raw(spark, root, "product_files")
    orders = ingest.merge_latest_orders(ingest.check_order_rows(_raw(spark, root, "order_files")).where("is_valid"))
    keys = ingest.assign_category_keys(products)
    inputs = {
        "order_headers": orders.select("order_id", "order_date", "last_modified_date"),
        "products": ingest.merge_latest_products(products).select("product_id", F.col("updated_at").alias("updated_date")),
        "category_dim": keys.select(F.col("category_key").alias("category_id")),
    }
    filled = [
        ingest.apply_defaults(rows, table, LOAD_TIME).withColumnRenamed(rows.columns[0], "id").withColumn("table_name", F.lit(table))
        for table, rows in inputs.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), filled)
