"""Star schema at order-line grain, built from the normalized order-entry source.

Builders are lazy DataFrame plans; only :func:`build_warehouse` and the layout
and export jobs write. Joins are declared and left to Catalyst and adaptive
execution: the calendar has a size fixed by its date range and is broadcast;
every other dimension grows with the data, so Spark decides at run time from
measured sizes whether to broadcast it or to sort-merge it, and splits skewed
partitions (a gift card on a tenth of all lines) with its skew-join handling.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.schemas import schema
from shopstar.functions import date_key, day_name, month_name, timestamp_literal, week_number, year_month
from shopstar.operators.spread import look_up, spread
from shopstar.sources.lake import Lake
from shopstar.sources.tables import Source

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2029, 12, 31)
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
# A calendar this long or shorter is broadcast to every task (about 27 years).
MAX_BROADCAST_DAYS = 10_000

FACT_COLUMNS = (
    "order_fact_id", "order_id", "product_id", "customer_id", "date_id", "category_id",
    "quantity", "unit_price", "total_amount", "order_status",
)
FACT_SCHEMA = schema(
    "order_fact_id bigint, order_id bigint, product_id bigint, customer_id bigint, date_id int, "
    "category_id bigint, quantity int, unit_price decimal(10,2), total_amount decimal(12,2), order_status string"
)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def _as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


# ------------------------------------------------------------- calendar

def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Generated from ``spark.range``, so Spark knows its exact size.
    """
    start, end = _as_date(start), _as_date(end)
    n = (end - start).days + 1
    if n <= 0:
        raise ValueError("calendar end precedes its start")
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("calendar_date"))


def date_dim(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Calendar dimension: 13 columns per day, keyed by integer yyyyMMdd.

    Sunday is day 1 and Saturday day 7; both are weekend days. Holidays are not
    maintained, so ``is_holiday`` is false.
    """
    d = F.col("calendar_date")
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_id"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        week_number(d).alias("week_number"),
        month_name(d).alias("month_name"),
        year_month(d).alias("year_month"),
    )


# ----------------------------------------------------------- dimensions

def category_dim(categories: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per category with an id; names and parents are copied unchanged."""
    return categories.where(F.col("category_id").isNotNull()).select(
        "category_id",
        "category_name",
        "parent_category_id",
        F.lit(True).alias("is_active"),
        timestamp_literal(_as_timestamp(as_of)).alias("created_at"),
    )


def product_dim(products: DataFrame, categories: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Products whose category exists, with the category name copied on.

    ``unit_price`` becomes ``list_price``; each row is the current version,
    effective from the load date with no end date.
    """
    cats = categories.where(F.col("category_id").isNotNull()).select("category_id", "category_name")
    return products.join(cats, "category_id", "inner").select(
        "product_id",
        "product_name",
        "category_id",
        "category_name",
        F.col("unit_price").alias("list_price"),
        F.lit(True).alias("is_active"),
        F.lit(_as_date(as_of)).alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"),
    )


def customer_dim(customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per customer; a missing city, state or country becomes Unknown."""
    return customers.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        F.coalesce("city", F.lit("Unknown")).alias("city"),
        F.coalesce("state", F.lit("Unknown")).alias("state"),
        F.coalesce("country", F.lit("Unknown")).alias("country"),
        "registration_date",
        F.lit(True).alias("is_active"),
        F.lit(_as_date(as_of)).alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"),
    )


# ----------------------------------------------------------------- fact

def fact_status(status) -> "F.Column":
    """Order status as the fact stores it: trimmed, lower-cased, unknown for NULL."""
    return F.coalesce(F.lower(F.trim(status)), F.lit("unknown"))


def ordered_lines(src: Source, headers: DataFrame | None = None, items: DataFrame | None = None, rows: int | None = None) -> DataFrame:
    """The fact's rows and columns before products are looked up: lines whose order and customer exist.

    Totals per product start from these, so that a product on a third of all
    lines meets the product table as one row. Lines and headers meet in tasks of a
    bounded number of lines, and what is counted per order is counted there too.
    ``rows`` is the number of lines, if it is known; further columns of ``items`` are kept.
    """
    headers = src.order_headers if headers is None else headers
    items = src.order_items if items is None else items
    rows = items.count() if rows is None else rows
    live_headers = look_up(headers, src.customers.select("customer_id"), "customer_id", rows, "order_id", "left_semi").select(
        "order_id",
        "customer_id",
        date_key("order_date").alias("date_id"),
        fact_status(F.col("order_status")).alias("order_status"),
    )
    lines = spread(items, rows, "order_id").join(spread(live_headers, rows, "order_id"), "order_id", "inner")
    return lines.withColumnsRenamed({"order_item_id": "order_fact_id", "item_total": "total_amount"})


def order_facts(src: Source, headers: DataFrame | None = None, items: DataFrame | None = None, rows: int | None = None) -> DataFrame:
    """One row per order line whose order, customer, product and category exist.

    ``order_fact_id`` is the line id. Customer, date key and status come from
    the header; category from the product; quantity, price paid and line total
    from the line. Every status counts, cancelled included. ``headers`` and
    ``items`` narrow the build to some orders (used by the incremental refresh);
    ``rows`` is the number of lines, if it is known.

    Existence checks are semi-joins, so a line can never be repeated by them.
    Products come first: the lines of an order then stay together for the reports.
    """
    items = src.order_items if items is None else items
    rows = items.count() if rows is None else rows
    live_products = src.products.join(
        src.categories.select("category_id"), "category_id", "left_semi"
    ).select("product_id", "category_id")
    sold = look_up(items, live_products, "product_id", rows, "order_item_id")
    return ordered_lines(src, headers, sold, rows).select(*FACT_COLUMNS)


@dataclass(frozen=True)
class Star:
    """The warehouse: calendar, three dimensions and the order-line fact.

    ``product_lines`` are lines to total per product and then join to
    ``product_dim``, which drops those without a product.
    """

    date_dim: DataFrame
    category_dim: DataFrame
    product_dim: DataFrame
    customer_dim: DataFrame
    order_facts: DataFrame
    product_lines: DataFrame
    calendar_days: int | None = None
    stored_facts: DataFrame | None = None

    def facts_between(self, first: dt.date, last: dt.date) -> DataFrame:
        """Fact rows dated from ``first`` to ``last``, both included.

        The range is on the integer date key, so it reaches the Parquet scan;
        on a stored fact it is also put on the month folders, so only the
        months of the range are listed and read.
        """
        lo = first.year * 10000 + first.month * 100 + first.day
        hi = last.year * 10000 + last.month * 100 + last.day
        in_range = F.col("date_id").between(lo, hi)
        if self.stored_facts is None:
            return self.order_facts.where(in_range)
        months = F.col("period").between(f"{first.year:04d}-{first.month:02d}", f"{last.year:04d}-{last.month:02d}")
        return self.stored_facts.where(months & in_range).select(*FACT_COLUMNS)

    def calendar(self) -> DataFrame:
        """The calendar for joins: broadcast when its known day count is within the bound.

        A calendar of unknown size (read from storage) is left to the planner,
        which broadcasts it when its measured size is small.
        """
        if self.calendar_days is not None and self.calendar_days <= MAX_BROADCAST_DAYS:
            return F.broadcast(self.date_dim)
        return self.date_dim


def build_star(spark: SparkSession, src: Source, as_of=DEFAULT_AS_OF,
               start=CALENDAR_START, end=CALENDAR_END) -> Star:
    """The star as lazy plans over the source, whose order lines are counted for them."""
    rows = src.order_items.count()
    return Star(
        date_dim=date_dim(spark, start, end),
        category_dim=category_dim(src.categories, as_of),
        product_dim=product_dim(src.products, src.categories, as_of),
        customer_dim=customer_dim(src.customers, as_of),
        order_facts=order_facts(src, rows=rows),
        product_lines=ordered_lines(src, rows=rows),
        calendar_days=(_as_date(end) - _as_date(start)).days + 1,
    )


def load_star(lake: Lake) -> Star:
    """The star as last written by :func:`build_warehouse`."""
    stored = lake.read("order_facts")
    return Star(
        date_dim=lake.read("date_dim"),
        category_dim=lake.read("category_dim"),
        product_dim=lake.read("product_dim"),
        customer_dim=lake.read("customer_dim"),
        order_facts=stored.select(*FACT_COLUMNS),
        product_lines=stored.select(*FACT_COLUMNS),
        stored_facts=stored,
    )


# --------------------------------------------------------------- writes

def with_period(facts: DataFrame) -> DataFrame:
    """Adds ``period``, the yyyy-MM of the order date, derived from the date key."""
    d = F.col("date_id")
    return facts.withColumn(
        "period",
        F.format_string("%04d-%02d", (d / 10000).cast("int"), ((d % 10000) / 100).cast("int")),
    )


def clustered_by_date(facts: DataFrame) -> DataFrame:
    """Rows range-partitioned on date key, then line id, ahead of a month-partitioned write.

    Each task then writes a few adjacent months with date-ordered rows. The
    line id in the range key lets a very busy day or month spread over many
    tasks instead of landing in one, as it would with a key of dates alone.
    """
    return facts.repartitionByRange("date_id", "order_fact_id")


#: Order of rows in the fact's files. Spark sorts by the folder column itself unless ours comes first.
FACT_ORDER = ("period", "date_id", "customer_id", "product_id")


def write_order_facts(lake: Lake, facts: DataFrame, name: str = "order_facts") -> DataFrame:
    """Store the fact partitioned by order month and sorted by date inside files.

    Rows are range-partitioned on the date key (and line id) first, so each
    task writes a few month folders with date-ordered files instead of every
    task writing a file into every month. A date-range filter then prunes
    folders and row groups.
    """
    return lake.replace(
        clustered_by_date(with_period(facts)),
        name,
        partition_by=["period"],
        sort_within=list(FACT_ORDER),
    )


def build_warehouse(spark: SparkSession, src: Source, lake: Lake, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the calendar, the three dimensions and the fact; one row per table.

    Every table is written as a new version, so a rerun replaces rather than
    appends. Counts come from the written tables.
    """
    star = build_star(spark, src, as_of)
    written = {
        "date_dim": lake.replace(star.date_dim, "date_dim"),
        "category_dim": lake.replace(star.category_dim, "category_dim"),
        "product_dim": lake.replace(star.product_dim, "product_dim"),
        "customer_dim": lake.replace(star.customer_dim, "customer_dim"),
        "order_facts": write_order_facts(lake, star.order_facts),
    }
    counts = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ----------------------------------------------------- incremental refresh

def _replace_months(lake: Lake, facts: DataFrame, name: str, months: list[str] | None) -> DataFrame:
    """Publish ``facts`` as the content of ``months`` (None: of the whole table)."""
    return lake.replace_parts(clustered_by_date(facts).sortWithinPartitions(*FACT_ORDER), name, "period", months)


def load_live_facts(lake: Lake, facts: DataFrame, name: str = "order_facts_live") -> DataFrame:
    """First load of the live fact table, which is kept by month (replaces all of it)."""
    return _replace_months(lake, with_period(facts), name, None)


def refresh_order_facts(lake: Lake, src: Source, bookmark, name: str = "order_facts_live",
                        state: str = "order_facts_bookmark") -> DataFrame:
    """Rewrite only the fact rows of orders changed after ``bookmark``.

    Changed orders are rebuilt from their current lines, once, and stored. Only
    the months that hold a changed order's old or new rows are written again,
    beside the old ones; readers see all of them change at once. A month left
    without rows disappears. The new bookmark is stored after the data.
    """
    live = lake.read_parts(name)
    changed = src.order_headers.where(F.col("last_modified_date") > timestamp_literal(_as_timestamp(bookmark)))
    changed_ids = changed.select("order_id")
    rebuilt = lake.replace(with_period(order_facts(src, headers=changed)), name + "_changed")
    outdated = live.join(changed_ids, "order_id", "left_semi")
    months = [r[0] for r in rebuilt.select("period").union(outdated.select("period")).distinct().collect()]
    if months:
        kept = live.where(F.col("period").isin(months)).join(changed_ids, "order_id", "left_anti")
        live = _replace_months(lake, kept.unionByName(rebuilt), name, months)
    lake.replace(src.order_headers.agg(F.max("last_modified_date").alias("bookmark")), state)
    return live
