"""Business reports over the star and over the normalized source.

Conventions shared by the reports:

* *revenue* sums the fact's ``total_amount`` (the line total), *units* sums
  ``quantity``, *lines* counts fact rows and *orders* counts distinct
  ``order_id``. Several columns keep historical names that do not say this:
  every ``avg_order_value`` is a mean per **line**, ``num_orders`` in
  :func:`top_products` counts lines, and ``num_items`` is units in some
  reports and lines in others. Each docstring says which.
* Means of money are exact: the sum stays a decimal and is rounded once, half
  away from zero, to cents.
* Top-k ties go to the lower entity id.
* Every order status counts, cancelled and pending included.

Plans aggregate the fact before joining a dimension whose key is unique, use
two aggregation steps where a second distinct count would otherwise multiply
rows, and narrow to a small, bounded set of entities (top customers) with a
broadcast semi-join before any per-entity window. Windows without a partition
key only ever see one row per day or per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions import (
    date_from_key,
    full_name,
    key_year_month,
    money_mean,
    plain_money,
    ratio_round,
)
from shopstar.operators.hierarchy import walk_tree
from shopstar.operators.ranking import global_ranks
from shopstar.plans.warehouse import Star, _as_date
from shopstar.sources.tables import Source

MONEY = "decimal(18,2)"


def _money_sum(c: str) -> Column:
    return F.sum(c).cast(MONEY)


def _per_product(star: Star) -> DataFrame:
    """Totals of each product sold, with its name and category.

    The totals come first, so a product on a third of all lines is one row in the join.
    """
    totals = star.product_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_n"),
        F.count("total_amount").alias("amount_n"),
    )
    return totals.join(star.product_dim.select("product_id", "product_name", "category_id", "category_name"), "product_id")


def _per_order(facts: DataFrame) -> DataFrame:
    """One row per order (and its customer): lines, units, revenue, date.

    The first step of every distinct-order count: an order has one customer
    and one date, so later steps can count rows instead of distinct ids.
    """
    return facts.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("amount_n"),
        F.min("date_id").alias("first_date_id"),
        F.max("date_id").alias("last_date_id"),
    )


def _per_customer(facts: DataFrame) -> DataFrame:
    return _per_order(facts).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("amount_n").alias("amount_n"),
        F.min("first_date_id").alias("first_date_id"),
        F.max("last_date_id").alias("last_date_id"),
    )


def _top(df: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    """The n rows with the highest measure, ties to the lower key (distributed top-k)."""
    return df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(n)


# ------------------------------------------------------------- source side

def order_detail(src: Source, order_id: int = 1) -> DataFrame:
    """One order in full: customer, header and every line with product and category.

    Inner joins throughout, so lines whose product or category is missing are
    absent, and nothing is returned when the customer is missing. The filter on
    the order id reaches both the header and the line scans.
    """
    header = src.order_headers.where(F.col("order_id") == order_id)
    lines = src.order_items.where(F.col("order_id") == order_id)
    return (
        header.join(src.customers, "customer_id")
        .join(lines.select("order_item_id", "order_id", "product_id", "quantity",
                           F.col("unit_price").alias("line_price"), "item_total"), "order_id")
        .join(src.products.select("product_id", "product_name", "category_id"), "product_id")
        .join(src.categories.select("category_id", "category_name"), "category_id")
        .select(
            "order_item_id",
            "customer_id",
            full_name("first_name", "last_name").alias("customer_name"),
            "email",
            "order_id",
            "order_date",
            "total_amount",
            "order_status",
            "product_name",
            "quantity",
            F.col("line_price").alias("unit_price"),
            "item_total",
            "category_name",
        )
        .orderBy("order_item_id")
    )


def summary_statistics(src: Source) -> DataFrame:
    """Seven headline figures of the source as ``metric, value`` text rows.

    Total Orders counts headers, Total Items Ordered counts lines, the money
    figures are over header totals, and Number of Customers counts distinct
    customers that ordered (orphans included). One aggregate per table, joined
    as two one-row results and unpivoted.
    """
    h = src.order_headers.agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("n"),
        F.max("total_amount").alias("hi"),
        F.min("total_amount").alias("lo"),
        F.count_distinct("customer_id").alias("customers"),
    )
    i = src.order_items.agg(F.count(F.lit(1)).alias("lines"))
    row = h.crossJoin(i).select(
        F.col("orders").cast("string").alias("Total Orders"),
        F.col("lines").cast("string").alias("Total Items Ordered"),
        plain_money("revenue").alias("Total Revenue"),
        plain_money(money_mean(F.col("revenue"), F.col("n"))).alias("Average Order Value"),
        plain_money("hi").alias("Highest Order Amount"),
        plain_money("lo").alias("Lowest Order Amount"),
        F.col("customers").cast("string").alias("Number of Customers"),
    )
    metrics = row.columns
    return row.unpivot([], metrics, "metric", "value")


# --------------------------------------------------------------- fact side

def fact_sample(star: Star, n: int = 10) -> DataFrame:
    """The n fact rows with the lowest ``order_fact_id``."""
    return star.order_facts.orderBy("order_fact_id").limit(n).select(
        "order_fact_id", "order_id", "product_id", "customer_id", "date_id",
        "quantity", "unit_price", "total_amount",
    )


def top_products_brief(star: Star, n: int = 5) -> DataFrame:
    """The n products with the highest revenue, with lines and units.

    ``num_items_ordered`` counts lines.
    """
    return (
        _top(_per_product(star), "revenue", "product_id", n)
        .select(
            "product_id",
            "product_name",
            F.col("lines").alias("num_items_ordered"),
            F.col("units").alias("total_quantity"),
            F.col("revenue").cast(MONEY).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc(), "product_id")
    )


def top_products(star: Star, n: int = 10) -> DataFrame:
    """The n best-selling products by revenue.

    ``num_orders`` counts lines, not orders; ``avg_price`` is the plain mean of
    the prices paid and ``avg_order_value`` the mean line total.
    """
    return (
        _top(_per_product(star), "revenue", "product_id", n)
        .select(
            "product_id",
            "product_name",
            "category_name",
            F.col("lines").alias("num_orders"),
            F.col("units").alias("total_units_sold"),
            F.col("revenue").cast(MONEY).alias("total_revenue"),
            money_mean(F.col("price_sum"), F.col("price_n")).alias("avg_price"),
            money_mean(F.col("revenue"), F.col("amount_n")).alias("avg_order_value"),
        )
        .orderBy(F.col("total_revenue").desc(), "product_id")
    )


def revenue_by_category(star: Star) -> DataFrame:
    """Revenue, units, lines and distinct products sold per product-dimension category.

    Aggregated per product first, so the distinct product count is a row count.
    ``avg_item_value`` is the mean line total.
    """
    return (
        _per_product(star).groupBy("category_id", "category_name")
        .agg(
            F.count(F.lit(1)).alias("num_products"),
            F.sum("lines").alias("num_items_sold"),
            F.sum("units").alias("total_units"),
            F.sum("revenue").alias("revenue"),
            F.sum("amount_n").alias("amount_n"),
        )
        .select(
            "category_id",
            "category_name",
            "num_products",
            "num_items_sold",
            "total_units",
            F.col("revenue").cast(MONEY).alias("category_revenue"),
            money_mean(F.col("revenue"), F.col("amount_n")).alias("avg_item_value"),
        )
        .orderBy(F.col("category_revenue").desc(), "category_id")
    )


def customer_lifetime_value(star: Star, n: int = 10) -> DataFrame:
    """The n customers with the highest lifetime revenue.

    ``num_orders`` counts distinct orders, ``num_items_purchased`` lines, and
    ``avg_order_value`` is the mean line total. A missing country reads Unknown.
    """
    per_customer = _per_customer(star.order_facts)
    top = _top(per_customer, "revenue", "customer_id", n)
    dim = star.customer_dim.select("customer_id", "first_name", "last_name", "country")
    return (
        top.join(dim, "customer_id")
        .select(
            "customer_id",
            full_name("first_name", "last_name").alias("customer_name"),
            F.coalesce("country", F.lit("Unknown")).alias("country"),
            F.col("orders").alias("num_orders"),
            F.col("lines").alias("num_items_purchased"),
            F.col("revenue").cast(MONEY).alias("lifetime_value"),
            money_mean(F.col("revenue"), F.col("amount_n")).alias("avg_order_value"),
            date_from_key("first_date_id").alias("first_purchase_date"),
            date_from_key("last_date_id").alias("most_recent_purchase"),
        )
        .orderBy(F.col("lifetime_value").desc(), "customer_id")
    )


def _facts_by_calendar(star: Star) -> DataFrame:
    return star.order_facts.join(star.calendar(), "date_id")


def monthly_sales_trend(star: Star) -> DataFrame:
    """Units, orders, revenue and mean line value per calendar month with sales.

    ``num_items`` sums units (not lines); ``avg_item_price`` is the mean line total.
    """
    return (
        _facts_by_calendar(star)
        .groupBy("year", "month", "month_name", "year_month")
        .agg(
            F.sum("quantity").alias("num_items"),
            F.count_distinct("order_id").alias("num_orders"),
            F.sum("total_amount").alias("revenue"),
            F.count("total_amount").alias("n"),
        )
        .orderBy("year", "month")
        .select(
            "year",
            "month_name",
            "year_month",
            "num_items",
            "num_orders",
            F.col("revenue").cast(MONEY).alias("monthly_revenue"),
            money_mean(F.col("revenue"), F.col("n")).alias("avg_item_price"),
        )
    )


def seasonal_sales(star: Star) -> DataFrame:
    """Units and revenue per month of the year, compared across years."""
    return (
        _facts_by_calendar(star)
        .groupBy("month", "month_name", "year")
        .agg(F.sum("quantity").alias("items_ordered"), _money_sum("total_amount").alias("revenue"))
        .orderBy("month", "year")
        .select("month_name", "year", "items_ordered", "revenue")
    )


def revenue_by_country(star: Star) -> DataFrame:
    """Buyers, orders, units and revenue per customer country.

    Aggregated per order, then per customer, then per country, so both distinct
    counts become row counts. ``num_items`` sums units; ``avg_order_value`` is
    the mean line total. Country text is as stored (Unknown when missing).
    """
    per_customer = _per_customer(star.order_facts).join(
        star.customer_dim.select("customer_id", "country"), "customer_id"
    )
    return (
        per_customer.groupBy(F.coalesce("country", F.lit("Unknown")).alias("country"))
        .agg(
            F.count(F.lit(1)).alias("num_customers"),
            F.sum("orders").alias("num_orders"),
            F.sum("units").alias("num_items"),
            F.sum("revenue").alias("revenue"),
            F.sum("amount_n").alias("amount_n"),
        )
        .select(
            "country",
            "num_customers",
            "num_orders",
            "num_items",
            F.col("revenue").cast(MONEY).alias("country_revenue"),
            money_mean(F.col("revenue"), F.col("amount_n")).alias("avg_order_value"),
        )
        .orderBy(F.col("country_revenue").desc(), "country")
    )


def order_status_summary(star: Star) -> DataFrame:
    """Orders, lines, units and value per fact order status (every status counts)."""
    return star.order_facts.groupBy("order_status").agg(
        F.count_distinct("order_id").alias("num_orders"),
        F.count(F.lit(1)).alias("num_items"),
        F.sum("quantity").alias("total_units"),
        _money_sum("total_amount").alias("total_value"),
    )


def _thousands(x: float) -> str:
    x = float(x)
    if x >= 1000 and x % 1000 == 0:
        return f"{int(x // 1000)}k"
    return f"{x:g}"


def segment_labels(thresholds=(10000, 5000, 1000)) -> tuple[str, str, str, str]:
    """Band labels derived from the three descending lower bounds."""
    hi, mid, lo = thresholds
    return (
        f"VIP ({_thousands(hi)}+)",
        f"Premium ({_thousands(mid)}-{_thousands(hi)})",
        f"Regular ({_thousands(lo)}-{_thousands(mid)})",
        f"Occasional (<{_thousands(lo)})",
    )


def customer_segments(star: Star, thresholds=(10000, 5000, 1000)) -> DataFrame:
    """Customers banded by lifetime revenue, lower bounds inclusive.

    One row per band with customers, by mean lifetime value descending.
    """
    hi, mid, lo = thresholds
    vip, premium, regular, occasional = segment_labels(thresholds)
    clv = (
        star.order_facts.groupBy("customer_id").agg(F.sum("total_amount").alias("clv"))
        .join(star.customer_dim.select("customer_id"), "customer_id", "left_semi")
    )
    band = (
        F.when(F.col("clv") >= hi, vip)
        .when(F.col("clv") >= mid, premium)
        .when(F.col("clv") >= lo, regular)
        .otherwise(occasional)
    )
    return (
        clv.groupBy(band.alias("customer_segment"))
        .agg(
            F.count(F.lit(1)).alias("num_customers"),
            F.sum("clv").alias("total"),
            F.min("clv").alias("min_clv"),
            F.max("clv").alias("max_clv"),
        )
        .select(
            "customer_segment",
            "num_customers",
            money_mean(F.col("total"), F.col("num_customers")).alias("avg_clv"),
            F.col("min_clv").cast(MONEY).alias("min_clv"),
            F.col("max_clv").cast(MONEY).alias("max_clv"),
        )
        .orderBy(F.col("avg_clv").desc(), "customer_segment")
    )


def top_customers_favorite_category(star: Star, n: int = 10) -> DataFrame:
    """The top n customers by lifetime revenue, their favourite category and spend in it.

    The favourite is the category with the most lines (not the most spend),
    ties to the lower category id. Only the top n customers' lines are scanned
    for categories, through a broadcast semi-join on n ids.
    """
    per_customer = _per_customer(star.order_facts)
    top = _top(per_customer, "revenue", "customer_id", n).withColumn(
        "customer_rank",
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("customer_id"))).cast("int"),
    )
    top_ids = F.broadcast(top.select("customer_id"))
    by_category = (
        star.order_facts.join(top_ids, "customer_id", "left_semi")
        .join(star.product_dim.select("product_id", F.col("category_id").alias("dim_category_id"),
                                      "category_name"), "product_id")
        .groupBy("customer_id", "dim_category_id", "category_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("spend"))
    )
    pick = Window.partitionBy("customer_id").orderBy(F.col("lines").desc(), F.col("dim_category_id"))
    favourite = (
        by_category.withColumn("k", F.row_number().over(pick)).where("k = 1")
        .select("customer_id", F.col("category_name").alias("favorite_category"),
                F.col("spend").cast(MONEY).alias("spending_in_category"))
    )
    dim = star.customer_dim.select("customer_id", "first_name", "last_name", "country")
    return (
        top.join(dim, "customer_id")
        .join(favourite, "customer_id", "left")
        .select(
            "customer_rank",
            "customer_id",
            full_name("first_name", "last_name").alias("customer_name"),
            F.coalesce("country", F.lit("Unknown")).alias("country"),
            F.col("revenue").cast(MONEY).alias("lifetime_value"),
            F.col("orders").alias("num_orders"),
            "favorite_category",
            "spending_in_category",
        )
        .orderBy("customer_rank")
    )


def customer_purchase_history(star: Star, customers: int = 5, first: int = 3) -> DataFrame:
    """The first purchase lines of the biggest spenders, with gaps and running spend.

    Lines are numbered per customer by order date, then fact id. The running
    spend covers every line of the customer dated on or before the line (so
    same-day lines share it), and the percentile ranks the line's amount among
    all the customer's lines, ties sharing the lowest rank.

    Plan: pick the top spenders (top-k), keep their first lines with a
    row-number filter that Spark turns into a per-task group limit before the
    shuffle, then compute running spend and rank for those few lines with
    conditional sums over the customers' lines against a broadcast of them.
    Nothing sorts a whole customer's history, however hot the customer.
    """
    facts = star.order_facts
    per_customer = facts.groupBy("customer_id").agg(F.sum("total_amount").alias("revenue"))
    top_ids = F.broadcast(_top(per_customer, "revenue", "customer_id", customers).select("customer_id"))
    lines = facts.join(top_ids, "customer_id", "left_semi").select(
        "customer_id", "order_fact_id", "order_id", "total_amount",
        date_from_key("date_id").alias("calendar_date"),
    )
    seq = Window.partitionBy("customer_id").orderBy("calendar_date", "order_fact_id")
    firsts = lines.withColumn("order_sequence", F.row_number().over(seq).cast("int")).where(
        F.col("order_sequence") <= first
    )
    prev = Window.partitionBy("customer_id").orderBy("order_sequence")
    firsts = firsts.withColumn("prev_order_date", F.lag("calendar_date").over(prev))
    probe = F.broadcast(firsts.select(
        "customer_id", "order_sequence",
        F.col("calendar_date").alias("f_date"), F.col("total_amount").alias("f_amount"),
    ))
    stats = (
        lines.select("customer_id", "calendar_date", "total_amount")
        .join(probe, "customer_id")
        .groupBy("customer_id", "order_sequence")
        .agg(
            F.sum(F.when(F.col("calendar_date") <= F.col("f_date"), F.col("total_amount"))).alias("cum"),
            F.count_if(F.col("total_amount") < F.col("f_amount")).alias("below"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    pct = F.when(F.col("n") <= 1, F.lit(0).cast("decimal(5,1)")).otherwise(
        ratio_round(F.col("below").cast("decimal(20,0)") * 100, (F.col("n") - 1).cast("decimal(20,0)"),
                    1, "decimal(5,1)")
    )
    dim = star.customer_dim.select("customer_id", "first_name", "last_name")
    return (
        firsts.join(stats, ["customer_id", "order_sequence"])
        .join(dim, "customer_id")
        .select(
            "customer_id",
            full_name("first_name", "last_name").alias("customer_name"),
            "calendar_date",
            "prev_order_date",
            "order_id",
            "total_amount",
            "order_sequence",
            F.datediff("calendar_date", "prev_order_date").alias("days_since_prev_order"),
            F.col("cum").cast(MONEY).alias("cumulative_spending"),
            pct.alias("order_value_percentile"),
        )
        .orderBy("customer_id", "order_sequence")
    )


def year_over_year_revenue(star: Star) -> DataFrame:
    """Monthly revenue and orders beside the same month of the nearest earlier year with sales.

    Growth is (current - previous) / previous * 100 to two decimals, rounded
    half away from zero; NULL without a previous value or when it is 0. The
    window sees one row per month and year.
    """
    monthly = (
        _facts_by_calendar(star)
        .groupBy("year", "month", "month_name")
        .agg(F.sum("total_amount").cast(MONEY).alias("monthly_revenue"),
             F.count_distinct("order_id").alias("num_orders"))
    )
    w = Window.partitionBy("month").orderBy("year")
    with_prev = monthly.withColumn("prev_year_revenue", F.lag("monthly_revenue").over(w))
    growth = ratio_round(
        (F.col("monthly_revenue") - F.col("prev_year_revenue")) * 100, F.col("prev_year_revenue"), 2, MONEY
    )
    return with_prev.orderBy(F.col("year").desc(), "month").select(
        "year", "month_name", "monthly_revenue", "num_orders", "prev_year_revenue",
        growth.alias("yoy_growth_percent"),
    )


def product_rankings(star: Star) -> DataFrame:
    """Every sold product ranked by revenue three ways.

    ``row_rank`` breaks ties by the lower product id; ``standard_rank`` shares
    ranks and skips; ``dense_rank`` shares without gaps. Ranks are computed in
    range buckets across the cluster, not in one task (see
    :func:`shopstar.operators.ranking.global_ranks`).
    """
    revenue = _per_product(star).select("product_id", F.col("revenue").cast(MONEY).alias("total_revenue"))
    ranked = global_ranks(revenue, "total_revenue", "product_id", descending=True)
    return (
        ranked.join(star.product_dim.select("product_id", "product_name", "category_name"), "product_id")
        .select(
            "product_id", "product_name", "category_name", "total_revenue",
            F.col("row_number").alias("row_rank"),
            F.col("rank").alias("standard_rank"),
            "dense_rank",
        )
        .orderBy(F.col("total_revenue").desc(), "row_rank")
    )


def _daily(star: Star, facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy("date_id").agg(
            F.count(F.lit(1)).alias("num_items"),
            F.count_distinct("order_id").alias("num_orders"),
            F.sum("total_amount").cast(MONEY).alias("daily_revenue"),
        )
        .join(star.calendar().select("date_id", "calendar_date", "day_name"), "date_id")
    )


def daily_running_totals(star: Star) -> DataFrame:
    """Daily revenue with running total, moving average and day-over-day change.

    Windows step over days with sales only, so calendar gaps are skipped. The
    window has no partition key but sees one row per calendar day.
    """
    daily = _daily(star, star.order_facts)
    w = Window.orderBy("calendar_date")
    return daily.select(
        "calendar_date",
        "day_name",
        "daily_revenue",
        F.sum("daily_revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY).alias("cumulative_revenue"),
        F.avg(F.col("daily_revenue").cast("double")).over(w.rowsBetween(-6, 0)).alias("moving_avg_7day"),
        (F.col("daily_revenue") - F.lag("daily_revenue").over(w)).cast(MONEY).alias("day_over_day_change"),
    ).orderBy(F.col("calendar_date").desc())


def cohort_revenue(star: Star) -> DataFrame:
    """Revenue and active buyers per first-purchase cohort and purchase month.

    ``cohort_size`` counts the cohort's customers who bought in that month,
    not the cohort's size. Aggregated per customer and month first; the cohort
    window then sees at most one row per month for each customer.
    """
    facts = (
        star.order_facts.join(star.customer_dim.select("customer_id"), "customer_id", "left_semi")
        .join(star.calendar().select("date_id"), "date_id", "left_semi")
    )
    monthly = facts.groupBy(
        "customer_id",
        F.floor(F.col("date_id") / 10000).cast("int").alias("purchase_year"),
        F.floor((F.col("date_id") % 10000) / 100).cast("int").alias("purchase_month"),
    ).agg(F.sum("total_amount").alias("revenue"), F.count("total_amount").alias("n"))
    w = Window.partitionBy("customer_id")
    first = F.min(F.col("purchase_year") * 100 + F.col("purchase_month")).over(w)
    with_cohort = monthly.withColumn(
        "cohort", F.format_string("%04d-%02d", F.floor(first / 100).cast("int"), (first % 100).cast("int"))
    )
    return (
        with_cohort.groupBy("cohort", "purchase_year", "purchase_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"), F.sum("revenue").alias("revenue"), F.sum("n").alias("n"))
        .orderBy(F.col("cohort").desc(), "purchase_year", "purchase_month")
        .select(
            "cohort", "purchase_year", "purchase_month", "cohort_size",
            F.col("revenue").cast(MONEY).alias("cohort_revenue"),
            money_mean(F.col("revenue"), F.col("n")).alias("avg_order_value"),
        )
    )


def cohort_retention(star: Star) -> DataFrame:
    """Share of each first-purchase cohort buying again, by months since the first purchase.

    ``cohort_size`` is every customer whose first purchase fell in the cohort
    month; ``active_customers`` those of them buying in the month
    ``months_since_first`` later; ``retention_rate`` their share, rounded half
    away from zero to four decimals. Month 0 is always 1.0000.
    """
    facts = star.order_facts.join(star.customer_dim.select("customer_id"), "customer_id", "left_semi")
    months = facts.select(
        "customer_id", (F.floor(F.col("date_id") / 10000) * 12 + F.floor((F.col("date_id") % 10000) / 100) - 1)
        .cast("int").alias("month_no")
    ).distinct()
    first = F.min("month_no").over(Window.partitionBy("customer_id"))
    with_first = months.withColumn("first_no", first)
    sizes = with_first.where(F.col("month_no") == F.col("first_no")).groupBy("first_no").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    active = with_first.groupBy("first_no", (F.col("month_no") - F.col("first_no")).alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    label = F.format_string("%04d-%02d", F.floor(F.col("first_no") / 12).cast("int"), (F.col("first_no") % 12 + 1).cast("int"))
    return (
        active.join(sizes, "first_no")
        .select(
            label.alias("cohort"),
            "months_since_first",
            "cohort_size",
            "active_customers",
            ratio_round(F.col("active_customers").cast("decimal(20,0)"), F.col("cohort_size").cast("decimal(20,0)"),
                        4, "decimal(5,4)").alias("retention_rate"),
        )
        .orderBy(F.col("cohort").desc(), "months_since_first")
    )


def category_hierarchy(star: Star) -> DataFrame:
    """Each category reachable from a root, with its id path and depth.

    Roots have no parent and level 1. Categories with a missing parent or on
    a cycle are never reached and are absent.
    """
    tree = walk_tree(star.category_dim, "category_id", "parent_category_id")
    return tree.join(star.category_dim.select("category_id", "category_name"), "category_id").select(
        "category_id", "category_name", "category_path", "category_level"
    ).orderBy("category_path")


def category_tree_revenue(star: Star) -> DataFrame:
    """Revenue rolled up the category tree: own sales and those of all descendants.

    Every reachable category lists its ancestors in its path; exploding the
    path pairs each category with itself and its ancestors, and one grouped
    sum rolls the per-category totals up. Categories without sales show 0.
    """
    tree = walk_tree(star.category_dim, "category_id", "parent_category_id")
    own = star.order_facts.groupBy("category_id").agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    nodes = tree.join(own, "category_id", "left")
    rolled = (
        nodes.select(F.explode(F.split("category_path", ">")).alias("ancestor"), "revenue", "lines")
        .groupBy(F.col("ancestor").cast("bigint").alias("ancestor_id"))
        .agg(F.sum("revenue").alias("subtree_revenue"), F.sum("lines").alias("subtree_lines"))
    )
    zero = F.lit(0).cast(MONEY)
    return (
        nodes.join(rolled, nodes.category_id == rolled.ancestor_id)
        .select(
            "category_id",
            "category_level",
            F.coalesce(F.col("revenue").cast(MONEY), zero).alias("own_revenue"),
            F.coalesce(F.col("subtree_revenue").cast(MONEY), zero).alias("subtree_revenue"),
            F.coalesce(F.col("subtree_lines"), F.lit(0)).cast("bigint").alias("subtree_lines"),
            "category_path",
        )
        .orderBy("category_path")
        .drop("category_path")
    )


def current_year_daily_sales(star: Star, as_of=dt.date(2024, 12, 31)) -> DataFrame:
    """Daily lines, orders and revenue in the calendar year of ``as_of``.

    The year filter is a range on the date key, so it reaches the Parquet scan
    (and prunes month folders of a stored fact) and comes before the window:
    ``revenue_7day_moving_avg`` is, despite its name, the sum over the day and
    up to six previous sales days of the same year.
    """
    year = _as_date(as_of).year
    facts = star.facts_between(dt.date(year, 1, 1), dt.date(year, 12, 31))
    daily = _daily(star, facts)
    w = Window.orderBy("calendar_date").rowsBetween(-6, 0)
    return daily.select(
        "calendar_date",
        "day_name",
        "num_items",
        "num_orders",
        "daily_revenue",
        F.sum("daily_revenue").over(w).cast(MONEY).alias("revenue_7day_moving_avg"),
    ).orderBy(F.col("calendar_date").desc())


# ------------------------------------------------------------ approximate

def approx_monthly_buyers(star: Star, rsd: float = 0.01) -> DataFrame:
    """Lines and an estimate of distinct buyers per month (HyperLogLog++).

    The estimate needs one small fixed-size sketch per month instead of a
    shuffle of every (month, customer) pair; ``rsd`` is its relative standard
    deviation.
    """
    return star.order_facts.groupBy(key_year_month("date_id").alias("year_month")).agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_buyers"),
    ).orderBy("year_month")


def approx_line_value_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile line value per product category in one pass.

    Uses Spark's mergeable quantile sketch; the rank error is at most
    1 / ``accuracy`` of the lines.
    """
    lines = star.product_lines.select("product_id", "total_amount").join(star.product_dim.select("product_id", "category_id"), "product_id")
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9], accuracy)
    return (
        lines.groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("num_lines"), q.alias("q"))
        .select("category_id", "num_lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
        .orderBy("category_id")
    )


# ---------------------------------------------------------------- checks

def report_revenue_agreement(star: Star) -> DataFrame:
    """Revenue totals of five reports against the fact's revenue.

    The reports are planned as usual and summed; the five one-row sums and the
    fact sum are combined in one job.
    """
    totals = [
        ("revenue_by_category", revenue_by_category(star), "category_revenue"),
        ("monthly_sales_trend", monthly_sales_trend(star), "monthly_revenue"),
        ("revenue_by_country", revenue_by_country(star), "country_revenue"),
        ("order_status_summary", order_status_summary(star), "total_value"),
        ("cohort_revenue", cohort_revenue(star), "cohort_revenue"),
    ]
    parts = [
        df.agg(F.sum(col).cast(MONEY).alias("total_revenue")).select(F.lit(name).alias("report_name"), "total_revenue")
        for name, df, col in totals
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    fact = star.order_facts.agg(F.sum("total_amount").cast(MONEY).alias("fact_revenue"))
    return union.crossJoin(fact).select(
        "report_name", "total_revenue", "fact_revenue",
        F.col("total_revenue").eqNullSafe(F.col("fact_revenue")).alias("agrees"),
    )
