"""Slowly changing dimension history (type 2) from the product and customer drops.

Each version is a row with a validity interval ``[effective_date, end_date)``;
the open version has no end date. History is derived with keyed windows over
one row per key and day (products) or per key and snapshot (customers), so a
window never holds more than one key's change days.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.functions import normalize_key
from shopstar.operators.latest import latest_per_key
from shopstar.operators.ordered import latest_before
from shopstar.sources import drops
from shopstar.sources.lake import Lake


def product_price_history(product_files: DataFrame) -> DataFrame:
    """List-price versions of every product from the product drops.

    Rows count when the id and change time parse and the price is a number
    above 0 (rounded to cents). Per product and calendar day only the latest
    change counts (ties to the later file). A new version starts whenever the
    price differs from the open version's; unchanged prices extend it.
    """
    daily = latest_per_key(price_changes(product_files), ["product_id", "day"], ["updated_at", "drop_date"])
    return _price_versions(daily, ["product_id"]).withColumn("is_current", F.col("end_date").isNull())


def price_changes(product_files: DataFrame) -> DataFrame:
    """Valid prices of the product drops with the calendar ``day`` they changed on."""
    parsed = drops.parse_product_rows(product_files).where(
        F.col("product_id").isNotNull() & F.col("updated_at").isNotNull() & (F.col("unit_price") > 0)
    )
    return parsed.select("product_id", F.to_date("updated_at").alias("day"), "updated_at", "drop_date", "unit_price")


def _price_versions(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Intervals of equal price from one row per ``keys`` and day."""
    w = Window.partitionBy(*keys).orderBy("day")
    starts = (
        daily.withColumn("_prev", F.lag("unit_price").over(w))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("unit_price")))
        .select(*keys, F.col("unit_price").alias("list_price"), F.col("day").alias("effective_date"))
    )
    v = Window.partitionBy(*keys).orderBy("effective_date")
    return starts.withColumn("end_date", F.lead("effective_date").over(v))


PRICE_VERSION = ("product_id", "list_price", "effective_date", "end_date")


def learn_prices(known: DataFrame, changes: DataFrame, dropped: set | list) -> DataFrame:
    """What the price history said after each drop, brought up to date with the drops of some dates.

    ``known`` has the versions with the interval ``[known_from, known_until)`` of drop
    dates after which the history held them; ``changes`` all price changes so far, the
    new drops' included, and ``dropped`` the new drops' dates. Only products in those drops
    are looked at, from their first new drop on: what the history said after it
    and each later drop is worked out from the changes known by then. So drops may
    come late, in any order, or again.
    """
    points = changes.where(F.col("drop_date").isNotNull()).select("product_id", "drop_date").distinct()
    first = points.where(F.col("drop_date").isin(list(dropped))).groupBy("product_id").agg(F.min("drop_date").alias("first"))
    w = Window.partitionBy("product_id").orderBy("drop_date")
    points = points.join(first, "product_id").where("drop_date >= first").select(
        "product_id", F.col("drop_date").alias("as_of"), F.row_number().over(w).alias("k"), F.lead("drop_date").over(w).alias("next")
    )
    by_then = changes.join(points, "product_id").where("drop_date <= as_of")
    daily = latest_per_key(by_then, ["product_id", "k", "as_of", "next", "day"], ["updated_at", "drop_date"])
    now = _price_versions(daily, ["product_id", "k", "as_of", "next"]).select(*PRICE_VERSION, "k", "as_of", "next")

    both = known.join(first, "product_id", "left")
    # Held until the first new drop: the state that the new ones go on from.
    held = (F.col("known_from") < F.col("first")) & (F.col("known_until").isNull() | (F.col("known_until") >= F.col("first")))
    settled = both.where(F.col("first").isNull() | (F.col("known_until") < F.col("first"))).drop("first")
    before = both.where(held).select(*PRICE_VERSION, F.lit(0).alias("k"), F.col("known_from").alias("as_of"), F.col("first").alias("next"))
    same = Window.partitionBy(*PRICE_VERSION).orderBy("k")
    runs = now.unionByName(before).withColumn("run", F.col("k") - F.row_number().over(same)).groupBy(*PRICE_VERSION, "run").agg(
        F.min("as_of").alias("known_from"), F.max_by("next", "k").alias("known_until")
    )
    return settled.unionByName(runs.drop("run"))


def load_price_drops(lake: Lake, product_files: DataFrame) -> DataFrame:
    """Load product drops into the stored history of what was known when; return all of it.

    Best loaded drop by drop: the work for a product grows with the square of the
    drops that it has in one load. A stop or a repeated load changes nothing.
    """
    spark = product_files.sparkSession
    new = price_changes(product_files)
    dates = [r[0] for r in new.select("drop_date").where("drop_date is not null").distinct().collect()]
    if lake.exists("price_changes"):
        stored = lake.read("price_changes")
        new = stored.where(~F.col("drop_date").isin(dates)).unionByName(new) if dates else stored
    changes = lake.replace(latest_per_key(new, ["product_id", "day", "drop_date"], ["updated_at"]), "price_changes")
    known = lake.read("price_history_known") if lake.exists("price_history_known") else spark.createDataFrame(
        [], "product_id bigint, list_price decimal(10,2), effective_date date, end_date date, known_from date, known_until date"
    )
    return lake.replace(learn_prices(known, changes, dates), "price_history_known")


def price_history_on(known: DataFrame, drop_date) -> DataFrame:
    """The price history as it stood after the drops up to ``drop_date``."""
    day = F.lit(drop_date).cast("date")
    return known.where((F.col("known_from") <= day) & (F.col("known_until").isNull() | (F.col("known_until") > day))).select(*PRICE_VERSION)


def customer_contact_history(customer_files: DataFrame) -> DataFrame:
    """Region and email versions of every customer from the full snapshots.

    Snapshots are taken in drop-date order; of differing rows for one customer in a
    snapshot, the one updated last counts (ties: the greatest region, then email). A version starts when a customer
    appears after being absent, or when region or email differs from the open
    version (compared trimmed, case-insensitively, NULL-safe); stored values
    are those first seen. A version ends at the drop date of the next
    snapshot in which the customer changed or is missing.
    """
    parsed = drops.parse_customer_rows(customer_files).where(F.col("customer_id").isNotNull())
    snapshots = parsed.select("drop_date").where(F.col("drop_date").isNotNull()).distinct()
    order = Window.orderBy("drop_date")
    # At most one row per calendar day of drops, so the numbering is broadcast.
    numbered = F.broadcast(snapshots.select(
        "drop_date",
        F.row_number().over(order).alias("snap"),
        F.lead("drop_date").over(order).alias("next_drop"),
    ))
    per_snapshot = latest_per_key(
        parsed.select("customer_id", "drop_date", "updated_date", "region", "email"), ["customer_id", "drop_date"],
        ["updated_date", "region", "email"],
    ).join(numbered, "drop_date")
    w = Window.partitionBy("customer_id").orderBy("snap")
    region_key, email_key = normalize_key("region"), normalize_key("email")
    flagged = per_snapshot.select(
        "*",
        F.lag("snap").over(w).alias("_prev_snap"),
        F.lag(region_key).over(w).alias("_prev_region"),
        F.lag(email_key).over(w).alias("_prev_email"),
    ).withColumn(
        "_new",
        F.col("_prev_snap").isNull()
        | (F.col("_prev_snap") != F.col("snap") - 1)
        | ~region_key.eqNullSafe(F.col("_prev_region"))
        | ~email_key.eqNullSafe(F.col("_prev_email")),
    )
    versioned = flagged.withColumn(
        "_version", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    spans = versioned.groupBy("customer_id", "_version").agg(
        F.min_by(F.struct("region", "email", "drop_date"), "snap").alias("first"),
        F.max_by("next_drop", "snap").alias("end_date"),
    )
    return spans.select(
        "customer_id",
        F.col("first.region").alias("region"),
        F.col("first.email").alias("email"),
        F.col("first.drop_date").alias("effective_date"),
        "end_date",
    ).withColumn("is_current", F.col("end_date").isNull())


def list_price_at_order(orders: DataFrame, price_history: DataFrame) -> DataFrame:
    """Each order line beside the product's list price valid on its order date.

    An as-of lookup into the type-2 history: equal product, and the order date
    inside ``[effective_date, end_date)``. Lines before a product's first version keep
    a NULL list price. A product with many lines and versions is spread over tasks.
    """
    lines = orders.select("order_id", "product_id", F.to_date("order_date").alias("order_date"), F.col("unit_price").alias("paid_price"))
    found = latest_before(lines, price_history, "product_id", "order_date", "effective_date")
    return found.select(*lines.columns, _valid("list_price", "order_date").alias("list_price")).withColumn(
        "price_gap", (F.col("paid_price") - F.col("list_price")).cast("decimal(12,2)")
    )


def _valid(column: str, day: str) -> Column:
    """A column of the ``version`` that began last, unless that has ended by ``day``."""
    ended = F.col("version.end_date") <= F.col(day)
    return F.when(~F.coalesce(ended, F.lit(False)), F.col(f"version.{column}"))


def region_sales_then_and_now(orders: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Orders and revenue per month by the region customers lived in when they ordered, and by their present one.

    ``orders`` have the order-entry shape. Regions are lower-cased; ``unknown`` stands for
    a missing one, and for customers without a version on the order date, or now.
    """
    lines = orders.select("order_id", "customer_id", "order_date", "total_amount")
    then = latest_before(lines, customer_history, "customer_id", "order_date", "effective_date")
    then = then.select("customer_id", F.date_format("order_date", "yyyy-MM").alias("year_month"), F.lower(_valid("region", "order_date")).alias("region_then"), "total_amount")
    # One row for each customer, month and region meets the customers, however many orders one has.
    sold = then.groupBy("customer_id", "year_month", "region_then").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue"))
    current = customer_history.where("is_current").select("customer_id", F.lower("region").alias("region_now"))
    unknown = F.lit("unknown")
    return sold.join(current, "customer_id", "left").groupBy(
        "year_month", F.coalesce("region_then", unknown).alias("region_then"), F.coalesce("region_now", unknown).alias("region_now")
    ).agg(F.sum("n").alias("num_orders"), F.sum("revenue").cast("decimal(18,2)").alias("revenue"))


CUSTOMER_HISTORY = "customer_id bigint, region string, email string, effective_date date, end_date date, is_current boolean"
HISTORY_COLUMNS = tuple(schemas.schema(CUSTOMER_HISTORY).names)


def snapshot_rows(customer_files: DataFrame, drop_date) -> DataFrame:
    """One row per customer of the snapshot dropped on ``drop_date``: the one updated last (ties: the greatest region, then email)."""
    parsed = drops.parse_customer_rows(customer_files).where(
        F.col("customer_id").isNotNull() & (F.col("drop_date") == F.lit(drop_date))
    )
    rows = parsed.select("customer_id", "updated_date", "region", "email")
    return latest_per_key(rows, ["customer_id"], ["updated_date", "region", "email"]).drop("updated_date")


def merge_snapshot(history: DataFrame, snapshot: DataFrame, snapshot_date) -> DataFrame:
    """Type-2 merge of one full customer snapshot taken on ``snapshot_date``.

    ``snapshot_date`` is later than every date in ``history``. An open version
    whose customer is missing from the snapshot is closed on that date; one
    whose region or email changed (trimmed, case-insensitive, NULL-safe) is
    closed and a new version opens with the snapshot's values; unchanged open
    versions stay open; customers without an open version open one. Closed
    versions pass through. One full outer join of the open versions with the
    snapshot on the customer id does all of it.
    """
    day = F.lit(snapshot_date)
    current = history.where(F.col("end_date").isNull()).select(
        "customer_id", F.col("region").alias("o_region"), F.col("email").alias("o_email"),
        F.col("effective_date").alias("o_from"), F.lit(True).alias("o_here"),
    )
    incoming = snapshot.select(
        "customer_id", F.col("region").alias("s_region"), F.col("email").alias("s_email"), F.lit(True).alias("s_here")
    )
    both = current.join(incoming, "customer_id", "full_outer")
    here_o, here_s = F.col("o_here").isNotNull(), F.col("s_here").isNotNull()
    same = (
        here_o & here_s
        & normalize_key("o_region").eqNullSafe(normalize_key("s_region"))
        & normalize_key("o_email").eqNullSafe(normalize_key("s_email"))
    )
    kept = both.where(same).select(
        "customer_id", F.col("o_region").alias("region"), F.col("o_email").alias("email"),
        F.col("o_from").alias("effective_date"), F.lit(None).cast("date").alias("end_date"),
    )
    ended = both.where(here_o & ~same).select(
        "customer_id", F.col("o_region").alias("region"), F.col("o_email").alias("email"),
        F.col("o_from").alias("effective_date"), day.alias("end_date"),
    )
    opened = both.where(here_s & ~same).select(
        "customer_id", F.col("s_region").alias("region"), F.col("s_email").alias("email"),
        day.alias("effective_date"), F.lit(None).cast("date").alias("end_date"),
    )
    closed = history.where(F.col("end_date").isNotNull()).select(
        "customer_id", "region", "email", "effective_date", "end_date"
    )
    merged = closed.unionByName(kept).unionByName(ended).unionByName(opened)
    return merged.withColumn("is_current", F.col("end_date").isNull()).select(*HISTORY_COLUMNS)


def empty_customer_history(spark) -> DataFrame:
    return spark.createDataFrame([], schemas.schema(CUSTOMER_HISTORY))


def load_snapshots(lake: Lake, customer_files: DataFrame, name: str = "customer_versions") -> DataFrame:
    """Merge the snapshots that have arrived since the last load into the stored history; return all of it.

    ``customer_files`` has all snapshots, of which only new ones are read. Each leaves one
    batch: the versions open after it, and those it closed. The next merge needs only the
    open ones, and closed versions are never read or written again. A batch is named
    for its snapshot and all before it, so a stop or a repeated load changes nothing,
    and a snapshot that comes late leads to new batches from its date on.
    """
    day = drops.file_drop_date("file_name")
    files = customer_files.select("file_name", day.alias("day")).distinct().where("day is not null").collect()
    days = sorted({f["day"] for f in files})
    batches = [f"{d}-{hashlib.sha1(' '.join(map(str, days[:k])).encode()).hexdigest()[:12]}" for k, d in enumerate(days)]
    stored = schemas.schema("batch string, " + CUSTOMER_HISTORY)
    done = set(lake.batches(name))
    for k, (snapshot_date, batch) in enumerate(zip(days, batches, strict=True)):
        if batch not in done:
            arrived = customer_files.where(F.col("file_name").isin([f["file_name"] for f in files if f["day"] == snapshot_date]))
            before = lake.read_batches(name, stored, batches[k - 1:k]).where("is_current") if k else empty_customer_history(lake.spark)
            lake.append(merge_snapshot(before, snapshot_rows(arrived, snapshot_date), snapshot_date), name, batch, ("is_current",))
    if not days:
        return empty_customer_history(lake.spark)
    last = F.col("batch") == batches[-1]
    return lake.read_batches(name, stored, batches).where(~F.col("is_current") | last).select(*HISTORY_COLUMNS)


def daily_price_changes(product_files: DataFrame, day) -> DataFrame:
    """``product_id, list_price``: each product's last valid price change on calendar ``day``."""
    parsed = drops.parse_product_rows(product_files).where(
        F.col("product_id").isNotNull() & F.col("updated_at").isNotNull() & (F.col("unit_price") > 0)
        & (F.to_date("updated_at") == F.lit(day))
    )
    latest = latest_per_key(
        parsed.select("product_id", "updated_at", "drop_date", "unit_price"), ["product_id"], ["updated_at", "drop_date"]
    )
    return latest.select("product_id", F.col("unit_price").alias("list_price"))


def merge_price_changes(history: DataFrame, changes: DataFrame, day) -> DataFrame:
    """Type-2 merge of one day's price changes into the product price history.

    ``day`` is later than every date in ``history``. A product whose price
    differs from its open version gets that version closed on ``day`` and a
    new one opened; an equal price extends the open version; a new product
    opens one. Closed versions pass through. Merging each day's changes in
    date order gives the same history as :func:`product_price_history` over
    all of them.
    """
    on = F.lit(day)
    current = history.where(F.col("end_date").isNull()).select(
        "product_id", F.col("list_price").alias("o_price"), F.col("effective_date").alias("o_from"),
        F.lit(True).alias("o_here"),
    )
    incoming = changes.select("product_id", F.col("list_price").alias("c_price"), F.lit(True).alias("c_here"))
    both = current.join(incoming, "product_id", "full_outer")
    here_o, here_c = F.col("o_here").isNotNull(), F.col("c_here").isNotNull()
    moved = here_o & here_c & (F.col("o_price") != F.col("c_price"))
    kept = both.where(here_o & ~moved).select(
        "product_id", F.col("o_price").alias("list_price"), F.col("o_from").alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"),
    )
    ended = both.where(moved).select(
        "product_id", F.col("o_price").alias("list_price"), F.col("o_from").alias("effective_date"),
        on.alias("end_date"),
    )
    opened = both.where(here_c & (moved | ~here_o)).select(
        "product_id", F.col("c_price").alias("list_price"), on.alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"),
    )
    closed = history.where(F.col("end_date").isNotNull()).select("product_id", "list_price", "effective_date", "end_date")
    merged = closed.unionByName(kept).unionByName(ended).unionByName(opened)
    return merged.withColumn("is_current", F.col("end_date").isNull())


def empty_price_history(spark) -> DataFrame:
    return spark.createDataFrame([], schemas.schema(
        "product_id bigint, list_price decimal(10,2), effective_date date, end_date date, is_current boolean"
    ))
