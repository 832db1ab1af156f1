"""Configuration-driven ingestion of raw drops into bronze, silver and conformed tables.

The control tables decide what runs: ``source_config`` lists the sources
with their load type (FULL snapshots or INCREMENTAL changes after a bookmark)
and bronze table, and ``watermarks`` holds each incremental source's bookmark.
Only configuration rows, counts and bookmarks ever reach the Spark driver;
every row of data stays in distributed jobs.

Restart safety comes from the order of writes: each batch is written under a
deterministic batch id first (a replay overwrites its own folder), and the
bookmark moves last, as a new version of the watermark table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.functions import blank_to_null, file_drop_date, parse_timestamp, timestamp_literal
from shopstar.operators.latest import latest_per_key
from shopstar.operators.ranking import consecutive_keys
from shopstar.sources import drops
from shopstar.sources.lake import Lake

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
ORDER_COLUMNS = (
    "order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price",
    "order_amount", "order_status", "last_modified_date", "file_name",
)
_DAILY_SCHEMA = schemas.schema(", ".join(f"{c} string" for c in ORDER_COLUMNS) + ", drop_date date")


def _ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.strptime(str(value).strip(), "%Y-%m-%d %H:%M:%S")


# ------------------------------------------------------------- control

def active_sources(config: DataFrame, source_id: int | None = None) -> DataFrame:
    """Sources a load run must process: every active one, or only the one asked for.

    A NULL activity flag counts as inactive. Templates in ``file_path`` stay text.
    """
    out = config.where(F.coalesce(F.col("is_active"), F.lit(False)))
    if source_id is not None:
        out = out.where(F.col("source_id") == source_id)
    return out.select(
        "source_id", "source_name", "source_type", "file_path", "table_name", "load_type",
        "watermark_column", "merge_key",
    ).orderBy("source_id")


def source_row(config: DataFrame, source_id: int) -> Row:
    """One configuration row (a control table of a few rows, read on the driver)."""
    rows = config.where(F.col("source_id") == source_id).limit(1).collect()
    if not rows:
        raise KeyError(f"source {source_id} is not configured")
    return rows[0]


def stored_bookmark(watermarks: DataFrame, source_id: int, column: str | None = None) -> dt.datetime:
    """The current bookmark of a source (and column, if given); a source never loaded starts at 1900-01-01."""
    own = F.col("source_id") == source_id
    rows = watermarks.where(own & (F.col("watermark_column") == column) if column else own).select("current_watermark_value").limit(1).collect()
    value = rows[0][0] if rows and rows[0][0] else schemas.NEVER_LOADED
    return _ts(value)


def batch_id_for(bookmark: dt.datetime) -> str:
    """Deterministic id of the batch of changes after ``bookmark``."""
    return "after-" + bookmark.strftime("%Y%m%d%H%M%S")


# ---------------------------------------------------------- full loads

def latest_snapshot(files: DataFrame) -> DataFrame:
    """Rows of the snapshot file with the greatest drop date, repeats kept, text as given.

    The newest drop date is a one-row aggregate joined back by broadcast, so
    only that file's rows pass.
    """
    dated = files.withColumn("_drop", file_drop_date("file_name"))
    newest = F.broadcast(dated.agg(F.max("_drop").alias("_drop")))
    return dated.join(newest, "_drop", "left_semi").drop("_drop")


def full_load(lake: Lake, snapshot: DataFrame, table_name: str) -> DataFrame:
    """Replace a bronze table with a snapshot; a rerun leaves the same table."""
    return lake.replace(snapshot, table_name)


# --------------------------------------------------- incremental loads

def changed_after(raw: DataFrame, column: str, bookmark) -> DataFrame:
    """Rows whose trimmed change time parses and is strictly later than ``bookmark``.

    Rows on or before the bookmark, or without a parseable time, are left out.
    Values stay as the text given.
    """
    return raw.where(parse_timestamp(column) > timestamp_literal(_ts(bookmark)))


def append_batch(lake: Lake, batch: DataFrame, table_name: str, batch_id: str) -> DataFrame:
    """Append a batch to a bronze table; replaying ``batch_id`` replaces only its own rows."""
    return lake.write_batch(batch, table_name, batch_id)


BOOKMARKS = "etl_watermark"
BATCH_MAXIMUM = "source_id bigint, watermark_column string, batch_max timestamp_ntz"


def batch_maximum(batch: DataFrame, column: str, source_id: int) -> DataFrame:
    """``source_id, watermark_column, batch_max``: the newest parseable change time in a batch."""
    return batch.agg(F.max(parse_timestamp(column)).alias("batch_max")).select(
        F.lit(source_id).cast("bigint").alias("source_id"), F.lit(column).alias("watermark_column"), "batch_max"
    )


def advance_watermarks(watermarks: DataFrame, maxima: list[DataFrame], as_of) -> DataFrame:
    """New bookmark state after a load, one row per source and watermark column.

    A source whose batch holds a change later than its current bookmark moves:
    the current value becomes the last one, the batch's newest change time
    (as yyyy-MM-dd HH:mm:ss) the current one, and the load time is ``as_of``.
    Empty batches, FULL and inactive sources keep their row, and a source
    loaded for the first time gets one; a bookmark never moves backwards.
    """
    if maxima:
        batch = maxima[0]
        for m in maxima[1:]:
            batch = batch.unionByName(m)
        batch = batch.groupBy("source_id", "watermark_column").agg(F.max("batch_max").alias("batch_max")).where("batch_max is not null")
    else:
        batch = watermarks.sparkSession.createDataFrame([], BATCH_MAXIMUM)
    current = F.coalesce(parse_timestamp("current_watermark_value"), timestamp_literal(_ts(schemas.NEVER_LOADED)))
    moves = F.col("batch_max").isNotNull() & (F.col("batch_max") > current)
    batch = batch.select(F.col("source_id").alias("loaded"), F.col("watermark_column").alias("loaded_column"), "batch_max")
    same = (F.col("source_id") == F.col("loaded")) & F.col("watermark_column").eqNullSafe(F.col("loaded_column"))
    return watermarks.join(batch, same, "full").select(
        F.coalesce("source_id", "loaded").alias("source_id"),
        F.coalesce("watermark_column", "loaded_column").alias("watermark_column"),
        F.when(moves, F.col("current_watermark_value")).otherwise(F.col("last_watermark_value")).alias("last_watermark_value"),
        F.when(moves, F.date_format("batch_max", TS_FORMAT)).otherwise(F.col("current_watermark_value")).alias("current_watermark_value"),
        F.when(moves, timestamp_literal(_ts(as_of))).otherwise(F.col("load_date")).cast("timestamp_ntz").alias("load_date"),
    )


def current_bookmarks(lake: Lake, watermarks: DataFrame) -> DataFrame:
    """``watermarks`` brought up to what the lake has stored: per source and column the bookmark furthest on."""
    columns = ["source_id", "watermark_column", "last_watermark_value", "current_watermark_value", "load_date"]
    states = watermarks.select(*columns)
    if lake.exists(BOOKMARKS):
        states = states.unionByName(lake.read(BOOKMARKS).select(*columns))
    reached = F.struct(parse_timestamp("current_watermark_value"), "load_date")
    newest = states.groupBy(*columns[:2]).agg(F.max_by(F.struct(*columns[2:]), reached).alias("row"))
    return newest.select(*columns[:2], "row.*")


def store_bookmarks(lake: Lake, state: DataFrame) -> None:
    """Store a load's bookmarks beside those of other loads; none moves backwards."""
    lake.replace(current_bookmarks(lake, state), BOOKMARKS)


# -------------------------------------------------------------- orders

def parse_order_files(raw: DataFrame) -> DataFrame:
    """Typed order drop rows, one per input row, with ``drop_date`` and ``parse_error``."""
    return drops.parse_order_rows(raw)


def check_order_rows(raw: DataFrame) -> DataFrame:
    """Parsed order rows with every broken rule listed in ``reasons`` and ``is_valid``.

    Keeps the raw change-time text as ``raw_last_modified_date``.
    """
    return drops.with_reasons(drops.parse_order_rows(raw, keep_raw=True), drops.order_rules())


def quarantine_view(checked: DataFrame, key: str = "order_id", changed: str = "last_modified_date") -> DataFrame:
    """The quarantine verdict of each row: id, file, change time as given, validity, reasons."""
    return checked.select(key, "file_name", F.col(f"raw_{changed}").alias(changed), "is_valid", "reasons")


def data_quality_log(checked: DataFrame, source_id: int, table_name: str, as_of=None) -> DataFrame:
    """One quality log row per drop file: total, valid and invalid counts and reasons.

    Reasons are exploded and de-duplicated per file before they are gathered,
    so a file's list is bounded by the number of rules, however large the file.
    """
    counts = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if("is_valid").alias("valid_records"),
        F.count_if(~F.col("is_valid")).alias("invalid_records"),
    )
    reasons = (
        checked.where(~F.col("is_valid"))
        .select("file_name", F.explode("reasons").alias("reason"))
        .distinct()
        .groupBy("file_name")
        .agg(F.array_join(F.sort_array(F.collect_list("reason")), ", ").alias("quarantine_reason"))
    )
    clock = timestamp_literal(_ts(as_of)) if as_of is not None else F.localtimestamp()
    return counts.join(reasons, "file_name", "left").select(
        F.lit(source_id).cast("bigint").alias("source_id"),
        F.lit(table_name).alias("table_name"),
        "file_name",
        "total_records",
        "valid_records",
        "invalid_records",
        "quarantine_reason",
        clock.cast("timestamp_ntz").alias("execution_date"),
    )


SILVER_ORDER_COLUMNS = (
    "order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price",
    "order_amount", "order_status", "last_modified_date", "file_name",
)


def silver_order_schema():
    return schemas.schema(
        "order_id bigint, customer_id bigint, product_id bigint, order_date timestamp_ntz, quantity int, "
        "unit_price decimal(10,2), order_amount decimal(12,2), order_status string, "
        "last_modified_date timestamp_ntz, file_name string"
    )


def merge_latest_orders(valid: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Newest valid version of each order: latest change time, then later drop date.

    ``valid`` are checked rows that passed every rule; ``current`` is the
    silver table so far. Merging is idempotent and order-free, so merging
    files one by one equals merging them at once.
    """
    candidates = valid.select(*SILVER_ORDER_COLUMNS, file_drop_date("file_name").alias("drop_date"))
    if current is not None:
        candidates = candidates.unionByName(
            current.select(*SILVER_ORDER_COLUMNS, file_drop_date("file_name").alias("drop_date"))
        )
    latest = latest_per_key(candidates, ["order_id"], ["last_modified_date", "drop_date"])
    return latest.select(*SILVER_ORDER_COLUMNS)


def order_status_transitions(checked: DataFrame) -> DataFrame:
    """How orders move between statuses across their valid drop versions.

    Each order's valid versions are taken in change-time order (then drop
    date); consecutive versions with different statuses make one transition.
    One row per ``from_status, to_status`` with the number of transitions and
    of distinct orders making it. The window sees one order's versions only.
    """
    versions = checked.where("is_valid").select(
        "order_id", "order_status", "last_modified_date", file_drop_date("file_name").alias("drop_date")
    )
    w = Window.partitionBy("order_id").orderBy("last_modified_date", "drop_date", "order_status")
    steps = versions.select(
        "order_id", F.lag("order_status").over(w).alias("from_status"), F.col("order_status").alias("to_status")
    ).where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def conform_csv_orders(silver_orders: DataFrame) -> DataFrame:
    """Each one-product CSV order as a header and one line of the order-entry shape."""
    return silver_orders.select(
        "order_id",
        "customer_id",
        F.to_date("order_date").alias("order_date"),
        F.col("order_amount").alias("total_amount"),
        F.lower(F.trim("order_status")).alias("order_status"),
        "last_modified_date",
        F.col("order_id").alias("order_item_id"),
        "product_id",
        "quantity",
        "unit_price",
        F.col("order_amount").alias("item_total"),
    )


# ------------------------------------------------------------ products

SILVER_PRODUCT_COLUMNS = (
    "product_id", "product_name", "category", "unit_price", "stock_quantity",
    "created_date", "updated_at", "file_name",
)


def merge_latest_products(raw: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Newest version of each product: latest change time, then later drop date.

    Candidates have a product id and a change time that parse.
    """
    parsed = drops.parse_product_rows(raw).where(
        F.col("product_id").isNotNull() & F.col("updated_at").isNotNull()
    )
    candidates = parsed.select(*SILVER_PRODUCT_COLUMNS, "drop_date")
    if current is not None:
        candidates = candidates.unionByName(
            current.select(*SILVER_PRODUCT_COLUMNS, file_drop_date("file_name").alias("drop_date"))
        )
    latest = latest_per_key(candidates, ["product_id"], ["updated_at", "drop_date"])
    return latest.select(*SILVER_PRODUCT_COLUMNS)


def category_name_key(c) -> "F.Column":
    """A category name as keys are assigned to it: trimmed and lower-cased, empty to NULL."""
    return F.lower(blank_to_null(c))


def assign_category_keys(product_files: DataFrame, start: int = 1) -> DataFrame:
    """Consecutive keys for the distinct category names of the product drops.

    Names are trimmed and lower-cased; keys follow ascending binary order of
    the name, starting at ``start`` without gaps.
    """
    names = product_files.select(category_name_key("category").alias("category_name"))
    keyed = consecutive_keys(names, "category_name", start=start, key_name="category_key")
    return keyed.select("category_key", "category_name")


def conform_csv_products(silver_products: DataFrame, category_keys: DataFrame) -> DataFrame:
    """Silver products in the order-entry product shape, category names replaced by keys."""
    return (
        silver_products.withColumn("_cat", category_name_key("category"))
        .join(category_keys.withColumnRenamed("category_name", "_cat"), "_cat", "left")
        .select(
            "product_id",
            "product_name",
            F.col("category_key").alias("category_id"),
            "unit_price",
            "stock_quantity",
            F.col("updated_at").alias("updated_date"),
        )
    )


# ----------------------------------------------------------- customers

def conform_csv_customers(snapshot: DataFrame) -> DataFrame:
    """The latest full customer snapshot in the order-entry customer shape.

    Rows without a parseable id are dropped and repeats count once; of several
    rows for one id, the one with the latest parseable update time wins.
    ``customer_name`` splits at its first underscore into first and last name.
    """
    parsed = drops.parse_customer_rows(snapshot).where(F.col("customer_id").isNotNull())
    keep = parsed.select(
        "customer_id", "updated_date", "customer_name", "email", "region", "created_date",
    )
    latest = latest_per_key(keep, ["customer_id"], ["updated_date"])
    parts = F.split(F.col("customer_name"), "_", 2)
    return latest.select(
        "customer_id",
        parts.getItem(0).alias("first_name"),
        F.when(F.size(parts) > 1, parts.getItem(1)).alias("last_name"),
        "email",
        F.lit(None).cast("string").alias("city"),
        F.col("region").alias("state"),
        F.lit(None).cast("string").alias("country"),
        F.to_date("created_date").alias("registration_date"),
        "updated_date",
    )


# ------------------------------------------------- bookmark replay audit

def daily_bookmarks(raw: DataFrame, column: str, initial) -> DataFrame:
    """The bookmark in force before and after each drop day of a daily bookmark load.

    A day's run loads rows changed after the bookmark and then raises it to
    the newest loaded change, so the bookmark before day d is the greater of
    the initial one and every parseable change time in earlier days' files.
    The window sees one row per drop day.
    """
    start = timestamp_literal(_ts(initial))
    per_day = raw.groupBy(file_drop_date("file_name").alias("drop_date")).agg(
        F.max(parse_timestamp(column)).alias("day_max")
    ).where(F.col("drop_date").isNotNull())
    earlier = Window.orderBy("drop_date").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(start, F.coalesce(F.max("day_max").over(earlier), start))
    return per_day.select(
        "drop_date",
        before.alias("bookmark"),
        F.greatest(before, F.coalesce(F.col("day_max"), start)).alias("bookmark_after"),
    )


def with_day_bookmark(raw: DataFrame, column: str, initial) -> DataFrame:
    """Raw rows beside the bookmark in force for their drop day (``bookmark``) and parsed time."""
    # One row per drop day, so the day bookmarks are broadcast to the rows.
    days = F.broadcast(daily_bookmarks(raw, column, initial).select("drop_date", "bookmark"))
    return raw.withColumn("drop_date", file_drop_date("file_name")).withColumn(
        "_changed", parse_timestamp(column)
    ).join(days, "drop_date")


def bookmark_loaded_rows(raw: DataFrame, column: str, initial) -> DataFrame:
    """Rows a once-per-day bookmark load takes in: changed after their day's bookmark."""
    marked = with_day_bookmark(raw, column, initial)
    return marked.where(F.col("_changed") > F.col("bookmark"))


def drop_arrival_lateness(raw: DataFrame, column: str) -> DataFrame:
    """Per drop file: how many days after their change time its rows arrived.

    ``lag_days`` of a row is its drop date minus the date of its change time.
    One row per file with its drop date, rows, rows with a parseable change
    time, the largest lag and the rows more than one day late, the ones a
    bookmark load without a look-back risks skipping.
    """
    lag = F.datediff(file_drop_date("file_name"), F.to_date(parse_timestamp(column)))
    return raw.groupBy("file_name").agg(
        F.first(file_drop_date("file_name")).alias("drop_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count(lag).alias("dated_rows"),
        F.max(lag).alias("max_lag_days"),
        F.count_if(lag > 1).alias("rows_over_one_day"),
    )


def missed_late_changes(raw: DataFrame, column: str, initial) -> DataFrame:
    """Changes a daily bookmark load skips: after the stored bookmark, yet not after their day's.

    They arrived in a later file than changes that had already moved the
    bookmark past them. Repeats are kept; values are as given.
    """
    marked = with_day_bookmark(raw, column, initial)
    late = (F.col("_changed") > timestamp_literal(_ts(initial))) & (F.col("_changed") <= F.col("bookmark"))
    return marked.where(late).select("order_id", column, "file_name", "bookmark")


def resume_order_ingest(lake: Lake, raw: DataFrame, initial, table: str = "bronze_web_orders_daily",
                        state: str = "order_daily_bookmarks") -> DataFrame:
    """Run the daily bookmark load of order drops for every day not yet done.

    Each pending day's batch is written into its own ``drop_date`` folder with
    dynamic partition overwrite (the batch id is the day, so replaying a day
    replaces only its own rows), and only then is the bookmark after each
    day stored as a new version of the state table. A run resumes after the
    last stored day with that day's bookmark, so a stop at any point followed
    by a restart yields the same rows and final bookmark.
    """
    spark = raw.sparkSession
    start, last_day = _ts(initial), None
    if lake.exists(state):
        done = lake.read(state).agg(F.max("drop_date").alias("d"), F.max("bookmark_after").alias("b")).collect()[0]
        if done["d"] is not None:
            last_day, start = done["d"], done["b"]
    pending = raw if last_day is None else raw.where(file_drop_date("file_name") > F.lit(last_day))
    days = daily_bookmarks(pending, "last_modified_date", start)
    loaded = bookmark_loaded_rows(pending, "last_modified_date", start).select(*ORDER_COLUMNS, "drop_date")
    target = lake.path(table)
    # Range on day, then change time and order: a busy day spreads over tasks.
    (loaded.repartitionByRange("drop_date", "last_modified_date", "order_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("drop_date").parquet(target))
    previous = lake.read(state) if lake.exists(state) else None
    new_state = days.select("drop_date", "bookmark_after")
    if previous is not None:
        new_state = previous.select("drop_date", "bookmark_after").unionByName(new_state)
    lake.replace(new_state, state)
    return spark.read.schema(_DAILY_SCHEMA).parquet(target).select(*ORDER_COLUMNS)


def replay_order_day(lake: Lake, raw: DataFrame, day, initial, table: str = "bronze_web_orders_daily",
                     state: str = "order_daily_bookmarks") -> DataFrame:
    """Reload one finished drop day; its folder is replaced, nothing else changes.

    The day's bookmark is recomputed from the initial bookmark and the earlier
    days' files, so the replay loads exactly the rows the first run loaded.
    """
    day = dt.date.fromisoformat(str(day)[:10])
    loaded = bookmark_loaded_rows(raw, "last_modified_date", initial).where(F.col("drop_date") == F.lit(day))
    (loaded.select(*ORDER_COLUMNS, "drop_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("drop_date").parquet(lake.path(table)))
    return raw.sparkSession.read.schema(_DAILY_SCHEMA).parquet(lake.path(table)).select(*ORDER_COLUMNS)


# ------------------------------------------------------- run summaries

def check_product_rows(raw: DataFrame) -> DataFrame:
    """Parsed product drop rows with every broken rule listed in ``reasons`` and ``is_valid``."""
    return drops.with_reasons(drops.parse_product_rows(raw, keep_raw=True), drops.product_rules())


def check_customer_rows(raw: DataFrame) -> DataFrame:
    """Parsed customer snapshot rows with every broken rule listed in ``reasons`` and ``is_valid``."""
    return drops.with_reasons(drops.parse_customer_rows(raw, keep_raw=True), drops.customer_rules())


def apply_defaults(df: DataFrame, table: str, as_of) -> DataFrame:
    """Add the declared defaults for columns ``df`` omits; explicit NULLs stay NULL.

    Defaults are 0, ``pending``, true or the load clock (``as_of``), as the
    order-entry schema declares them; columns already present are untouched.
    """
    out = df
    for column, (type_name, value) in schemas.COLUMN_DEFAULTS.get(table, {}).items():
        if column in df.columns:
            continue
        if value == "clock":
            clock = _ts(as_of)
            fill = F.lit(clock.date()) if type_name == "date" else timestamp_literal(clock)
        else:
            fill = F.lit(value).cast(type_name)
        out = out.withColumn(column, fill)
    return out


def run_event_rows(spark: SparkSession, events: list[tuple]) -> DataFrame:
    return spark.createDataFrame(events, schemas.RUN_EVENTS)


# ------------------------------------------------------ configured runs

def drop_table_of(source: Row, source_drops: Mapping[int, str]) -> str:
    """The drop table that a configured source loads; a source without one is a configuration error."""
    if source["source_id"] not in source_drops:
        raise ValueError(f"source {source['source_id']} ({source['source_name']}) is active, but no drops are assigned to it")
    return source_drops[source["source_id"]]


def execution_id(run_id: str, source_id: int | None, activity: str) -> int:
    """A number for one activity of a run that no other run, source or activity shares; a replay gets it again."""
    digest = hashlib.blake2b(f"{run_id}/{source_id}/{activity}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


_CHECKERS = {
    "order_files": check_order_rows,
    "product_files": check_product_rows,
    "customer_files": check_customer_rows,
}


def configured_drops(config: DataFrame, source_drops: Mapping[int, str], root: str, run_date=None,
                     source_id: int | None = None) -> dict[str, DataFrame]:
    """The CSV files that each active source's ``file_path`` names, as ``drop_tables`` of :func:`ingest_sources`.

    Paths are relative to ``root``. With a run date only that day's drops are
    read, otherwise all. A source without files gives an empty table.
    """
    found: dict[str, DataFrame] = {}
    for s in active_sources(config, source_id).where(F.upper(F.trim("source_type")) == "CSV").collect():
        name = drop_table_of(s, source_drops)
        if name in found:
            raise ValueError(f"source {s['source_id']} ({s['source_name']}) has its own files, but shares the drops {name} with another source")
        columns = tuple(c for c in schemas.CONTROL_SCHEMAS[name].names if c != "file_name")
        found[name] = drops.read_csv_drop(config.sparkSession, f"{root.rstrip('/')}/{s['file_path']}", columns, run_date, root)
    return found


def ingest_sources(
    lake: Lake,
    config: DataFrame,
    watermarks: DataFrame,
    drop_tables: dict[str, DataFrame],
    source_drops: Mapping[int, str],
    source_id: int | None = None,
    as_of=None,
    run_id: str | None = None,
    pipeline_name: str = "ingest_sources",
) -> DataFrame:
    """Load every active CSV source (or one) by its load type; one result row per source.

    ``source_drops`` names the table of ``drop_tables`` that each source id loads;
    :func:`configured_drops` reads them from the sources' files.
    To go on where the last run ended, pass ``current_bookmarks`` as ``watermarks``.
    FULL sources replace their bronze table with the latest snapshot, and keep
    the table as it is when no snapshot has arrived;
    INCREMENTAL sources append the rows changed after their bookmark as a
    batch keyed by that bookmark. Rows are checked by the source's rules,
    quarantined rows and one quality-log row per file are written, start and
    end events are logged per source and activity, and only when every
    source's data is written do the bookmarks move, as a new version of the
    watermark table. Per source, one aggregate job returns the counts and the
    newest change time; nothing else reaches the driver.
    """
    spark = config.sparkSession
    as_of = _ts(as_of) if as_of is not None else dt.datetime.now().replace(microsecond=0)
    run_id = run_id or as_of.strftime("%Y%m%d%H%M%S")
    chosen = active_sources(config, source_id).where(F.upper(F.trim("source_type")) == "CSV").collect()
    pending: list[tuple] = []
    flushed = [0]

    def log(sid, activity, kind, status, processed=None, failed=None, error=None):
        pending.append((execution_id(run_id, sid, activity), run_id, pipeline_name, activity, sid, kind, status, processed, failed, error,
                        dt.datetime.now()))

    def flush():
        """Append the buffered events as one idempotent batch of the run-event table."""
        if pending:
            flushed[0] += 1
            lake.append(run_event_rows(spark, list(pending)), "etl_run_events", f"{run_id}-{flushed[0]:04d}")
            pending.clear()

    results, maxima = [], []
    for s in chosen:
        sid, table, load_type = s["source_id"], s["table_name"], (s["load_type"] or "").upper()
        drop_name = drop_table_of(s, source_drops)
        raw = drop_tables[drop_name]
        log(sid, "load_bronze", "start", "STARTED")
        flush()
        if load_type == "FULL":
            batch = latest_snapshot(raw)
            arrived = not lake.exists(table) or not batch.isEmpty()
            written = lake.replace_counted(batch, table) if arrived else 0
            column = None
        else:
            column = s["watermark_column"]
            bookmark = stored_bookmark(watermarks, sid, column)
            batch = changed_after(raw, column, bookmark)
            written = lake.append_counted(batch, table, batch_id_for(bookmark))
        # The checked batch feeds the counts, the quarantine and the quality log;
        # it is kept (memory, spilling to disk) so the drops are parsed once.
        checked = _CHECKERS[drop_name](batch).persist(StorageLevel.MEMORY_AND_DISK)
        newest = F.max(parse_timestamp(column)) if column else F.lit(None).cast("timestamp_ntz")
        counts = checked.agg(
            F.count(F.lit(1)).alias("n"), F.count_if("is_valid").alias("ok"), newest.alias("newest")
        ).collect()[0]
        log(sid, "load_bronze", "end", "SUCCESS", written, 0)
        log(sid, "validate", "start", "STARTED")
        lake.append(checked.where(~F.col("is_valid")).drop("is_valid"), f"quarantine_{table}", run_id)
        lake.append(data_quality_log(checked, sid, table, as_of), "etl_data_quality_log", f"{run_id}-{sid}")
        bad = counts["n"] - counts["ok"]
        log(sid, "validate", "end", "QUARANTINED" if bad else "SUCCESS", counts["n"], bad)
        flush()
        checked.unpersist()
        if column and counts["newest"] is not None:
            maxima.append(spark.createDataFrame([(sid, column, counts["newest"])], BATCH_MAXIMUM))
        results.append((sid, s["source_name"], load_type, counts["n"], counts["ok"], bad))
    state = advance_watermarks(watermarks, maxima, as_of)
    store_bookmarks(lake, state)
    marks = {r["source_id"]: r["current_watermark_value"] for r in state.collect()}
    out = [
        (sid, name, lt, n, ok, bad, marks.get(sid) if lt == "INCREMENTAL" else None)
        for sid, name, lt, n, ok, bad in results
    ]
    return spark.createDataFrame(
        out,
        "source_id bigint, source_name string, load_type string, rows_read bigint, rows_loaded bigint, "
        "rows_quarantined bigint, new_watermark string",
    )


__all__ = [
    "active_sources",
    "advance_watermarks",
    "append_batch",
    "apply_defaults",
    "assign_category_keys",
    "batch_id_for",
    "batch_maximum",
    "bookmark_loaded_rows",
    "changed_after",
    "check_customer_rows",
    "check_order_rows",
    "check_product_rows",
    "configured_drops",
    "conform_csv_customers",
    "conform_csv_orders",
    "conform_csv_products",
    "current_bookmarks",
    "daily_bookmarks",
    "data_quality_log",
    "drop_arrival_lateness",
    "drop_table_of",
    "execution_id",
    "full_load",
    "ingest_sources",
    "latest_snapshot",
    "merge_latest_orders",
    "merge_latest_products",
    "missed_late_changes",
    "order_status_transitions",
    "parse_order_files",
    "quarantine_view",
    "replay_order_day",
    "resume_order_ingest",
    "source_row",
    "store_bookmarks",
    "stored_bookmark",
]
