"""Daily load runs over landed CSV files, each going on from the bookmarks that the one before has stored.

A run belongs to the date in its files' names. What every run read, and its
bookmarks before and after, are kept as a table of runs. Runs that are due are
found by comparing it with the landed files, and a replayed date finds the
bookmark it had before, so stops, restarts and replays change nothing.

All runs due for a source are loaded together: their files, except those of the
last date, are read once for the newest change times of each date, which fix all
bookmarks, and all are read once to write the rows, in a folder for each date. Only these dates' control rows reach the
Spark driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.functions import parse_timestamp
from shopstar.plans import ingest
from shopstar.sources import drops
from shopstar.sources.lake import Lake

RUNS = "landing_runs"
RUN_SCHEMA = "run_date date, source_id bigint, rows_read bigint, bookmark_before timestamp_ntz, bookmark_after timestamp_ntz"


def day_bookmarks(newest: Mapping[dt.date, dt.datetime | None], start: dt.datetime, known: Mapping[dt.date, dt.datetime]) -> dict[dt.date, tuple[dt.datetime, dt.datetime]]:
    """Bookmarks before and after each date's run.

    ``newest`` has the newest change of each date's drop that is earlier than the date
    itself; later ones are loaded, but would keep the next runs from loading theirs.
    ``known`` holds the bookmarks after runs that were made before.
    """
    found, reached = {}, start
    for day in sorted({*newest, *known}):
        before = reached
        reached = known[day] if day not in newest else max(before, newest[day] or before)
        if day in newest:
            found[day] = before, reached
    return found


def _load_snapshots(lake: Lake, source: Row, read: Callable[[list[dt.date]], DataFrame], due: list[dt.date], newest_done: dt.date | None) -> list[tuple]:
    """Count each date's snapshot; the newest one becomes the bronze table, where it is counted, unless a newer one is there."""
    counts, others = {}, due
    if newest_done is None or due[-1] >= newest_done:
        others = due[:-1]
        stored = lake.replace(read(due[-1:]).where(F.col("run_date") == F.lit(due[-1])).drop("run_date"), source["table_name"])
        counts[due[-1]] = stored.count()
    if others:
        counts |= dict(map(tuple, read(others).groupBy("run_date").count().collect()))
    return [(day, source["source_id"], counts.get(day, 0), None, None) for day in due]


def changed_since(rows: DataFrame, bookmarks: DataFrame, changed: Column) -> DataFrame:
    """Rows that ``changed`` after the bookmark of their ``run_date``.

    No bookmark is without a date, so dates are compared as if nulls could be equal. Otherwise Spark
    first drops rows without a date, and takes the date from the file's name once more for that.
    """
    marks = bookmarks.withColumnRenamed("run_date", "due")
    return rows.join(marks, F.col("run_date").eqNullSafe(F.col("due"))).where(changed > F.col("bookmark")).select(*rows.columns)


def _load_changes(
    lake: Lake, source: Row, read: Callable[[list[dt.date]], DataFrame], due: list[dt.date], start: dt.datetime, known: dict[dt.date, dt.datetime]
) -> list[tuple]:
    """Write each date's rows changed after its bookmark into the date's folder of the bronze table.

    A bookmark follows from the dates before it. So the last date is read only to
    be loaded, and its newest change is found among the rows written.
    """
    changed, last = parse_timestamp(source["watermark_column"]), due[-1]
    in_time = changed < F.col("run_date").cast("timestamp_ntz")
    newest = dict.fromkeys(due)
    if due[:-1]:
        newest |= dict(map(tuple, read(due[:-1]).groupBy("run_date").agg(F.max(F.when(in_time, changed))).collect()))
    marks = day_bookmarks(newest, start, known)
    rows = read(due)
    spark = rows.sparkSession
    # One row for each date.
    before = F.broadcast(spark.createDataFrame([(day, marks[day][0]) for day in due], "run_date date, bookmark timestamp_ntz"))
    target = lake.path(source["table_name"])
    loaded = changed_since(rows, before, changed)
    loaded.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(target)
    written = spark.read.schema(loaded.schema).parquet(target).where(F.col("run_date").isin(due))
    found = written.groupBy("run_date").agg(F.count(F.lit(1)), F.max(F.when((F.col("run_date") == F.lit(last)) & in_time, changed))).collect()
    counts = {day: n for day, n, _ in found}
    newest[last] = next((at for day, _, at in found if day == last), None)
    marks = day_bookmarks(newest, start, known)
    return [(day, source["source_id"], counts.get(day, 0), *marks[day]) for day in due]


def load_landed_drops(lake: Lake, config: DataFrame, watermarks: DataFrame, source_drops: Mapping[int, str], root: str, run_date: dt.date | None = None) -> DataFrame:
    """Run the configured load for every landed date that is due, or for ``run_date`` alone; return all runs so far.

    ``source_drops`` names the kind of drop that each source delivers; its files are
    those that match the source's ``file_path`` below ``root``. FULL sources replace
    their bronze table with the snapshot, INCREMENTAL ones add the rows changed after
    the bookmark. Bookmarks are stored last, one for each source and watermark column.
    """
    spark = config.sparkSession
    runs = lake.read(RUNS) if lake.exists(RUNS) else spark.createDataFrame([], RUN_SCHEMA)
    columns_of = {s["source_id"]: s["watermark_column"] for s in config.select("source_id", "watermark_column").collect()}
    made: list[tuple] = []
    for s in ingest.active_sources(config).where(F.upper(F.trim("source_type")) == "CSV").collect():
        pattern = f"{root.rstrip('/')}/{s['file_path']}"
        landed = drops.landed_dates(spark, pattern)
        done = {r["run_date"]: r["bookmark_after"] for r in runs.where(F.col("source_id") == s["source_id"]).collect()}
        due = [d for d in landed if d == run_date] if run_date else [d for d in landed if d not in done]
        if not due:
            continue
        kind = schemas.CONTROL_SCHEMAS[ingest.drop_table_of(s, source_drops)].names
        read = partial(drops.read_landed_drops, spark, pattern, tuple(c for c in kind if c != "file_name"), root=root)
        if s["load_type"].strip().upper() == "FULL":
            made += _load_snapshots(lake, s, read, due, max(done, default=None))
        else:
            start = ingest.stored_bookmark(watermarks, s["source_id"], s["watermark_column"])
            made += _load_changes(lake, s, read, due, start, {d: mark for d, mark in done.items() if d not in due})
    if made:
        new = spark.createDataFrame(made, RUN_SCHEMA)
        runs = lake.replace(runs.join(F.broadcast(new), ["run_date", "source_id"], "left_anti").unionByName(new), RUNS)
    reached = runs.where("bookmark_after is not null").groupBy("source_id").agg(F.max("bookmark_after").alias("reached")).collect()
    if reached:
        maxima = spark.createDataFrame([(r["source_id"], columns_of[r["source_id"]], r["reached"]) for r in reached], ingest.BATCH_MAXIMUM)
        state = ingest.advance_watermarks(ingest.current_bookmarks(lake, watermarks), [maxima], dt.datetime.now().replace(microsecond=0))
        ingest.store_bookmarks(lake, state)
    return runs
