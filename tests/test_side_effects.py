"""What load jobs leave in the lake: events, batches, quality rows and bookmarks."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.plans import ingest, warehouse
from shopstar.sources import drops
from shopstar.sources.lake import Lake
from shopstar.sources.tables import load_source, read_table
from shopstar.streaming import run_log


def test_configured_run_logs_each_source_and_activity(spark, sf0001, scratch):
    lake = Lake(spark, os.path.join(scratch, "side-run"))
    tables = {t: read_table(spark, sf0001, t) for t in ("order_files", "product_files", "customer_files")}
    out = ingest.ingest_sources(lake, read_table(spark, sf0001, "source_config"),
                                read_table(spark, sf0001, "watermarks"), tables, jobs.SOURCE_DROPS, as_of="2025-01-01 00:00:00",
                                run_id="20250101000000")
    results = {r["source_id"]: r for r in out.collect()}
    events = lake.read_batches("etl_run_events").collect()
    by_key = {}
    for e in events:
        by_key.setdefault((e["source_id"], e["activity_name"]), []).append(e["event_type"])
    assert sorted(by_key) == [(s, a) for s in (1, 2, 3) for a in ("load_bronze", "validate")]
    assert all(sorted(v) == ["end", "start"] for v in by_key.values())
    for e in events:
        if e["event_type"] == "end" and e["activity_name"] == "load_bronze":
            assert e["rows_processed"] == results[e["source_id"]]["rows_read"]
    quality = lake.read_batches("etl_data_quality_log").collect()
    order_files = {r[0] for r in tables["order_files"].select("file_name").distinct().collect()}
    assert {q["file_name"] for q in quality if q["source_id"] == 1} <= order_files
    marks = {r["source_id"]: r["current_watermark_value"] for r in lake.read("etl_watermark").collect()}
    assert marks[1] == results[1]["new_watermark"]
    again = {r["source_id"]: r["rows_read"] for r in ingest.ingest_sources(
        lake, read_table(spark, sf0001, "source_config"), read_table(spark, sf0001, "watermarks"), tables, jobs.SOURCE_DROPS,
        as_of="2025-01-01 00:00:00", run_id="20250101000000").collect()}
    assert again == {s: r["rows_read"] for s, r in results.items()}
    assert len(lake.read_batches("etl_run_events").collect()) == len(events)


def test_incremental_load_replay_replaces_its_batch(spark, sf0001):
    first = jobs.incremental_load_orders(spark, sf0001).count()
    second = jobs.incremental_load_orders(spark, sf0001).count()
    lake = Lake.for_source(spark, sf0001)
    assert first == second == lake.read_batches("bronze_web_orders").count()
    state = {r["source_id"]: r for r in lake.read("etl_watermark").collect()}
    assert state[1]["last_watermark_value"] == "2024-10-15 00:00:00"
    assert state[1]["current_watermark_value"] > "2024-10-15 00:00:00"


def _inputs(spark, folder):
    tables = {t: read_table(spark, folder, t) for t in ("order_files", "product_files", "customer_files")}
    return read_table(spark, folder, "source_config"), read_table(spark, folder, "watermarks"), tables


def test_loads_of_different_sources_keep_each_others_bookmarks(spark, sf0001):
    lake = Lake.for_source(spark, sf0001)
    seen = {}
    for load in (jobs.incremental_load_orders, jobs.incremental_load_products, jobs.advance_watermarks, jobs.incremental_load_orders):
        load(spark, sf0001)
        marks = {r["source_id"]: r["current_watermark_value"] for r in lake.read(ingest.BOOKMARKS).collect()}
        assert all(marks[s] >= m for s, m in seen.items())
        seen = marks
    assert seen[1] > "2024-10-15 00:00:00" and seen[3] > "1900-01-01 00:00:00"


def test_a_scheduled_run_goes_on_from_the_stored_bookmarks(spark, sf0001, scratch):
    lake = Lake(spark, os.path.join(scratch, "scheduled"))
    config, watermarks, tables = _inputs(spark, sf0001)
    watermarks = watermarks.where("source_id != 3")  # a source that has never been loaded has no bookmark row
    runs = []
    for run_id in ("20250101000000", "20250102000000"):
        known = ingest.current_bookmarks(lake, watermarks)
        out = ingest.ingest_sources(lake, config, known, tables, jobs.SOURCE_DROPS, as_of="2025-01-01 00:00:00", run_id=run_id)
        runs.append({r["source_id"]: (r["rows_read"], r["new_watermark"]) for r in out.collect()})
    assert runs[0][1][0] > 0 and runs[0][3][0] > 0
    assert runs[1][1] == (0, runs[0][1][1]) and runs[1][3] == (0, runs[0][3][1])


def test_every_active_source_is_loaded_or_refused(spark, sf0001, scratch):
    config, watermarks, tables = _inputs(spark, sf0001)
    lake = Lake(spark, os.path.join(scratch, "explicit"))
    tables["product_files"] = tables["product_files"].limit(0)
    stray = tables["order_files"].limit(1).withColumn("file_name", F.lit("README.txt"))
    tables["order_files"] = stray.unionByName(tables["order_files"])
    out = ingest.ingest_sources(lake, config, watermarks, tables, jobs.SOURCE_DROPS, as_of="2025-01-01 00:00:00")
    read = {r["source_id"]: r["rows_read"] for r in out.collect()}
    assert sorted(read) == [1, 2, 3] and read[3] == 0 and read[1] > 0
    with pytest.raises(ValueError, match="no drops are assigned"):
        ingest.ingest_sources(lake, config, watermarks, tables, {1: "order_files"}, as_of="2025-01-01 00:00:00")


def test_execution_ids_differ_between_runs_sources_and_activities():
    runs = [f"{year}{month:02}01000000" for year in (2025, 2026) for month in range(1, 13)]
    ids = [ingest.execution_id(r, s, a) for r in runs for s in (None, 1, 10, 100, 101, 1100) for a in ("load_bronze", "validate")]
    assert len(set(ids)) == len(ids) and all(0 <= i < 2**63 for i in ids)


def _date_ids_by_file(stored) -> list[list[int]]:
    return [pq.ParquetFile(f.removeprefix("file://")).read(["date_id"])["date_id"].to_pylist() for f in stored.inputFiles()]


def test_stored_facts_are_sorted_by_date_within_files(spark, sf0001, scratch):
    lake = Lake(spark, os.path.join(scratch, "sorted"))
    facts = warehouse.order_facts(load_source(spark, sf0001))
    for stored in (warehouse.write_order_facts(lake, facts), warehouse.load_live_facts(lake, facts)):
        files = _date_ids_by_file(stored)
        assert len(files) > 12 and any(len(set(f)) > 1 for f in files)
        assert all(f == sorted(f) for f in files)


def test_extracts_keep_blank_and_missing_text_apart(spark, scratch):
    rows = [(1, ""), (2, None), (3, " pending"), (None, "x")]
    path = drops.write_csv_drop(spark.createDataFrame(rows, "n int, status string"), os.path.join(scratch, "extract"))
    back = drops.csv_reader(spark.read).schema("n int, status string").csv(path)
    assert {tuple(r) for r in back.collect()} == set(rows)


class _Stopped(Exception):
    pass


def _stop_before_publishing(lake, monkeypatch):
    """Make the lake fail once a write's data is stored but not yet listed."""
    replace = Lake.replace

    def stop(self, df, name, **options):
        if name.endswith("/_parts"):
            raise _Stopped
        return replace(self, df, name, **options)

    monkeypatch.setattr(Lake, "replace", stop)


def test_parts_change_together_or_not_at_all(spark, scratch, monkeypatch):
    lake = Lake(spark, os.path.join(scratch, "parts"))

    def table(*rows):
        return spark.createDataFrame(list(rows), "n int, month string")

    def stored():
        return sorted(tuple(r) for r in lake.read_parts("t").collect())

    lake.replace_parts(table((1, "2024-01"), (2, "2024-02"), (3, "2024-03")), "t", "month")
    with monkeypatch.context() as patch:
        _stop_before_publishing(lake, patch)
        with pytest.raises(_Stopped):
            lake.replace_parts(table((9, "2024-01")), "t", "month", ["2024-01", "2024-02"])
    assert stored() == [(1, "2024-01"), (2, "2024-02"), (3, "2024-03")]
    lake.replace_parts(table((9, "2024-01")), "t", "month", ["2024-01", "2024-02"])
    assert stored() == [(3, "2024-03"), (9, "2024-01")]
    lake.replace_parts(table(), "t", "month", ["2024-01", "2024-03"])
    assert stored() == [] and lake.read_parts("t").columns == ["n", "month"]


def test_fact_refresh_survives_a_stop_and_an_emptied_month(spark, sf0001, scratch, monkeypatch):
    lake = Lake(spark, os.path.join(scratch, "refresh"))
    src = load_source(spark, sf0001)
    before = warehouse.load_live_facts(lake, warehouse.order_facts(src))
    first, other = [r[0] for r in before.select("period").distinct().orderBy("period").limit(2).collect()]
    untouched = {f for f in before.inputFiles() if f"period={first}" not in f and f"period={other}" not in f}
    moved = F.date_format("order_date", "yyyy-MM") == first
    headers = src.order_headers.withColumn("last_modified_date", F.when(moved, F.lit("2031-01-01").cast("timestamp_ntz")).otherwise(F.col("last_modified_date")))
    headers = headers.withColumn("order_date", F.when(moved, F.lit(f"{other}-15").cast(headers.schema["order_date"].dataType)).otherwise(F.col("order_date")))
    changed = dataclasses.replace(src, order_headers=headers)
    with monkeypatch.context() as patch:
        _stop_before_publishing(lake, patch)
        with pytest.raises(_Stopped):
            warehouse.refresh_order_facts(lake, changed, "2030-01-01 00:00:00")
    assert lake.read_parts("order_facts_live").count() == before.count()
    after = warehouse.refresh_order_facts(lake, changed, "2030-01-01 00:00:00")
    assert after.where(F.col("period") == first).isEmpty()
    assert untouched < set(after.inputFiles())
    want = warehouse.order_facts(changed)
    got = after.select(*want.columns)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_streamed_run_events_add_to_the_log_without_rewriting_it(spark, scratch):
    lake = Lake(spark, os.path.join(scratch, "events"))
    landing, progress = lake.path("landing"), lake.path("_progress")

    def land(kind, status, hour):
        row = (7, "r", "load", "copy", 1, kind, status, 5, 0, None, dt.datetime(2025, 1, 1, hour))
        ingest.run_event_rows(spark, [row]).write.mode("append").parquet(landing)

    land("end", "SUCCESS", 2)
    assert run_log.stream_execution_log(spark, landing, lake, progress).isEmpty()
    stored = set(lake.read_batches("etl_execution_log_state").inputFiles())
    land("start", "STARTED", 1)
    log = run_log.stream_execution_log(spark, landing, lake, progress).collect()
    assert [(r["execution_id"], r["status"], r["rows_processed"]) for r in log] == [(7, "SUCCESS", 5)]
    assert stored < set(lake.read_batches("etl_execution_log_state").inputFiles())


def test_configured_run_reads_the_files_its_sources_name(spark, sf0001, scratch):
    root = os.path.join(scratch, "arrivals")
    config, watermarks = (read_table(spark, sf0001, t) for t in ("source_config", "watermarks"))
    for name, folder in (("order_files", "landing/orders"), ("customer_files", "landing")):
        for file_name, rows in read_table(spark, sf0001, name).toPandas().groupby("file_name"):
            path = os.path.join(root, folder, file_name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            rows.drop(columns="file_name").to_csv(path, index=False)

    lake = Lake(spark, os.path.join(scratch, "arrivals-lake"))

    def run(**options):
        tables = ingest.configured_drops(config, jobs.SOURCE_DROPS, root, **options)
        out = ingest.ingest_sources(lake, config, watermarks, tables, jobs.SOURCE_DROPS, as_of="2025-01-01 00:00:00")
        return tables, {r["source_id"]: r for r in out.collect()}

    _, results = run()
    given = {t: read_table(spark, sf0001, t) for t in ("order_files", "product_files", "customer_files")}
    bookmark = ingest.stored_bookmark(watermarks, 1, "last_modified_date")
    assert results[1]["rows_read"] == ingest.changed_after(given["order_files"], "last_modified_date", bookmark).count() > 0
    assert results[2]["rows_read"] == ingest.latest_snapshot(given["customer_files"]).count() > 0
    assert results[3]["rows_read"] == 0  # no product file has arrived

    day = "2024-10-02"
    tables, results = run(run_date=day)
    assert tables["order_files"].count() == given["order_files"].where(F.col("file_name").contains(day)).count() > 0
    # That day brought no customers, so the last snapshot stays.
    assert results[2]["rows_read"] == 0
    assert lake.read("bronze_crm_customers").count() == ingest.latest_snapshot(given["customer_files"]).count()
