"""The execution log of ingestion activity runs, folded from start and end events.

Runs are logged as append-only events (a start, later an end); the log is a
view over them. Starts and ends are each reduced per run with a mergeable
aggregate (earliest start, latest end), so the same fold works on a whole
table and, batch by batch, on a stream of events arriving in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _kind(name: str):
    return F.lower(F.trim(F.col("event_type"))) == name


def run_parts(events: DataFrame) -> DataFrame:
    """Per run: its earliest start and its latest end, each as a struct (NULL when absent).

    The result is itself foldable: ``run_parts(union of two results)`` of
    earlier parts and new events gives the parts of all events together.
    """
    start = F.struct(
        F.col("event_time").alias("t"), "pipeline_run_id", "pipeline_name", "activity_name", "source_id"
    )
    end = F.struct(
        F.col("event_time").alias("t"), F.upper(F.trim("status")).alias("status"), "rows_processed",
        "rows_failed", "error_message",
    )
    return events.groupBy("execution_id").agg(
        F.min(F.when(_kind("start"), start)).alias("start"),
        F.max(F.when(_kind("end"), end)).alias("end"),
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """Fold several ``run_parts`` results (for example stored state and a new batch)."""
    return parts.groupBy("execution_id").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def log_from_parts(parts: DataFrame) -> DataFrame:
    """One log row per run with a start event.

    Identity and start time come from the start; status, completion time,
    counts and error from the latest end. A run without an end is STARTED with
    zero counts; an end without a start yields no row.
    """
    has_end = F.col("end").isNotNull()
    return parts.where(F.col("start").isNotNull()).select(
        "execution_id",
        F.col("start.pipeline_run_id").alias("pipeline_run_id"),
        F.col("start.pipeline_name").alias("pipeline_name"),
        F.col("start.activity_name").alias("activity_name"),
        F.col("start.source_id").alias("source_id"),
        F.when(has_end, F.col("end.status")).otherwise(F.lit("STARTED")).alias("status"),
        F.col("start.t").alias("execution_date"),
        F.col("end.t").alias("completion_date"),
        F.when(has_end, F.col("end.rows_processed")).otherwise(F.lit(0)).cast("bigint").alias("rows_processed"),
        F.when(has_end, F.col("end.rows_failed")).otherwise(F.lit(0)).cast("bigint").alias("rows_failed"),
        F.col("end.error_message").alias("error_message"),
    )


def execution_log(events: DataFrame) -> DataFrame:
    """The execution log over a table of run events."""
    return log_from_parts(run_parts(events))


def run_status_summary(log: DataFrame) -> DataFrame:
    """Runs and summed row counts per source (NULL is its own group) and final status."""
    return log.groupBy("source_id", "status").agg(
        F.count(F.lit(1)).alias("num_runs"),
        F.coalesce(F.sum("rows_processed"), F.lit(0)).cast("bigint").alias("rows_processed"),
        F.coalesce(F.sum("rows_failed"), F.lit(0)).cast("bigint").alias("rows_failed"),
    )
