"""The execution log, maintained continuously from a stream of run events.

Each micro-batch is reduced to the earliest start and the latest end it holds
of each run, and these are stored under the batch's id. They are the state of
the log: folded together, they give the same log in whatever order and batches
the events came, and an end that arrives before its start waits there for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar import schemas
from shopstar.plans import runlog
from shopstar.sources.lake import Lake

#: Batches after which the stored state is merged into a new base.
COMPACT_AFTER = 16


def stream_execution_log(spark: SparkSession, events_dir: str, lake: Lake, checkpoint: str,
                         name: str = "etl_execution_log_state", files_per_batch: int = 16) -> DataFrame:
    """Add newly arrived run events to the stored state of the execution log; return the log."""
    events = (
        spark.readStream.schema(schemas.RUN_EVENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(events_dir)
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        lake.append(runlog.run_parts(batch), name, f"{batch_id:08d}")

    query = (
        events.writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = runlog.run_parts(spark.createDataFrame([], schemas.RUN_EVENTS)).schema
    lake.compact(name, runlog.merge_parts, state, COMPACT_AFTER)
    return runlog.log_from_parts(runlog.merge_parts(lake.read_merged(name, state)))


__all__ = ["stream_execution_log"]
