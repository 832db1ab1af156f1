"""Web sales per day and status, kept current from the stream of order drops.

Spark's state store holds the newest valid version of every order. A newer
version takes back what the order added before and adds its own figures, so a
micro-batch yields only corrections, and its cost depends on what has arrived,
not on the orders of all time. The corrections are stored under the batch's id
and merged into the totals, which are published as a table after each batch.
A replayed batch starts from the state before it and makes the same corrections.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopstar import schemas
from shopstar.functions import file_drop_date
from shopstar.plans import ingest
from shopstar.sources.lake import Lake
from shopstar.streaming.order_drops import read_order_drop_stream

TOTALS = schemas.schema("order_date date, order_status string, num_orders bigint, units bigint, revenue decimal(18,2)")
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Each entry of the state holds this many consecutive order ids, as two to this power: a call to Python for each order would take most of the time.
_ID_BITS = 8
#: Entries of 32 ids had these columns in the other order, so Spark refuses a checkpoint that holds such entries.
_STATE = "versions array<string>, orders array<bigint>"
_CHANGE = "newest string, before string"


def _version() -> Column:
    """An order's version as text that sorts as versions do: the newest, by change time and drop date, is the greatest."""

    def number(column: Column) -> Column:
        return F.lpad(column.cast("decimal(20,0)").cast("string"), 20, "0")

    ids = [number(F.col(c).cast("decimal(20,0)") + F.lit(str(2**63)).cast("decimal(20,0)")) for c in ("customer_id", "product_id")]
    cents = [number(F.col(c) * 100) for c in ("unit_price", "order_amount")]
    times = [F.col(c).cast("string") for c in ("last_modified_date", "order_date")]
    dropped = F.coalesce(file_drop_date("file_name").cast("string"), F.lit("0000-00-00"))
    return F.concat_ws("|", times[0], dropped, *ids, times[1], number(F.col("quantity")), *cents, "order_status")


def _figures(version: str, sign: int) -> Column:
    """What a version adds to the totals, or takes back."""
    field = F.split(version, r"\|")
    return F.struct(
        F.to_date(F.left(field[4], F.lit(10))).alias("order_date"), field[8].alias("order_status"), F.lit(sign).cast("bigint").alias("num_orders"),
        (field[5].cast("bigint") * sign).alias("units"), (field[7].cast("decimal(14,0)") * sign / 100).cast("decimal(18,2)").alias("revenue"),
    )


def _keep_newest(key: tuple, arrived: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The orders that got a newer version, with it and the one before."""
    before = dict(zip(*reversed(state.get), strict=True)) if state.exists else {}
    newest = dict(before)
    for part in arrived:
        for order, version in zip(part["order_id"].tolist(), part["version"].tolist(), strict=True):
            if version > newest.get(order, ""):
                newest[order] = version
    changed = [(version, before.get(order)) for order, version in newest.items() if version != before.get(order)]
    if changed:
        state.update((list(newest.values()), list(newest)))
        yield pd.DataFrame(changed, columns=["newest", "before"])


def _add_up(totals: DataFrame) -> DataFrame:
    return totals.groupBy("order_date", "order_status").agg(
        F.sum("num_orders").alias("num_orders"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(18,2)").alias("revenue")
    ).where("num_orders != 0 or units != 0 or revenue != 0")


def daily_sales(lake: Lake, name: str = "web_daily_sales") -> DataFrame:
    """The totals as last published: orders, units and revenue per order date and status."""
    return _add_up(lake.read_merged(name, TOTALS))


def stream_daily_sales(spark: SparkSession, landing: str, lake: Lake, checkpoint: str,
                       name: str = "web_daily_sales", files_per_batch: int = 16) -> DataFrame:
    """Bring the daily sales up to date with the order drop files that have arrived; return them.

    Each order counts once, by its newest valid version. Invalid rows go to the table
    ``<name>_quarantine`` with their reasons, by a stream of its own. The order of files, batch
    boundaries, stops and restarts don't change the totals. The checkpoint holds the state
    that belongs to the stored totals, so the two are kept, moved or given up together.
    """

    def publish(changes: DataFrame, batch_id: int) -> None:
        taken_back = F.when(F.col("before").isNotNull(), _figures("before", -1))
        changed = changes.select(F.explode(F.array(_figures("newest", 1), taken_back)).alias("by")).where("by is not null").select("by.*")
        lake.append(_add_up(changed), name, f"{batch_id:08d}")
        lake.compact(name, _add_up, TOTALS)

    checked = ingest.check_order_rows(read_order_drop_stream(spark, landing, files_per_batch))
    versions = checked.where("is_valid").select(F.shiftright("order_id", _ID_BITS).alias("id_range"), "order_id", _version().alias("version"))
    changes = versions.groupBy("id_range").applyInPandasWithState(
        _keep_newest, _CHANGE, _STATE, "update", GroupStateTimeout.NoTimeout
    )
    quarantine = (
        checked.where("not is_valid").writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start(lake.path(f"{name}_quarantine"))
    )
    # Orders of all time don't fit in memory; this store keeps them on disk. A running query keeps the setting it began with.
    given = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKS_DB)
    try:
        totals = (
            changes.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", f"{checkpoint}/totals").trigger(availableNow=True).start()
        )
    finally:
        spark.conf.set(_PROVIDER, given)
    totals.awaitTermination()
    quarantine.awaitTermination()
    return daily_sales(lake, name)


__all__ = ["daily_sales", "stream_daily_sales"]
