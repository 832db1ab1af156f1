"""The order book: how many web orders stand in each status at the end of every day, and their value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.functions import file_drop_date
from shopstar.operators.latest import latest_per_key


def daily_order_book(checked: DataFrame) -> DataFrame:
    """Orders and their value per calendar day and status, from every version in the checked order drops.

    An order counts from the day of its first valid version on, each day as it stood at
    that day's end, however late the file with the change came. Days run from the first
    to the last drop date; a status without orders has no row.

    A version enters its status on one day and leaves it on the day of the next one. Only
    these entries and exits are added up, so no order is repeated for every day it stands.
    """
    versions = checked.where("is_valid").select(
        "order_id", F.to_date("last_modified_date").alias("day"), "last_modified_date",
        file_drop_date("file_name").alias("drop_date"), "order_status", "order_amount",
    )
    day_ends = latest_per_key(versions, ["order_id", "day"], ["last_modified_date", "drop_date", "order_status", "order_amount"])
    stays = day_ends.withColumn("left_on", F.lead("day").over(Window.partitionBy("order_id").orderBy("day")))
    entry = F.struct(F.col("day").alias("calendar_date"), F.lit(1).alias("orders"), F.col("order_amount").alias("value"))
    leave = F.struct(F.col("left_on").alias("calendar_date"), F.lit(-1).alias("orders"), (-F.col("order_amount")).alias("value"))
    moves = stays.select("order_status", F.inline(F.array(entry, leave))).where("calendar_date is not null")

    dropped = checked.select(file_drop_date("file_name").alias("drop_date")).agg(F.min("drop_date").alias("first"), F.max("drop_date").alias("last"))
    days = dropped.select(F.explode(F.sequence("first", "last")).alias("calendar_date"))
    statuses = F.explode(F.array(*[F.lit(s) for s in schemas.ORDER_STATUSES])).alias("order_status")
    reported = days.select(statuses, "calendar_date", F.lit(0).alias("orders"), F.lit(0).cast("decimal(12,2)").alias("value"), F.lit(True).alias("reported"))

    # From here on there is one row for each day and status.
    changes = moves.withColumn("reported", F.lit(False)).unionByName(reported).groupBy("order_status", "calendar_date").agg(
        F.sum("orders").alias("orders"), F.sum("value").alias("value"), F.max("reported").alias("reported")
    )
    so_far = Window.partitionBy("order_status").orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, 0)
    book = changes.select(
        "calendar_date", "order_status", F.sum("orders").over(so_far).alias("num_orders"),
        F.sum("value").over(so_far).cast("decimal(18,2)").alias("order_value"), "reported",
    )
    return book.where("reported and num_orders > 0").drop("reported")
