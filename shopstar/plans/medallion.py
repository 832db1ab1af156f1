"""Raw drops to gold, end to end: bronze, silver, conformed source, star.

1. Bronze: the configured load run (FULL snapshot, INCREMENTAL changes after
   each bookmark), with quarantine, quality log, run events and bookmarks. An
   empty lake loads everything; later runs go on from the stored bookmarks.
2. Silver: the newest valid version of every order and product of the batches
   just loaded, merged into the previous silver versions; customers conformed
   from the latest snapshot.
3. Conformed source: one-product CSV orders split into headers and lines,
   products given the id of their category in the category table (matched by
   trimmed, lower-cased name), customers in the order-entry shape. A customer
   known only from orders gets a placeholder row.
4. Gold: the star built from the conformed source. Orders that cannot enter it
   are stored with the reason, and the star is reconciled with all others.

Every step writes new table versions, so a rerun replaces rather than appends.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.plans import ingest, quality, warehouse
from shopstar.sources.lake import Lake
from shopstar.sources.tables import Source


def category_ids_by_name(categories: DataFrame) -> DataFrame:
    """``_cat, category_id``: each normalized category name with its lowest id."""
    return (
        categories.where(F.col("category_id").isNotNull())
        .groupBy(ingest.category_name_key("category_name").alias("_cat"))
        .agg(F.min("category_id").alias("category_id"))
    )


def conformed_products(silver_products: DataFrame, categories: DataFrame) -> DataFrame:
    """Silver products in the order-entry shape, linked to the category table."""
    return (
        silver_products.withColumn("_cat", ingest.category_name_key("category"))
        .join(category_ids_by_name(categories), "_cat", "left")
        .select(
            "product_id", "product_name", "category_id", "unit_price", "stock_quantity",
            F.col("updated_at").alias("updated_date"),
        )
    )


def with_placeholders(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """``customers`` and a row named Unknown for each further customer that ``headers`` name."""
    known = customers.select("customer_id")
    others = headers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().join(known, "customer_id", "left_anti")
    named = others.withColumns({"first_name": F.lit("Unknown"), "last_name": F.lit("Unknown")})
    return customers.unionByName(named, allowMissingColumns=True)


def left_out_orders(src: Source, facts: DataFrame) -> DataFrame:
    """``order_item_id, order_id, reason`` of the lines that are not in the fact."""
    products = src.products.select("product_id", F.col("category_id").isNotNull().alias("has_category"))
    lines = src.order_items.join(facts.select(F.col("order_fact_id").alias("order_item_id")), "order_item_id", "left_anti")
    reason = (
        F.when(F.col("customer_id").isNull(), "no customer")
        .when(F.col("has_category").isNull(), "unknown product")
        .otherwise("product without a known category")
    )
    headers = src.order_headers.select("order_id", "customer_id")
    return lines.join(headers, "order_id").join(products, "product_id", "left").select("order_item_id", "order_id", reason.alias("reason"))


def conformed_source(silver_orders: DataFrame, silver_products: DataFrame, snapshot: DataFrame,
                     categories: DataFrame) -> Source:
    orders = ingest.conform_csv_orders(silver_orders)
    customers = with_placeholders(ingest.conform_csv_customers(snapshot), orders)
    return Source(
        categories=categories,
        products=conformed_products(silver_products, categories),
        customers=customers,
        order_headers=orders.select(
            "order_id", "customer_id", "order_date", "total_amount", "order_status", "last_modified_date"
        ),
        order_items=orders.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "item_total"),
    )


def medallion_refresh(lake: Lake, config: DataFrame, watermarks: DataFrame, drop_tables: dict[str, DataFrame],
                      source_drops: Mapping[int, str], categories: DataFrame, as_of, run_id: str) -> DataFrame:
    """Run all four layers; one row per written gold table with its row count."""
    spark = config.sparkSession
    if lake.exists(ingest.BOOKMARKS):
        watermarks = lake.read(ingest.BOOKMARKS)
    else:
        watermarks = watermarks.withColumn("current_watermark_value", F.lit(schemas.NEVER_LOADED))
    begun = watermarks.collect()
    watermarks = spark.createDataFrame(begun, watermarks.schema)  # as they were before the load moves them
    ingest.ingest_sources(lake, config, watermarks, drop_tables, source_drops, as_of=as_of, run_id=run_id)
    sources = {source_drops[r["source_id"]]: r for r in ingest.active_sources(config).collect() if r["source_id"] in source_drops}

    def bronze(drop_table: str) -> DataFrame:
        """What this run has loaded."""
        if drop_table not in sources:
            return drop_tables[drop_table].limit(0)
        s = sources[drop_table]
        if (s["load_type"] or "").upper() == "FULL":
            return lake.read(s["table_name"])
        batch = ingest.batch_id_for(ingest.stored_bookmark(watermarks, s["source_id"], s["watermark_column"]))
        return lake.read_batches(s["table_name"]).where(F.col("batch") == batch).drop("batch")

    order_bronze = bronze("order_files")
    checked = ingest.check_order_rows(order_bronze)
    previous_orders = lake.read("silver_web_orders") if lake.exists("silver_web_orders") else None
    silver_orders = lake.replace(
        ingest.merge_latest_orders(checked.where("is_valid"), previous_orders), "silver_web_orders"
    )
    previous_products = lake.read("silver_catalog_products") if lake.exists("silver_catalog_products") else None
    silver_products = lake.replace(
        ingest.merge_latest_products(bronze("product_files"), previous_products), "silver_catalog_products"
    )
    snapshot = ingest.latest_snapshot(bronze("customer_files"))
    src = conformed_source(silver_orders, silver_products, snapshot, categories)
    conformed = lake.child("conformed")
    stored = Source(**{name: conformed.replace(df, name) for name, df in src.tables().items()})
    gold = lake.child("gold")
    counts = warehouse.build_warehouse(spark, stored, gold, as_of)
    facts = warehouse.load_star(gold).order_facts
    left_out = gold.replace(left_out_orders(stored, facts), "left_out_orders")
    entered = replace(stored, **{
        "order_headers": stored.order_headers.join(left_out, "order_id", "left_anti"),
        "order_items": stored.order_items.join(left_out, "order_item_id", "left_anti"),
    })
    gold.replace(quality.reconcile_warehouse(entered, facts), "reconciliation")
    return counts


__all__ = ["conformed_products", "conformed_source", "left_out_orders", "medallion_refresh", "with_placeholders"]
