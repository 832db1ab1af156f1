"""Source integrity checks before a warehouse load and reconciliation after it.

Checks return offending rows or one verdict row per check. A failed check
never stops later steps; callers decide.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.functions import format_money, normalize_key
from shopstar.operators import checks
from shopstar.plans.warehouse import Star, order_facts
from shopstar.sources.tables import Source

MONEY = "decimal(18,2)"
TOLERANCE = Decimal("0.01")


def _first_column(src: Source, table: str) -> str:
    return schemas.SOURCE_SCHEMAS[table].fields[0].name


def table_row_counts(src: Source) -> DataFrame:
    """Row count of each source table, repeated rows included."""
    return checks.union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in src.tables().items()
    ])


def orphan_orders(src: Source) -> DataFrame:
    """Orders whose customer does not exist (a NULL customer counts as missing)."""
    return checks.unmatched(src.order_headers, "customer_id", src.customers, "customer_id").select(
        "order_id", "customer_id", F.lit("ORPHANED - Customer does not exist").alias("issue")
    )


def orphan_order_items(src: Source) -> DataFrame:
    """Lines whose order or product does not exist; the missing order wins when both are.

    Each line is looked up once in the distinct order ids and once in the
    distinct product ids, so a line yields at most one row.
    """
    orders = src.order_headers.select("order_id").distinct().withColumn("has_order", F.lit(True))
    products = src.products.select("product_id").distinct().withColumn("has_product", F.lit(True))
    looked_up = (
        src.order_items.select("order_item_id", "order_id", "product_id")
        .join(orders, "order_id", "left")
        .join(products, "product_id", "left")
    )
    issue = (
        F.when(F.col("has_order").isNull(), "ORPHANED - Order does not exist")
        .when(F.col("has_product").isNull(), "ORPHANED - Product does not exist")
    )
    return looked_up.select("order_item_id", issue.alias("issue")).where(F.col("issue").isNotNull())


def orphan_products(src: Source) -> DataFrame:
    """Products whose category does not exist (a NULL category counts as missing)."""
    return checks.unmatched(src.products, "category_id", src.categories, "category_id").select(
        "product_id", "product_name", "category_id"
    )


def negative_amounts(src: Source) -> DataFrame:
    """Headers with a negative total and lines with a negative total whose order exists.

    Repeats are kept; lines without an order are ignored; zero is not negative.
    """
    headers = src.order_headers.where(F.col("total_amount") < 0).select("order_id", "total_amount")
    lines = (
        src.order_items.where(F.col("item_total") < 0)
        .join(src.order_headers.select("order_id"), "order_id", "left_semi")
        .select("order_id", F.col("item_total").cast("decimal(12,2)").alias("total_amount"))
    )
    return headers.unionByName(lines)


def order_total_mismatches(src: Source, tol=TOLERANCE) -> DataFrame:
    """Orders whose header total differs from the sum of their lines by more than ``tol``.

    An order without lines has a line sum of 0. Lines are summed per order
    first (partial aggregation before the shuffle), then joined to headers.
    """
    sums = src.order_items.groupBy("order_id").agg(F.sum("item_total").alias("items_total"))
    joined = src.order_headers.select("order_id", "total_amount").join(sums, "order_id", "left")
    items_total = F.coalesce(F.col("items_total"), F.lit(0)).cast(MONEY)
    return (
        joined.select(
            "order_id",
            F.col("total_amount").alias("order_total"),
            items_total.alias("items_total"),
            (F.col("total_amount") - items_total).cast(MONEY).alias("discrepancy"),
        )
        .where(F.abs(F.col("discrepancy")) > F.lit(Decimal(str(tol))))
    )


def fact_grain_check(star: Star) -> DataFrame:
    """Order and product pairs on more than one fact row (warnings, not errors)."""
    repeated = checks.duplicate_keys(star.product_lines, ["order_id", "product_id"])
    return repeated.join(star.product_dim.select("product_id"), "product_id", "left_semi").select(
        "order_id", "product_id", F.col("row_count").alias("line_count")
    )


def not_null_violations(src: Source) -> DataFrame:
    """NULL counts of the columns the source schema declares required."""
    tables = src.tables()
    return checks.union_all([
        checks.null_counts(tables[t], t, cols) for t, cols in schemas.REQUIRED_COLUMNS.items()
    ])


def duplicate_customer_emails(src: Source) -> DataFrame:
    """Email addresses shared by several customers, ignoring case and surrounding white space."""
    keyed = src.customers.where(F.col("email").isNotNull()).select(
        normalize_key("email").alias("email_key"), "customer_id"
    )
    # Most emails are unique: only the ids of shared ones are gathered.
    shared = checks.duplicate_keys(keyed, ["email_key"]).select("email_key")
    return keyed.join(shared, "email_key", "left_semi").groupBy("email_key").agg(
        F.count(F.lit(1)).alias("num_customers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids")
    )


def duplicate_key_values(tables: dict[str, DataFrame]) -> DataFrame:
    """For each declared unique column with repeated values: how many values, and how many rows hold them."""
    return checks.union_all([
        checks.duplicate_keys(tables[t].where(F.col(c).isNotNull()), [c])
        .agg(F.count(F.lit(1)).alias("repeated_values"), F.sum("row_count").alias("rows"))
        .where("repeated_values > 0")
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "repeated_values", "rows")
        for t, c in schemas.UNIQUE_COLUMNS
    ])


def facts_without_dimension(star: Star) -> DataFrame:
    """Fact rows per dimension whose key has no row there; a day outside the calendar counts as well."""
    dimensions = {
        "date_id": star.date_dim, "category_id": star.category_dim, "product_id": star.product_dim, "customer_id": star.customer_dim,
    }
    # One row per key value is joined instead of every fact row, so a hot key weighs no more than others.
    return checks.union_all([
        checks.unmatched(star.order_facts.groupBy(key).agg(F.count(F.lit(1)).alias("n")), key, dimension, key)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("fact_rows"))
        .select(F.lit(key).alias("key_column"), "fact_rows")
        for key, dimension in dimensions.items()
    ])


def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row that shares a value declared unique with another row of its table, and how many rows do.

    Text is compared without case and surrounding white space, and NULL equals NULL.
    Counting comes first, so only values that repeat are looked up in the rows again.
    """
    found = []
    for table, columns in schemas.UNIQUE_KEYS:
        rows = tables[table]
        text = {f.name for f in rows.schema.fields if f.dataType.typeName() == "string"}
        # As parts of one value, two NULLs are equal in the join as well.
        key = F.struct(*[(normalize_key(c) if c in text else F.col(c)).alias(c) for c in columns]).alias("key")
        keyed = rows.select(key, F.col(rows.columns[0]).cast("bigint").alias("row_id"))
        repeated = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("num_rows")).where("num_rows > 1")
        found.append(keyed.join(repeated, "key").select(
            F.lit(table).alias("table_name"), F.lit(", ".join(columns)).alias("key_columns"), "row_id", "num_rows"
        ))
    return checks.union_all(found)


def star_constraint_violations(star: Star) -> DataFrame:
    """Every row of the stored star beside each constraint that it breaks; NULL passes.

    Distinct key values are looked up in the dimensions, and only the missing ones
    in the facts, so the facts are scanned but not shuffled for it.
    """
    found = []
    for name, table, column, dimension in schemas.STAR_FOREIGN_KEYS:
        rows, parent = getattr(star, table), getattr(star, dimension)
        lost = checks.missing_parents(rows.select(column).distinct(), column, parent, column)
        found.append(rows.join(lost, column, "left_semi").select(F.col(rows.columns[0]).alias("id"), F.array(F.lit(name)).alias("broken"), F.lit(table).alias("table_name")))
    for table in dict.fromkeys(t for _, t, _ in schemas.STAR_RULES):
        rows = getattr(star, table)
        broken = F.array_compact(F.array(*[F.when(~F.expr(rule), F.lit(name)) for name, t, rule in schemas.STAR_RULES if t == table]))
        found.append(rows.select(F.col(rows.columns[0]).alias("id"), broken.alias("broken"), F.lit(table).alias("table_name")))
    return checks.union_all(found).select("table_name", F.col("id").cast("bigint").alias("row_id"), F.explode("broken").alias("constraint_name"))


def foreign_key_violations(src: Source) -> DataFrame:
    """Non-NULL references that point at no parent row, for every declared foreign key."""
    tables = src.tables()
    frames = []
    for child, col, parent, parent_col in schemas.FOREIGN_KEYS:
        row_id = _first_column(src, child)
        bad = checks.missing_parents(tables[child], col, tables[parent], parent_col)
        frames.append(bad.select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(row_id).cast("bigint").alias("row_id"), F.col(col).cast("bigint").alias("missing_value"),
        ))
    return checks.union_all(frames)


def rule_violations(src: Source) -> DataFrame:
    """One row per row and broken value rule; a NULL value passes."""
    tables = src.tables()
    return checks.union_all([
        checks.rule_breaks(tables[t], predicate).select(
            F.lit(t).alias("table_name"), F.col(_first_column(src, t)).cast("bigint").alias("row_id"),
            F.lit(name).alias("rule"),
        )
        for t, name, predicate in schemas.VALUE_RULES
    ])


def type_violations(src: Source) -> DataFrame:
    """Text longer than its declared width, in characters; NULL passes."""
    tables = src.tables()
    return checks.union_all([
        checks.too_long(tables[t], c, w).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.col(_first_column(src, t)).cast("bigint").alias("row_id"), "length",
        )
        for t, c, w in schemas.TEXT_WIDTHS
    ])


def verify_source_integrity(src: Source) -> DataFrame:
    """Offending-row counts of the five pre-load checks, in one job."""
    found = [
        ("orphan_orders", orphan_orders(src)),
        ("orphan_order_items", orphan_order_items(src)),
        ("orphan_products", orphan_products(src)),
        ("negative_amounts", negative_amounts(src)),
        ("order_total_mismatches", order_total_mismatches(src)),
    ]
    counts = checks.union_all([
        df.agg(F.count(F.lit(1)).alias("findings")).select(F.lit(name).alias("check_name"), "findings")
        for name, df in found
    ])
    return counts.withColumn("passed", F.col("findings") == 0)


def reconcile_warehouse(src: Source, facts: DataFrame | None = None, tol=TOLERANCE) -> DataFrame:
    """Fact against source: row count, revenue and line measures, with a verdict each.

    Revenue compares header totals with fact line totals; measures compares
    quantity times price with line totals over the fact, so row errors can
    cancel. A NULL value (empty table) fails its check.
    """
    facts = order_facts(src) if facts is None else facts
    t = F.lit(Decimal(str(tol)))
    src_counts = src.order_items.agg(F.count(F.lit(1)).alias("source_lines"))
    src_revenue = src.order_headers.agg(F.sum("total_amount").alias("header_revenue"))
    fact_aggs = facts.agg(
        F.count(F.lit(1)).alias("fact_lines"),
        F.sum("total_amount").alias("fact_revenue"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("fact_measure"),
    )
    row = src_counts.crossJoin(src_revenue).crossJoin(fact_aggs)

    def check(name, s, w, passed):
        return row.select(
            F.lit(name).alias("check_name"), s.cast(MONEY).alias("source_value"),
            w.cast(MONEY).alias("warehouse_value"), F.coalesce(passed, F.lit(False)).alias("passed"),
        )

    return checks.union_all([
        check("fact_count", F.col("source_lines"), F.col("fact_lines"), F.col("source_lines") == F.col("fact_lines")),
        check("revenue", F.col("header_revenue"), F.col("fact_revenue"),
              F.abs(F.col("header_revenue") - F.col("fact_revenue")) < t),
        check("measures", F.col("fact_measure"), F.col("fact_revenue"),
              F.abs(F.col("fact_measure") - F.col("fact_revenue")) < t),
    ])


def formatted_reconciliation(reconciled: DataFrame) -> DataFrame:
    """The reconciliation as readable text: plain counts, money as 1,234,567.80, PASS or FAIL."""
    is_count = F.col("check_name") == "fact_count"

    def text(c):
        return F.when(is_count, F.col(c).cast("bigint").cast("string")).otherwise(format_money(c))

    return reconciled.select(
        "check_name",
        text("source_value").alias("source_text"),
        text("warehouse_value").alias("warehouse_text"),
        F.when(F.col("passed"), "PASS").otherwise("FAIL").alias("verdict"),
    )

