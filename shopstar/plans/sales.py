"""Sales over the whole business: a cube with all subtotals, products bought together, persons instead of accounts, both channels."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions import key_year_month, normalize_key
from shopstar.operators.spread import spread
from shopstar.plans.warehouse import Star, date_key
from shopstar.sources.lake import use_checkpoint_dir
from shopstar.sources.tables import Source

MONEY = "decimal(18,2)"

# ------------------------------------------------------------------ cube

#: The dimensions of an order line, apart from its customer's country.
LINE_DIMENSIONS = ("period", "order_status", "category_id")
_AMOUNTS = ("num_lines", "units", "revenue")
_TOTALS = ("num_lines", "num_orders", "num_customers", "units", "revenue")


def _groupings(countries: tuple[bool, ...] = (True, False)) -> Column:
    """Every group that a row of a month counts in, as structs; a totalled dimension is NULL. ``countries`` tells whether the country is kept.

    A period is the date key of its days with zeros for the day, and for the month if it is a year.
    """
    month = F.col("period")
    levels = product((F.lit(None).cast("int"), month - month % 10000, month), (True, False), countries, (True, False))
    return F.explode(F.array(*[
        F.struct(period.alias("period"), *[
            F.when(F.lit(kept), F.col(name)).alias(name) for name, kept in (("category_id", category), ("country", country), ("order_status", status))
        ]) for period, category, country, status in levels
    ])).alias("cell")


#: Rows whose cells are told apart in one task; each is in 12 groups of its country, or in 24.
CELLS_PER_TASK = 100_000


def _order_lines(facts: DataFrame) -> DataFrame:
    """Lines added up per order and category, and whether the order has one header (``once``) and is counted at this row (``first``)."""
    head, order = ("customer_id", "period", "order_status"), Window.partitionBy("order_id")
    date = F.coalesce("date_id", F.raise_error(F.lit("An order line has no date")))
    sold = facts.withColumn("period", date - date % 100).groupBy("order_id", *head, "category_id").agg(
        F.count(F.lit(1)).alias("num_lines"), F.sum("quantity").alias("units"), F.sum("total_amount").cast(MONEY).alias("revenue")
    )
    sold = sold.withColumn("once", F.min(F.struct(*head)).over(order) == F.max(F.struct(*head)).over(order))
    return sold.withColumn("first", F.col("once") & (F.col("category_id") == F.min("category_id").over(order)))


def _country_cells(sold: DataFrame, customers: DataFrame, rows: int) -> DataFrame:
    """Customers in every group that keeps the country; in the finest groups also amounts and orders.

    What a customer bought is added up for each month, status and category before it
    is brought together, so a customer with many orders takes no more than these.
    A customer stored with several countries counts in each; ``home`` marks one of them.
    """
    bought = spread(sold.drop("order_id"), rows, "customer_id", *LINE_DIMENSIONS).groupBy("customer_id", *LINE_DIMENSIONS).agg(
        *[F.sum(m).cast(MONEY if m == "revenue" else "bigint").alias(m) for m in _AMOUNTS],
        F.count_if("once").alias("orders_in_category"), F.count_if("first").alias("orders"),
    )
    homes = spread(customers.select("customer_id", "country"), rows, "customer_id", per_task=CELLS_PER_TASK)
    homes = homes.withColumn("home", F.col("country") == F.min("country").over(Window.partitionBy("customer_id")))
    cells = spread(bought, rows, "customer_id", per_task=CELLS_PER_TASK).join(homes, "customer_id").select("*", _groupings(countries=(True,)))
    finest = (F.col("cell.period") % 10000 != 0) & F.col("cell.category_id").isNotNull() & F.col("cell.order_status").isNotNull()
    each = cells.groupBy("customer_id", "home", "cell").agg(
        *[F.sum(F.when(finest, F.col(m))).alias(m) for m in _AMOUNTS],
        *[F.max(F.when(finest, F.col(m))).alias(m) for m in ("orders_in_category", "orders")],
    )
    measures = (*_AMOUNTS, "orders_in_category", "orders")
    return each.groupBy("home", "cell").agg(*[F.sum(m).alias(m) for m in measures], F.count(F.lit(1)).alias("num_customers"))


def sales_cube(star: Star) -> DataFrame:
    """Sales for every combination of period, category, country and status, with all subtotals.

    Lines are added up per order and category, then per customer, month, status and
    category. From there, amounts and orders are added up cell by cell, as an order has
    one month, country and status, and customers once for their country. Only orders
    with several (repeated headers) are counted from their distinct cells. So no copy of
    the fact is made for the 24 groupings. Steps that hold orders or customers in memory
    get tasks of a bounded number of rows, so they don't spill.
    """
    use_checkpoint_dir(star.order_facts.sparkSession)
    sold = _order_lines(star.order_facts).checkpoint()
    rows, repeated = sold.agg(F.count(F.lit(1)), F.count_if(~F.col("once"))).first()

    cells = _country_cells(sold, star.customer_dim, rows).checkpoint()
    counts_once = F.col("home") | F.col("cell.country").isNotNull()
    orders = F.when(F.col("cell.category_id").isNull(), F.col("orders")).otherwise(F.col("orders_in_category"))
    finest = cells.where("num_lines is not null").select("cell.*", "home", *_AMOUNTS, "orders_in_category", "orders")
    anywhere = F.col("cell").withField("country", F.lit(None).cast("string"))
    found = [
        finest.select(_groupings(), "home", *_AMOUNTS, "orders_in_category", "orders").select("cell", *_AMOUNTS, F.when(counts_once, orders).alias("num_orders")),
        cells.select("cell", "num_customers"),
        cells.where("home").select(anywhere.alias("cell"), "num_customers"),
    ]
    if repeated:
        several = sold.where(~F.col("once")).join(star.customer_dim.select("customer_id", "country"), "customer_id")
        several = spread(several, repeated, "order_id", per_task=CELLS_PER_TASK).select("order_id", _groupings()).distinct()
        found.append(several.select("cell", F.lit(1).alias("num_orders")))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    cube = every.groupBy("cell").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(MONEY if m == "revenue" else "bigint").alias(m) for m in _TOTALS])
    period = F.col("cell.period")
    return cube.select(
        (period / 10000).cast("int").alias("year"), F.when(period % 10000 != 0, key_year_month(period)).alias("year_month"),
        "cell.category_id", "cell.country", "cell.order_status", *_TOTALS,
    )


# --------------------------------------------------------------- baskets

#: Products of an order that are paired in one task; a larger order is dealt into pairs of such blocks.
MAX_BASKET = 500


def products_bought_together(facts: DataFrame, max_basket: int = MAX_BASKET) -> DataFrame:
    """Each pair of products that share an order, with their orders and how much more often than chance they meet.

    ``lift`` is the share of orders with both over the product of the shares with each.
    Pairs are counted in the tasks that make them, so what is exchanged grows with
    the number of different pairs, and a task pairs a bounded number of products sold.
    No pair is left out.
    """
    use_checkpoint_dir(facts.sparkSession)
    sales = facts.select("order_id", "product_id").distinct().checkpoint()
    rows = sales.count()
    baskets = sales.where("order_id is not null and product_id is not null")
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    dealt = baskets.withColumn("blocks", F.ceil(size / max_basket).cast("int")).withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # The lower product meets the higher one where both their blocks are named: exactly once.
    low = dealt.select("order_id", F.col("product_id").alias("product_a"), F.col("block").alias("block_a"), other.alias("block_b"))
    high = dealt.select("order_id", F.col("product_id").alias("product_b"), other.alias("block_a"), F.col("block").alias("block_b"))
    meeting = ["order_id", "block_a", "block_b"]
    pairs = spread(low, rows, *meeting).join(spread(high, rows, *meeting), meeting).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    every = sales.agg(F.count_distinct("order_id").alias("every"))
    found = pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
    found = found.join(sold.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
    lift = F.col("orders_together").cast("double") * F.col("every") / F.col("orders_a") / F.col("orders_b")
    return found.crossJoin(F.broadcast(every)).select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# --------------------------------------------------------------- persons

def surviving_accounts(customers: DataFrame) -> DataFrame:
    """Every account beside the one that stands for its person: ``customer_id``, ``survivor_id``, ``email_key``, ``registration_date``.

    Accounts with one email, trimmed and lower-cased, are one person; without an
    email an account is a person of its own. The account registered first survives
    (ties: the lower id), and ``registration_date`` is that account's.
    """
    email = F.coalesce(normalize_key("email"), F.lit("")).alias("email_key")
    accounts = customers.select("customer_id", "registration_date", email)
    own = accounts.where("email_key = ''").select("customer_id", F.col("customer_id").alias("survivor_id"), "email_key", "registration_date")
    named = accounts.where("email_key != ''")
    first = named.groupBy("email_key").agg(F.min(F.struct("registration_date", "customer_id")).alias("first"))
    merged = named.select("customer_id", "email_key").join(first, "email_key").select(
        "customer_id", F.col("first.customer_id").alias("survivor_id"), "email_key", F.col("first.registration_date").alias("registration_date")
    )
    return merged.unionByName(own)


def merged_customers(accounts: DataFrame, facts: DataFrame) -> DataFrame:
    """Accounts, orders and lifetime value per person, from ``surviving_accounts`` and the fact.

    An order belongs to one account, so what accounts bought is added up for each
    before it meets the accounts; an account with many orders is one row there.
    """
    orders = facts.groupBy("customer_id", "order_id").agg(F.sum("total_amount").alias("value"))
    bought = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value"))
    return accounts.join(bought, "customer_id", "left").groupBy(F.col("survivor_id").alias("customer_id"), "email_key", "registration_date").agg(
        F.count(F.lit(1)).alias("num_accounts"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("num_orders"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("lifetime_value"),
    )


# -------------------------------------------------------------- channels

CHANNEL_COLUMNS = (
    "sales_channel", "line_id", "order_id", "customer_id", "product_id", "category_id", "date_id",
    "quantity", "unit_price", "total_amount", "order_status",
)


def checked_web_orders(web_orders: DataFrame, src: Source) -> DataFrame:
    """Web orders in the order-entry shape as fact lines, with the ``reason`` why one can't be (else NULL).

    The fact demands a customer, a product and that product's category; the first
    of them that is missing is the reason.
    """
    customers = src.customers.select("customer_id").distinct().withColumn("has_customer", F.lit(True))
    categories = src.categories.select("category_id").distinct().withColumn("has_category", F.lit(True))
    products = src.products.select("product_id", "category_id").join(categories, "category_id", "left").withColumn("has_product", F.lit(True))
    lines = web_orders.join(customers, "customer_id", "left").join(products, "product_id", "left")
    reason = (
        F.when(F.col("has_customer").isNull(), "missing_customer")
        .when(F.col("has_product").isNull(), "missing_product")
        .when(F.col("has_category").isNull(), "missing_category")
    )
    return lines.select(
        F.lit("web_drop").alias("sales_channel"), F.col("order_item_id").alias("line_id"), "order_id", "customer_id", "product_id", "category_id",
        date_key("order_date").alias("date_id"), "quantity", "unit_price", F.col("item_total").alias("total_amount"), "order_status", reason.alias("reason"),
    )


def all_channel_facts(facts: DataFrame, checked_web: DataFrame) -> DataFrame:
    """The order-entry fact and the web orders that qualify, one row per line; nothing is merged across channels."""
    entry = facts.withColumnRenamed("order_fact_id", "line_id").withColumn("sales_channel", F.lit("order_entry"))
    return entry.select(*CHANNEL_COLUMNS).unionByName(checked_web.where("reason is null").select(*CHANNEL_COLUMNS))
