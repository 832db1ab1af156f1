"""Declared shape of the order-entry source, the raw drops and the control tables.

Schemas, required columns, column widths, foreign keys and value rules are
kept here as data so that loaders, validators and tests share one definition.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
    "decimal(10,2)": DecimalType(10, 2),
    "decimal(12,2)": DecimalType(12, 2),
    "decimal(18,2)": DecimalType(18, 2),
}


def schema(spec: str) -> StructType:
    """A nullable schema from ``"name type, name type, ..."`` with the types above.

    Built without a Spark session, so this module imports anywhere.
    """
    fields = []
    for part in spec.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# --------------------------------------------------------------- source
CATEGORIES = schema(
    "category_id bigint, category_name string, description string, "
    "parent_category_id bigint, created_date timestamp_ntz"
)
PRODUCTS = schema(
    "product_id bigint, product_name string, category_id bigint, unit_price decimal(10,2), "
    "stock_quantity int, updated_date timestamp_ntz"
)
CUSTOMERS = schema(
    "customer_id bigint, first_name string, last_name string, email string, city string, "
    "state string, country string, registration_date date, updated_date timestamp_ntz"
)
ORDER_HEADERS = schema(
    "order_id bigint, customer_id bigint, order_date date, total_amount decimal(12,2), "
    "order_status string, last_modified_date timestamp_ntz"
)
ORDER_ITEMS = schema(
    "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
    "unit_price decimal(10,2), item_total decimal(12,2)"
)

SOURCE_SCHEMAS = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
}
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Columns the order-entry schema declares NOT NULL.
REQUIRED_COLUMNS = {
    "categories": ("category_id", "category_name"),
    "products": ("product_id", "product_name", "category_id", "unit_price", "stock_quantity", "updated_date"),
    "customers": ("customer_id", "first_name", "last_name", "email", "registration_date", "updated_date"),
    "order_headers": ("order_id", "customer_id", "order_date", "total_amount", "last_modified_date"),
    "order_items": ("order_item_id", "order_id", "product_id", "quantity", "unit_price", "item_total"),
}

# Columns whose values are declared unique, in source and control tables.
UNIQUE_COLUMNS = (
    ("categories", "category_id"),
    ("categories", "category_name"),
    ("products", "product_id"),
    ("customers", "customer_id"),
    ("order_headers", "order_id"),
    ("order_items", "order_item_id"),
    ("source_config", "source_id"),
    ("source_config", "source_name"),
    ("watermarks", "watermark_id"),
)

# Keys declared unique: (table, columns). Text is compared without case and surrounding white space.
UNIQUE_KEYS = (
    ("categories", ("category_id",)),
    ("categories", ("category_name",)),
    ("products", ("product_id",)),
    ("customers", ("customer_id",)),
    ("customers", ("email",)),
    ("order_headers", ("order_id",)),
    ("order_items", ("order_item_id",)),
    ("source_config", ("source_id",)),
    ("source_config", ("source_name",)),
    ("watermarks", ("watermark_id",)),
    ("watermarks", ("source_id", "watermark_column")),
)

# Foreign keys of the stored star: (constraint, table, column, dimension).
STAR_FOREIGN_KEYS = (
    ("fk_order_facts_product", "order_facts", "product_id", "product_dim"),
    ("fk_order_facts_customer", "order_facts", "customer_id", "customer_dim"),
    ("fk_order_facts_date", "order_facts", "date_id", "date_dim"),
    ("fk_order_facts_category", "order_facts", "category_id", "category_dim"),
    ("fk_product_dim_category", "product_dim", "category_id", "category_dim"),
)

# CHECK rules of the stored star: (constraint, table, SQL predicate). A NULL value passes.
STAR_RULES = (
    ("ck_order_facts_quantity", "order_facts", "quantity > 0"),
    ("ck_order_facts_unit_price", "order_facts", "unit_price > 0"),
    ("ck_order_facts_total", "order_facts", "total_amount > 0"),
    ("ck_date_dim_month", "date_dim", "month BETWEEN 1 AND 12"),
    ("ck_date_dim_day", "date_dim", "day_of_month BETWEEN 1 AND 31"),
)

# Declared text widths in characters: (table, column, width).
TEXT_WIDTHS = (
    ("categories", "category_name", 100),
    ("categories", "description", 500),
    ("products", "product_name", 255),
    ("customers", "first_name", 100),
    ("customers", "last_name", 100),
    ("customers", "email", 255),
    ("customers", "city", 100),
    ("customers", "state", 100),
    ("customers", "country", 100),
    ("order_headers", "order_status", 50),
)

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("products", "category_id", "categories", "category_id"),
    ("categories", "parent_category_id", "categories", "category_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)

# Declared CHECK rules: (table, rule name, SQL predicate). A NULL value passes.
VALUE_RULES = (
    ("products", "unit_price > 0", "unit_price > 0"),
    ("order_items", "quantity > 0", "quantity > 0"),
    ("order_items", "unit_price > 0", "unit_price > 0"),
    ("order_items", "item_total > 0", "item_total > 0"),
    ("order_headers", "total_amount >= 0", "total_amount >= 0"),
)

# Declared column defaults, applied only to columns an input omits.
# "clock" means the load time.
COLUMN_DEFAULTS = {
    "products": {"stock_quantity": ("int", 0), "updated_date": ("timestamp_ntz", "clock")},
    "customers": {"registration_date": ("date", "clock"), "updated_date": ("timestamp_ntz", "clock")},
    "order_headers": {
        "order_status": ("string", "pending"),
        "last_modified_date": ("timestamp_ntz", "clock"),
        "order_date": ("date", "clock"),
    },
    "category_dim": {"is_active": ("boolean", True), "created_at": ("timestamp_ntz", "clock")},
}

# ------------------------------------------------------------ raw drops
ORDER_FILE_COLUMNS = (
    "order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price",
    "order_amount", "order_status", "last_modified_date",
)
PRODUCT_FILE_COLUMNS = (
    "product_id", "product_name", "category", "unit_price", "stock_quantity",
    "created_date", "updated_at",
)
CUSTOMER_FILE_COLUMNS = (
    "customer_id", "customer_name", "email", "region", "status",
    "customer_lifetime_value", "created_date", "updated_date",
)


def text_schema(columns: tuple[str, ...], with_file: bool = True) -> StructType:
    """All-text schema of a headed CSV drop, optionally with its file name."""
    cols = list(columns) + (["file_name"] if with_file else [])
    return schema(", ".join(f"{c} string" for c in cols))


ORDER_FILES = text_schema(ORDER_FILE_COLUMNS)
PRODUCT_FILES = text_schema(PRODUCT_FILE_COLUMNS)
CUSTOMER_FILES = text_schema(CUSTOMER_FILE_COLUMNS)

# Order statuses a valid drop row may carry, after trimming and lower-casing.
ORDER_STATUSES = ("pending", "completed", "shipped", "cancelled")

# --------------------------------------------------------------- control
SOURCE_CONFIG = schema(
    "source_id bigint, source_name string, source_type string, file_path string, "
    "table_name string, load_type string, watermark_column string, merge_key string, "
    "created_date timestamp_ntz, updated_date timestamp_ntz, is_active boolean"
)
WATERMARKS = schema(
    "watermark_id bigint, source_id bigint, watermark_column string, "
    "last_watermark_value string, current_watermark_value string, load_date timestamp_ntz"
)
RUN_EVENTS = schema(
    "execution_id bigint, pipeline_run_id string, pipeline_name string, activity_name string, "
    "source_id bigint, event_type string, status string, rows_processed bigint, "
    "rows_failed bigint, error_message string, event_time timestamp_ntz"
)

CONTROL_SCHEMAS = {
    "source_config": SOURCE_CONFIG,
    "watermarks": WATERMARKS,
    "run_events": RUN_EVENTS,
    "order_files": ORDER_FILES,
    "product_files": PRODUCT_FILES,
    "customer_files": CUSTOMER_FILES,
}

# A bookmark that has never moved.
NEVER_LOADED = "1900-01-01 00:00:00"
