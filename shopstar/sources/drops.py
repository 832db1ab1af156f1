"""Raw CSV drops: reading and writing them, and typing their text fields.

Drops arrive as headed CSV files whose values are all text. They are always
read with a declared all-text schema (never inferred) and keep the name of the
file each row came from; typing happens afterwards with strict, total parsers
that turn a bad value into NULL and say so, instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstar import schemas
from shopstar.functions import (
    blank_to_null,
    file_drop_date,
    parse_bigint,
    parse_int,
    parse_money,
    parse_timestamp,
)
from shopstar.sources.lake import matches_files, matching_paths

DATE_PLACEHOLDER = "[YYYY-MM-DD]"


# ----------------------------------------------------------- templates

def expand_template(file_path: str, run_date=None) -> str:
    """A configured path with its ``[YYYY-MM-DD]`` placeholder filled in.

    Without a run date the placeholder becomes a glob over every date. The
    brackets must go before the path reaches a reader, where they are glob syntax.
    """
    fill = str(run_date)[:10] if run_date is not None else "????-??-??"
    return file_path.replace(DATE_PLACEHOLDER, fill)


def template_regex(file_path: str) -> str:
    """A regular expression that matches the file names a template produces."""
    parts = file_path.split(DATE_PLACEHOLDER)
    return r"\d{4}-\d{2}-\d{2}".join(re.escape(p) for p in parts) + "$"


# ---------------------------------------------------------------- files

def read_csv_drop(spark: SparkSession, pattern: str, columns: tuple[str, ...], run_date=None,
                  root: str | None = None) -> DataFrame:
    """Read headed CSV drops with a declared all-text schema, keeping the file name.

    ``pattern`` may hold a ``[YYYY-MM-DD]`` template; ``file_name`` is the
    file's path relative to ``root`` (or its base name without a root). Drops
    that have not arrived yet give no rows.
    """
    path = expand_template(pattern, run_date)
    if not matches_files(spark, path):
        return spark.createDataFrame([], schemas.text_schema(columns))
    return _read_csv_files(spark, path, columns, root)


def landed_dates(spark: SparkSession, pattern: str) -> list[dt.date]:
    """Dates for which a path with a ``[YYYY-MM-DD]`` template has a file or folder, ascending."""
    start, end = (re.escape(part) for part in pattern.split(DATE_PLACEHOLDER, 1))
    found = (re.search(rf"{start}(\d{{4}}-\d{{2}}-\d{{2}}){end.replace(re.escape(DATE_PLACEHOLDER), '.*')}$", p) for p in matching_paths(spark, expand_template(pattern)))
    return sorted({dt.date.fromisoformat(m[1]) for m in found if m})


def read_landed_drops(spark: SparkSession, pattern: str, columns: tuple[str, ...], dates: list[dt.date], root: str) -> DataFrame:
    """The CSV drops of some landed dates, and no other files, with ``file_name`` relative to ``root`` and ``run_date``."""
    paths = [expand_template(pattern, day) for day in dates]
    return _read_csv_files(spark, paths, columns, root).withColumn("run_date", file_drop_date("file_name"))


def _read_csv_files(spark: SparkSession, path: str | list[str], columns: tuple[str, ...], root: str | None) -> DataFrame:
    schema = schemas.text_schema(columns, with_file=False)
    df = csv_reader(spark.read).schema(schema).csv(path)
    full = F.col("_metadata.file_path")
    if root:
        name = F.regexp_replace(full, "^.*?" + re.escape(root.rstrip("/")) + "/", "")
    else:
        name = F.regexp_extract(full, r"([^/]+)$", 1)
    return df.withColumn("file_name", name)


# A null marker that never occurs in text. With it, a quoted empty field ("")
# reads back as an empty string and only an unquoted empty field as NULL;
# Spark's default marker ("") would turn both into NULL.
NULL_MARKER = "\u0001"


def csv_reader(reader):
    """Headed CSV read as text exactly as written, with a declared schema."""
    return (
        reader.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_MARKER)
    )


def write_csv_drop(df: DataFrame, path: str) -> str:
    """Write rows as headed CSV files into one folder, replacing that folder.

    Used for dated extracts: one folder per run date, so a rerun for the same
    date replaces its own files and nothing else.
    """
    csv_writer(df.write.mode("overwrite")).csv(path)
    return path


def csv_writer(writer):
    """Headed CSV that keeps every value's text as is.

    Spark's CSV writer trims values by default, which would turn ``' pending'``
    into ``'pending'``; empty strings stay quoted so they read back as empty,
    not NULL.
    """
    return (
        writer.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


# -------------------------------------------------------------- parsing

def _cleaned(raw: DataFrame, columns, extra=()) -> DataFrame:
    """Every text field trimmed once, an empty field as NULL, before any typing.

    Typing happens in a second projection over these columns; Spark keeps the
    two projections apart rather than repeat the trimming in each use.
    """
    return raw.select(*[blank_to_null(c).alias(c) for c in columns], "file_name", *extra)


def _typed(c: str, parsed: Column) -> tuple[Column, Column]:
    """The typed value and whether a non-empty field failed to parse."""
    return parsed.alias(c), F.col(c).isNotNull() & parsed.isNull()


def parse_order_rows(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Type the text fields of order drop rows.

    Every field is trimmed and an empty field is NULL. Ids are bigint, the
    quantity an int (a sign is allowed), money is rounded half away from zero
    to cents, and times parse only in the form yyyy-MM-dd HH:mm:ss. The status
    is lower-cased. A non-empty field that does not parse becomes NULL and
    sets ``parse_error``. ``drop_date`` is the date in the file name.
    """
    extra = [F.col("last_modified_date").alias("raw_last_modified_date")] if keep_raw else []
    t = _cleaned(raw, schemas.ORDER_FILE_COLUMNS, extra)
    typed = [
        _typed("order_id", parse_bigint("order_id", cleaned=True)),
        _typed("customer_id", parse_bigint("customer_id", cleaned=True)),
        _typed("product_id", parse_bigint("product_id", cleaned=True)),
        _typed("order_date", parse_timestamp("order_date", cleaned=True)),
        _typed("quantity", parse_int("quantity", cleaned=True)),
        _typed("unit_price", parse_money("unit_price", "decimal(10,2)", cleaned=True)),
        _typed("order_amount", parse_money("order_amount", "decimal(12,2)", cleaned=True)),
    ]
    lmd, lmd_error = _typed("last_modified_date", parse_timestamp("last_modified_date", cleaned=True))
    error = lmd_error
    for _, flag in typed:
        error = error | flag
    cols = [value for value, _ in typed] + [
        F.lower("order_status").alias("order_status"),
        lmd,
        F.col("file_name"),
        file_drop_date("file_name").alias("drop_date"),
        error.alias("parse_error"),
    ]
    if keep_raw:
        cols.append("raw_last_modified_date")
    return t.select(*cols)


# Quarantine rules of order drop rows, named by their reason, in alphabetical order.
def order_rules() -> dict[str, Column]:
    statuses = list(schemas.ORDER_STATUSES)
    rules = {
        "bad_amount": F.coalesce(F.col("order_amount") < 0, F.lit(True)),
        "bad_modified_date": F.col("last_modified_date").isNull(),
        "bad_order_date": F.col("order_date").isNull(),
        "bad_quantity": F.coalesce(F.col("quantity") <= 0, F.lit(True)),
        "bad_status": F.coalesce(~F.col("order_status").isin(statuses), F.lit(True)),
        "bad_unit_price": F.coalesce(F.col("unit_price") <= 0, F.lit(True)),
        "missing_customer_id": F.col("customer_id").isNull(),
        "missing_order_id": F.col("order_id").isNull(),
        "missing_product_id": F.col("product_id").isNull(),
    }
    return dict(sorted(rules.items()))


def product_rules() -> dict[str, Column]:
    """Quarantine rules of product drop rows parsed with their text as given, named by their reason."""
    price = blank_to_null("raw_unit_price").try_cast("decimal(38,18)")
    return {
        "missing_product_id": F.col("product_id").isNull(),
        "missing_product_name": F.col("product_name").isNull(),
        "missing_category": F.col("category").isNull(),
        "bad_unit_price": F.coalesce(price <= 0, F.lit(True)),
        "bad_stock_quantity": F.col("stock_quantity").isNull(),
        "bad_updated_at": F.col("updated_at").isNull(),
    }


def customer_rules() -> dict[str, Column]:
    """Quarantine rules of customer snapshot rows, named by their reason."""
    underscore = F.instr("customer_name", "_")
    return {
        "missing_customer_id": F.col("customer_id").isNull(),
        "bad_customer_name": F.coalesce((underscore <= 1) | (underscore == F.length("customer_name")), F.lit(True)),
        "missing_email": F.col("email").isNull(),
        "bad_created_date": F.col("created_date").isNull(),
        "bad_updated_date": F.col("updated_date").isNull(),
    }


def with_reasons(parsed: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Adds ``reasons`` (broken rules, alphabetical) and ``is_valid``."""
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())]))
    return parsed.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0)


def _as_given(columns: tuple[str, ...], keep_raw: bool) -> tuple[list[Column], list[str]]:
    """Columns that keep the text of ``columns`` as given, and their names."""
    names = [f"raw_{c}" for c in columns if keep_raw]
    return [F.col(c).alias(name) for c, name in zip(columns, names)], names


def parse_product_rows(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Type product drop rows: trimmed text, empty to NULL, strict times, money to cents.

    ``keep_raw`` adds the price and change time as given.
    """
    extra, names = _as_given(("unit_price", "updated_at"), keep_raw)
    return _cleaned(raw, schemas.PRODUCT_FILE_COLUMNS, extra).select(
        parse_bigint("product_id", cleaned=True).alias("product_id"),
        "product_name",
        "category",
        parse_money("unit_price", "decimal(10,2)", cleaned=True).alias("unit_price"),
        parse_int("stock_quantity", cleaned=True).alias("stock_quantity"),
        parse_timestamp("created_date", cleaned=True).alias("created_date"),
        parse_timestamp("updated_at", cleaned=True).alias("updated_at"),
        F.col("file_name"),
        file_drop_date("file_name").alias("drop_date"),
        *names,
    )


def parse_customer_rows(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Type customer snapshot rows: trimmed text, empty to NULL, strict times.

    ``keep_raw`` adds the change time as given.
    """
    extra, names = _as_given(("updated_date",), keep_raw)
    return _cleaned(raw, schemas.CUSTOMER_FILE_COLUMNS, extra).select(
        parse_bigint("customer_id", cleaned=True).alias("customer_id"),
        "customer_name",
        "email",
        "region",
        "status",
        parse_money("customer_lifetime_value", "decimal(12,2)", cleaned=True).alias("customer_lifetime_value"),
        parse_timestamp("created_date", cleaned=True).alias("created_date"),
        parse_timestamp("updated_date", cleaned=True).alias("updated_date"),
        F.col("file_name"),
        file_drop_date("file_name").alias("drop_date"),
        *names,
    )


def change_time(column: str) -> Column:
    """The parsed change time of a raw drop row (NULL when it does not parse)."""
    return parse_timestamp(column)


def as_text_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project raw rows onto a drop schema, in its column order."""
    return df.select(*[F.col(f.name).cast("string").alias(f.name) for f in schema.fields])


__all__ = [
    "as_text_schema",
    "change_time",
    "csv_reader",
    "csv_writer",
    "customer_rules",
    "expand_template",
    "landed_dates",
    "order_rules",
    "parse_customer_rows",
    "parse_order_rows",
    "parse_product_rows",
    "product_rules",
    "read_csv_drop",
    "read_landed_drops",
    "template_regex",
    "with_reasons",
    "write_csv_drop",
]
