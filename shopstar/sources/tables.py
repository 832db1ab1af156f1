"""Typed scans of the stored tables a job starts from.

Tables are read by name from a root folder (``<root>/<name>.parquet``) and
projected onto their declared schema, so a later ``select`` prunes columns at
the Parquet scan and filters are pushed into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstar import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, location: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table and cast it onto ``schema`` in declared column order.

    ``location`` is a path or a catalog name (``db.table``). Casting is a no-op
    when stored and declared types agree, and it keeps every reader on one shape.
    """
    if "/" in location or location.endswith(".parquet"):
        df = spark.read.parquet(location)
    else:
        df = spark.table(location)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One named source, control or drop table under ``root``."""
    schema = schemas.SOURCE_SCHEMAS.get(name) or schemas.CONTROL_SCHEMAS.get(name)
    return scan_table(spark, table_path(root, name), schema)


@dataclass(frozen=True)
class Source:
    """The five tables of the normalized order-entry source."""

    categories: DataFrame
    products: DataFrame
    customers: DataFrame
    order_headers: DataFrame
    order_items: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.SOURCE_TABLES}


def load_source(spark: SparkSession, root: str) -> Source:
    """Typed, lazy scans of the normalized source under ``root``."""
    return Source(**{name: read_table(spark, root, name) for name in schemas.SOURCE_TABLES})
