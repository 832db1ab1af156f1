"""Extraction of configured sources of type Database through JDBC.

A Database source's ``file_path`` names ``<database>.<schema>.<table>``; the
connection URL of each database comes from the session setting
``spark.shopstar.jdbc.<database>.url`` (with optional ``.user``, ``.password``
and ``.driver``), so credentials never sit in the configuration table.

The table is read in parallel key ranges: one small query fetches the
smallest and largest key, and Spark splits that span into ``num_partitions``
range queries, each read by its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONF_PREFIX = "spark.shopstar.jdbc."


def split_location(file_path: str) -> tuple[str, str]:
    """``(database, schema.table)`` of a configured Database source path."""
    database, _, table = file_path.partition(".")
    if not table:
        raise ValueError(f"expected <database>.<schema>.<table>, got {file_path!r}")
    return database, table


def connection(spark: SparkSession, database: str) -> tuple[str, dict[str, str]]:
    url = spark.conf.get(f"{CONF_PREFIX}{database}.url", None)
    if not url:
        raise KeyError(f"no JDBC URL configured for database {database!r} ({CONF_PREFIX}{database}.url)")
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(f"{CONF_PREFIX}{database}.{key}", None)
        if value:
            props[key] = value
    return url, props


def read_in_key_ranges(spark: SparkSession, url: str, table: str, key: str, num_partitions: int = 8,
                       properties: dict[str, str] | None = None, quote_key: bool = True) -> DataFrame:
    """Read ``table`` as ``num_partitions`` parallel range queries on the integer ``key``.

    The key is quoted as an SQL identifier (``"order_id"``) unless ``quote_key``
    is false, for databases that fold unquoted names to another case.
    """
    props = dict(properties or {})
    k = f'"{key}"' if quote_key else key
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({k}) AS lo, MAX({k}) AS hi FROM {table}) key_bounds", properties=props
    ).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=max(1, num_partitions), properties=props,
    )


def extract_database_source(spark: SparkSession, source, num_partitions: int = 8) -> DataFrame:
    """The rows of a configured Database source, read in parallel key ranges.

    ``source`` is a ``source_config`` row; its ``merge_key`` is the integer key.
    """
    database, table = split_location(source["file_path"])
    url, props = connection(spark, database)
    df = read_in_key_ranges(spark, url, table, source["merge_key"], num_partitions, props)
    return df.toDF(*[c.lower() for c in df.columns])
