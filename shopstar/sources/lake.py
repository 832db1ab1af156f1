"""A folder of versioned Parquet tables: the warehouse's sink.

Each table is a folder holding immutable versions (``v-<time>-<id>``). A write
adds a version and readers take the newest complete one, the one carrying the
``_SUCCESS`` marker of Spark's output committer. So a rerun replaces a table
instead of appending to it, a job may read a table and write its next version
in one plan, and a failed write leaves the previous version in place.

A table kept in parts (months, for example) also lists, in a small versioned
table, the folder that holds each part now. A write puts the changed parts into
a new folder and then publishes the next list, so a stop at any point leaves
the old table or the new one, never a mixture.

The lake deletes nothing. Old versions and parts stay until the storage's own
retention rules remove them.

Batch folders (``batch=<id>``) hold appends that must be idempotent: a replay
of a batch overwrites its own folder and nothing else.

The lake root is the session setting ``spark.shopstar.lake.dir`` or, when that
is unset, a ``shopstar`` folder in the session's warehouse directory. On a cluster
it has to be storage that all machines share.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAKE_DIR_CONF = "spark.shopstar.lake.dir"
_VERSION_PREFIX = "v-"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a path, which may hold wildcards."""
    fs, jpath = _hadoop_fs(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(jpath) or [])


def matches_files(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path that may hold wildcards."""
    return bool(matching_paths(spark, pattern))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` of the session.

    When the session names none, a ``_checkpoints`` folder of the lake is used,
    which lives on the same shared storage as the tables.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = Lake(spark).path("_checkpoints")
    return d.rstrip("/")


def use_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the session's shared checkpoint folder; return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


class Lake:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        if root is None:
            root = spark.conf.get(LAKE_DIR_CONF, None)
        if root is None:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shopstar"
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def child(self, name: str) -> "Lake":
        """A lake in a sub-folder, for example one per source environment."""
        return Lake(self.spark, self.path(name))

    @classmethod
    def for_source(cls, spark: SparkSession, source_root: str) -> "Lake":
        """The lake of the tables loaded from ``source_root``.

        Each source folder gets its own sub-folder (its name plus a short hash
        of its path), so bookmarks, checkpoints and tables of one environment
        never mix with another's.
        """
        tail = re.sub(r"[^A-Za-z0-9_.-]", "_", source_root.rstrip("/").rsplit("/", 1)[-1]) or "root"
        digest = hashlib.sha1(source_root.rstrip("/").encode("utf-8")).hexdigest()[:8]
        return cls(spark).child(f"{tail}-{digest}")

    # ------------------------------------------------------------ versions
    def versions(self, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        out = []
        for d in list_dirs(self.spark, self.path(name)):
            if d.startswith(_VERSION_PREFIX) and path_exists(self.spark, f"{self.path(name)}/{d}/_SUCCESS"):
                out.append(d)
        return out

    def latest_path(self, name: str) -> str | None:
        v = self.versions(name)
        return f"{self.path(name)}/{v[-1]}" if v else None

    def path_exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def read(self, name: str) -> DataFrame:
        """The newest complete version of a table."""
        p = self.latest_path(name)
        if p is None:
            raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
        return self.spark.read.parquet(p)

    def replace(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back.

        ``partition_by`` lays the files out in Hive-style folders, so filters on
        those columns prune whole folders; ``sort_within`` orders rows inside
        each file, so Parquet row-group statistics skip data on range filters.
        """
        version = f"{_VERSION_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path(name)}/{version}"
        out = df
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        w = out.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(target)
        return self.spark.read.parquet(target)

    # --------------------------------------------------------------- parts
    def replace_parts(self, df: DataFrame, name: str, part: str, replaced: list[str] | None = None) -> DataFrame:
        """Publish ``df`` as the new content of the ``replaced`` parts; return the whole table.

        ``part`` is the text column that tells the parts apart. Its values are
        plain folder names, few enough to list on the driver. A replaced part without rows in ``df`` disappears;
        parts not named stay as they are. ``None`` replaces the whole table.
        """
        folder = f"write=w{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(part).parquet(f"{self.path(name)}/{folder}")
        current = [f"{folder}/{d}" for d in list_dirs(self.spark, f"{self.path(name)}/{folder}") if d.startswith(f"{part}=")]
        if replaced is not None:
            gone = {f"{part}={p}" for p in replaced}
            current += [p for p in self._part_folders(name) if p.split("/")[1] not in gone]
        listing = self.spark.createDataFrame([(df.schema.json(), sorted(current))], "columns string, folders array<string>")
        self.replace(listing.coalesce(1), f"{name}/_parts")
        return self.read_parts(name)

    def _part_folders(self, name: str) -> list[str]:
        return list(self.read(f"{name}/_parts").first()["folders"])

    def read_parts(self, name: str) -> DataFrame:
        """The table as last published by :meth:`replace_parts`; filters on its part column skip whole folders."""
        listing = self.read(f"{name}/_parts").first()
        columns = StructType.fromJson(json.loads(listing["columns"]))
        if not listing["folders"]:
            return self.spark.createDataFrame([], columns)
        paths = [f"{self.path(name)}/{f}" for f in listing["folders"]]
        return self.spark.read.schema(columns).option("basePath", self.path(name)).parquet(*paths).select(*columns.names)

    # ------------------------------------------------------------- batches
    def append(self, df: DataFrame, name: str, batch_id: str, partition_by: tuple[str, ...] = ()) -> str:
        """Write one idempotent batch; a replay of ``batch_id`` replaces only it."""
        target = f"{self.path(name)}/batch={batch_id}"
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(target)
        return target

    def append_counted(self, df: DataFrame, name: str, batch_id: str) -> int:
        """:meth:`append` that also returns the number of rows written.

        The count is an observed metric of the write itself, so the rows are
        not read a second time to count them.
        """
        seen = Observation(f"{name}-{batch_id}")
        self.append(df.observe(seen, F.count(F.lit(1)).alias("rows")), name, batch_id)
        return int(seen.get["rows"])

    def replace_counted(self, df: DataFrame, name: str) -> int:
        """:meth:`replace` that also returns the number of rows written, observed during the write."""
        seen = Observation(f"{name}-replace")
        self.replace(df.observe(seen, F.count(F.lit(1)).alias("rows")), name)
        return int(seen.get["rows"])

    def write_batch(self, df: DataFrame, name: str, batch_id: str) -> DataFrame:
        """:meth:`append`, then the batch read back."""
        return self.spark.read.schema(df.schema).parquet(self.append(df, name, batch_id))

    def batches(self, name: str, after: str = "") -> list[str]:
        """Ids of the complete batches of an appended table, or of those with greater ids than ``after``."""
        out = []
        for d in list_dirs(self.spark, self.path(name)):
            if d.startswith("batch=") and d[len("batch="):] > after and path_exists(self.spark, f"{self.path(name)}/{d}/_SUCCESS"):
                out.append(d[len("batch="):])
        return out

    def read_batches(self, name: str, schema=None, only: list[str] | None = None) -> DataFrame:
        """All complete batches of an appended table, or ``only`` some of them, with their ``batch`` id."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        paths = [f"{self.path(name)}/batch={b}" for b in (self.batches(name) if only is None else only)]
        if not paths:
            raise FileNotFoundError(f"table {name} has no batch under {self.root}")
        return reader.option("basePath", self.path(name)).parquet(*paths)

    # ---------------------------------------------------------- compaction
    def _base(self, name: str) -> tuple[str, str]:
        """Folder of the table's merged base, and the last batch in it; both empty without one."""
        row = self.read(f"{name}/_merged").first() if self.exists(f"{name}/_merged") else None
        return (f"{self.path(name)}/_base/{row['version']}", row["through"]) if row else ("", "")

    def read_merged(self, name: str, schema: StructType) -> DataFrame:
        """The merged base of an appended table and the batches since, as they are."""
        base, through = self._base(name)
        paths = [base] * bool(base) + [f"{self.path(name)}/batch={b}" for b in self.batches(name, through)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def compact(self, name: str, merge: Callable[[DataFrame], DataFrame], schema: StructType, least: int = 1) -> bool:
        """Merge the base and the batches since into a new base, if there are ``least`` of them.

        The base is written first and then published together with the id of the
        last batch in it, so readers see each batch once, and a stop loses nothing.
        One job at a time may add batches or compact, and their ids have to ascend.
        """
        new = self.batches(name, self._base(name)[1])
        if len(new) < max(least, 1):
            return False
        self.replace(merge(self.read_merged(name, schema)), f"{name}/_base")
        published = self.spark.createDataFrame([(self.versions(f"{name}/_base")[-1], new[-1])], "version string, through string")
        self.replace(published.coalesce(1), f"{name}/_merged")
        return True
