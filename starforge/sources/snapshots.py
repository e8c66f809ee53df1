"""Tables that are replaced or extended all at once, so readers never see half a write.

Plain Parquet has no transactions, so each warehouse table is a folder of
numbered, immutable snapshots.  A write goes to the next snapshot folder and the
output committer marks it complete with ``_SUCCESS`` only after every task has
committed; readers take the newest complete snapshot.  An interrupted write leaves
an incomplete folder that nothing reads, and the next write simply takes the
next number.  This assumes one writer per table at a time.

Append-only tables (silver, quarantine) use the same idea with one folder per
appended batch: a batch is written to a hidden staging folder and renamed into
place, so a reader sees all of it or none of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNAPSHOT_PREFIX = "snapshot-"
SUCCESS_MARKER = "_SUCCESS"


class _FileSystem:
    """Thin access to the Hadoop file system of a path, so any Spark-supported store works."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(conf)

    def path(self, child: str | None = None):
        if child is None:
            return self._path
        return self._jvm.org.apache.hadoop.fs.Path(self._path, child)

    def exists(self, child: str | None = None) -> bool:
        return bool(self._fs.exists(self.path(child)))

    def children(self) -> list[str]:
        if not self.exists():
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(self._path)]

    def mkdirs(self, child: str | None = None) -> None:
        self._fs.mkdirs(self.path(child))

    def rename(self, source: str, target: str) -> bool:
        return bool(self._fs.rename(self.path(source), self.path(target)))


class SnapshotTable:
    """A Parquet table stored as numbered snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._fs = _FileSystem(spark, self.root)

    def _numbers(self) -> list[int]:
        names = self._fs.children()
        return sorted(int(name.removeprefix(SNAPSHOT_PREFIX)) for name in names if name.startswith(SNAPSHOT_PREFIX))

    def path_of(self, number: int) -> str:
        return f"{self.root}/{SNAPSHOT_PREFIX}{number:06d}"

    def current_number(self) -> int | None:
        """Number of the newest complete snapshot."""
        complete = lambda number: self._fs.exists(f"{SNAPSHOT_PREFIX}{number:06d}/{SUCCESS_MARKER}")
        return next(filter(complete, reversed(self._numbers())), None)

    def current_path(self) -> str | None:
        number = self.current_number()
        return None if number is None else self.path_of(number)

    def read_number(self, number: int) -> DataFrame:
        """An earlier snapshot."""
        return self.spark.read.parquet(self.path_of(number))

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame | None:
        """The newest complete snapshot, or None when the table was never written."""
        path = self.current_path()
        if path is None:
            return None
        if self.schema is None:
            return self.spark.read.parquet(path)
        return self.spark.read.schema(self.schema).parquet(path).select(*self.schema.fieldNames())

    def read_or_empty(self) -> DataFrame:
        df = self.read()
        if df is not None:
            return df
        if self.schema is None:
            raise ValueError(f"table at {self.root} does not exist and has no declared schema")
        return self.spark.createDataFrame([], self.schema)

    def publish(self, df: DataFrame) -> str:
        """Write ``df`` as the next snapshot; readers switch to it only once it is complete."""
        if self.schema is not None:
            df = df.select(*self.schema.fieldNames())
        every = self._numbers()
        folder = self.path_of((every[-1] + 1) if every else 1)
        df.write.mode("errorifexists").parquet(folder)
        return folder


class BatchFolderTable:
    """An append-only Parquet table where each appended batch lands all at once.

    Batches live in ``<root>/batch=<id>`` folders; Spark reads ``root`` with
    ``batch`` as a partition column, which records which load wrote a row.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._fs = _FileSystem(spark, self.root)

    def batches(self) -> list[str]:
        return sorted(n[len("batch="):] for n in self._fs.children() if n.startswith("batch="))

    def read(self) -> DataFrame:
        if not self.batches():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(self.root).select(*self.schema.fieldNames())

    def append(self, df: DataFrame, batch_id: str | None = None) -> str:
        """Write ``df`` to a hidden staging folder, then rename it into the table."""
        batch_id = batch_id or uuid.uuid4().hex
        target = f"batch={batch_id}"
        if self._fs.exists(target):
            raise FileExistsError(f"batch {batch_id} already exists under {self.root}")
        staging = f"_staging/{batch_id}-{uuid.uuid4().hex[:8]}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(f"{self.root}/{staging}")
        if self._fs.exists(target) or not self._fs.rename(staging, target):
            raise RuntimeError(f"could not publish batch {batch_id} under {self.root}")
        return f"{self.root}/{target}"
