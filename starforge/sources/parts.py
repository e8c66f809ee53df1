"""Large tables kept in parts, of which a write replaces only those it must.

The rows of every write lie in a folder of their own, one subfolder for each part.  A small
snapshot table lists the folders that make up the table now.  It is published last, so
readers see a write whole or not at all, and files of other parts stay where they are.
This assumes one writer per table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources.snapshots import SnapshotTable, _FileSystem

PART = "part"
FOLDERS_SCHEMA = T.StructType([T.StructField(PART, T.StringType()), T.StructField("folder", T.StringType())])


class PartedTable:
    """A Parquet table under ``root``; a part's name is made of letters, digits, ``-`` and ``_``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, sort_by: Sequence[str] = ()):
        """Files are sorted by ``sort_by``, so that scans for some of its values skip most row groups."""
        self.sort_by = sort_by
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.listing = SnapshotTable(spark, f"{self.root}/listing", FOLDERS_SCHEMA)
        self._known: tuple[int | None, list[tuple[str, str]]] = (None, [])

    def folders(self, number: int | None = None) -> list[tuple[str, str]]:
        """(part, folder) now, or after the write that made listing ``number``; a few for each part."""
        number = self.listing.current_number() if number is None else number
        if number is not None and self._known[0] != number:
            self._known = number, [(row[PART], row["folder"]) for row in self.listing.read_number(number).collect()]
        return [] if number is None else self._known[1]

    def exists(self) -> bool:
        return self.listing.exists()

    def parts(self) -> set[str]:
        return {part for part, _ in self.folders()}

    def read(self, parts: Collection[str] | None = None, with_part: bool = False, number: int | None = None) -> DataFrame:
        """The rows of all parts or of some, with the part's name if asked for; empty if there are none."""
        paths = [f"{self.root}/{folder}" for part, folder in self.folders(number) if parts is None or part in parts]
        columns = self.schema.fieldNames()
        if not paths:
            empty = T.StructType([*self.schema.fields, *FOLDERS_SCHEMA.fields[:1]]) if with_part else self.schema
            return self.spark.createDataFrame([], empty)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        if with_part:
            columns = [*columns, F.regexp_extract("_metadata.file_path", f"/{PART}=([^/]+)/", 1).alias(PART)]
        return rows.select(*columns)

    def compare(self, since: int | None, until: int) -> tuple[DataFrame, DataFrame]:
        """The rows of files that only one of two listings holds, and those of files in both.

        ``in_old`` and ``in_new`` tell which listing a row's file is in; ``since`` is None before the first write.
        """
        old, new = set() if since is None else set(self.folders(since)), set(self.folders(until))

        def rows(folders: set[tuple[str, str]], in_old: bool, in_new: bool) -> DataFrame:
            paths = sorted(f"{self.root}/{folder}" for _, folder in folders)
            found = self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
            return found.withColumns({"in_old": F.lit(in_old), "in_new": F.lit(in_new)})

        return rows(old - new, True, False).unionByName(rows(new - old, False, True)), rows(old & new, True, True)

    def write(self, rows: DataFrame, part: Column, replaces: Collection[str] = (), in_place: bool = False) -> set[str]:
        """Add ``rows``, each to the part that ``part`` names; the parts in ``replaces`` lose what they held.

        Returns the parts that got rows.  ``in_place`` writes the rows where they are, which suits
        rows that all go to one part or lie in the order of their parts: shuffling them would not make fewer files.
        """
        data = f"data/{uuid.uuid4().hex}"
        placed = rows.select(*self.schema.fieldNames(), part.cast("string").alias(PART))
        even = (placed if in_place else placed.hint("rebalance", F.col(PART))).sortWithinPartitions(PART, *self.sort_by)
        even.write.mode("errorifexists").partitionBy(PART).parquet(f"{self.root}/{data}")
        written = [name for name in _FileSystem(self.spark, f"{self.root}/{data}").children() if name.startswith(f"{PART}=")]
        kept = [(name, folder) for name, folder in self.folders() if name not in replaces]
        added = [(name.removeprefix(f"{PART}="), f"{data}/{name}") for name in written]
        if added or replaces or not self.exists():
            names, folders = zip(*kept, *added, strict=True) if kept or added else ((), ())
            self.listing.publish(self.spark.createDataFrame(pa.table([pa.array(names, pa.string()), pa.array(folders, pa.string())], [PART, "folder"])))
        return {name for name, _ in added}
