"""Divide texts into shards of nearly equal bytes, equal texts together.

The sizes are balanced by differencing: two partial divisions, each a list of shard
loads, are joined with the largest load of one on the smallest of the other, the
widest-spread ones first.  Buckets of texts are divided in parallel this way.  The buckets'
own divisions are joined by the same rule, a fixed number of them in each task, until one
is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.common import documents, stored

SHARDS = 8
#: Groups of equal texts that one task divides, on average.
BUCKET_GROUPS = 20_000
#: Buckets whose divisions one task joins.
BUCKETS_JOINED = 10_000


def difference(loads: np.ndarray) -> np.ndarray:
    """Assign rows of loads to shards: which shard takes each row's place ``p``, for all rows and places.

    ``loads`` has one row for each partial division and one column for each place.
    """
    count, shards = loads.shape
    if not count:
        return np.empty((0, shards), np.int64)
    order = np.argsort(loads, axis=1, kind="stable")[:, ::-1]
    sizes = np.take_along_axis(loads, order, axis=1).tolist()
    agenda = [(row[-1] - row[0], i) for i, row in enumerate(sizes)]
    heapify(agenda)
    joined: list[tuple[int, int, list[int]]] = []
    while len(agenda) > 1:
        _, a = heappop(agenda)
        _, b = heappop(agenda)
        summed = [x + y for x, y in zip(sizes[a], reversed(sizes[b]), strict=True)]
        places = sorted(range(shards), key=lambda p: -summed[p])
        sizes.append([summed[p] for p in places])
        joined.append((a, b, places))
        heappush(agenda, (sizes[-1][-1] - sizes[-1][0], len(sizes) - 1))
    shard_of = {len(sizes) - 1: list(range(shards))}
    for i in range(len(joined) - 1, -1, -1):
        a, b, places = joined[i]
        here = shard_of.pop(count + i)
        back = [0] * shards
        for new, old in enumerate(places):
            back[old] = here[new]
        shard_of[a], shard_of[b] = back, back[::-1]
    out = np.empty((count, shards), np.int64)
    for i, own in shard_of.items():
        out[i, order[i]] = own
    return out


def join_buckets(divided: DataFrame, buckets: int, shards: int, width: int) -> DataFrame:
    """The ``shard`` of every ``bucket`` and ``place`` in ``divided``, which has the ``load`` of each.

    ``buckets`` is how many there are at most, numbered from 0.  Each level joins ``width`` of them into one.
    """

    def join(group: pd.DataFrame) -> pd.DataFrame:
        names, rows = np.unique(group["bucket"], return_inverse=True)
        loads = np.zeros((len(names), shards), np.int64)
        loads[rows, group["place"]] = group["load"]
        return group.assign(into=difference(loads)[rows, group["place"]])

    level = divided.groupBy("bucket", "place").agg(F.sum("load").alias("load"))
    found = None
    while found is None or buckets > 1:
        grouped = level.withColumn("parent", F.floor(F.col("bucket") / width))
        joined = stored(grouped.groupBy("parent").applyInPandas(join, "bucket long, place int, load long, parent long, into int"))
        step = joined.select("bucket", "place", "parent", "into")
        if found is None:
            found = step
        else:
            upper = step.toDF("parent", "into", "next", "shard")
            found = found.join(upper, ["parent", "into"]).select("bucket", "place", F.col("next").alias("parent"), F.col("shard").alias("into"))
        level = joined.groupBy(F.col("parent").alias("bucket"), F.col("into").alias("place")).agg(F.sum("load").alias("load"))
        buckets = -(-buckets // width)
    return found.select("bucket", "place", F.col("into").alias("shard"))


def assign(
    docs: DataFrame, shards: int = SHARDS, bucket_groups: int = BUCKET_GROUPS, buckets_joined: int = BUCKETS_JOINED
) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    A row's size is its text's bytes in UTF-8 plus one; a null text counts as an empty
    one.  Rows with equal texts get one shard.  Slots number a shard's rows from 0
    without gaps.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    rows = stored(sized)
    groups = rows.groupBy("key").agg(F.sum("size").alias("load"))
    buckets = rows.select(F.approx_count_distinct("key")).first()[0] // bucket_groups + 1
    bucketed = groups.withColumn("bucket", F.pmod("key", F.lit(buckets)))

    def divide(group: pd.DataFrame) -> pd.DataFrame:
        order = np.lexsort((group["key"], -group["load"]))
        group = group.iloc[order]
        loads = np.zeros((len(group), shards), np.int64)
        loads[:, 0] = group["load"]
        return pd.DataFrame({"bucket": group["bucket"], "key": group["key"], "load": group["load"], "place": difference(loads)[:, 0]})

    divided = stored(bucketed.groupBy("bucket").applyInPandas(divide, "bucket long, key long, load long, place int"))
    moved = join_buckets(divided, buckets, shards, buckets_joined)
    placed = divided.join(moved, ["bucket", "place"]).select("key", "shard")
    return number(rows.join(placed, "key").select("doc_id", "size", "text_crc32", "shard"))


def number(rows: DataFrame, column: str = "shard") -> DataFrame:
    """Add ``slot``, which numbers the rows of each ``column`` value from 0 without gaps."""
    part = stored(rows).withColumn("part", F.spark_partition_id())
    counts = part.groupBy("part", column).count().toPandas()  # partitions x shards rows
    counts = counts.sort_values("part")
    counts["first"] = counts.groupby(column)["count"].cumsum() - counts["count"]
    first = {(p, s): n for p, s, n in zip(counts["part"], counts[column], counts["first"], strict=True)}

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, int] = {}
        for batch in batches:
            own = batch.groupby(column).cumcount()
            at = [seen.get(s, first[p, s]) for p, s in zip(batch["part"], batch[column], strict=True)]
            batch["slot"] = own + at
            seen.update((batch.groupby(column)["slot"].max() + 1).items())
            yield batch.drop(columns="part")

    schema = T.StructType([*rows.schema.fields, T.StructField("slot", T.LongType())])
    return part.mapInPandas(slots, schema)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of the documents with nearly equal bytes."""
    found = assign(documents(spark, tables_dir))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
