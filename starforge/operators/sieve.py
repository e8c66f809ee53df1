"""Keep most rows out of a shuffle that only some keys need.

A join with many keys sends every row of both sides over the network, although
few rows may have a match.  The keys are therefore first marked in a bitmap of
fixed size, by a hash.  It is small enough to broadcast however many keys there
are.  A row whose bit is not set has no match; one whose bit is set nearly
always has one, and only an exact comparison can tell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap; it is stored as words of 64 bits, so a broadcast holds at most a million of them.
BITS = 1 << 26


def sifted(df: DataFrame, keys: DataFrame, key: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` may be among ``keys``, and all others, which are surely not; nulls are equal."""
    place = F.pmod(F.xxhash64(*([key] if isinstance(key, str) else key)), F.lit(BITS))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    words = keys.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    words = F.broadcast(words.groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    marked = df.withColumn("_word", word).join(words, "_word", "left")
    likely = F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1
    return marked.where(likely).select(*df.columns), marked.where(~likely).select(*df.columns)


def having(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is among ``keys``; a null is not.  Of a large ``df`` few other rows are shuffled."""
    return sifted(df, keys, key)[0].join(keys.select(key), key, "left_semi")


def lacking(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All other rows than ``having`` gives."""
    likely, others = sifted(df, keys, key)
    return likely.join(keys.select(key), key, "left_anti").unionByName(others)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys on more than one row, counted with a map-side-combined aggregate."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
