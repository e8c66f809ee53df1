"""Surrogate keys: number new members densely without a single-task window.

A ``row_number()`` over an unpartitioned window would send every new member to
one task, which fails for a dimension as large as the fact.  Instead new members
are range-partitioned by natural key and sorted within each partition; each row
records its partition and its position in it.  That result is checkpointed,
because range bounds come from sampling and could differ if recomputed.  The
per-partition counts (one row per partition, a bounded table) give each
partition's starting offset, which is broadcast back.  A member's key is then
``after + offset + position + 1``: dense, starting above the stored maximum, in
natural-key order, and independent of how the input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import checkpoint_root

# Upper bits of monotonically_increasing_id() hold the partition index; the lower 33 bits count
# records within the partition (documented behaviour of that function).
_RECORD_BITS = 33


def max_key(dim: DataFrame, key: str) -> Column:
    """Highest surrogate key of a dimension, 0 when it is empty, as a scalar subquery column."""
    return dim.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()


def assign_surrogate_keys(
    new: DataFrame,
    natural_key: str | Sequence[str],
    key: str,
    after: Column | int = 0,
) -> DataFrame:
    """Number ``new`` members (one row per natural key) densely from ``after + 1`` in natural-key order."""
    order = [natural_key] if isinstance(natural_key, str) else list(natural_key)
    checkpoint_root(new.sparkSession)
    ranged = (
        new.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    base = F.lit(after) if isinstance(after, int) else after
    position = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _RECORD_BITS)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(key, (base + F.col("_offset") + position + F.lit(1)).cast("long"))
        .drop("_part", "_pos", "_offset")
    )
