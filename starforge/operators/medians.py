"""Exact medians per key where one key can hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BANDS = 1000


def exact_medians(values: DataFrame, key: str, value: str, bands: int = BANDS) -> DataFrame:
    """``key``, ``n`` rows and ``median`` of the double ``value``; the mean of the two middle values for an even count.

    Equal values are counted before anything else.  Each key's range is then cut into
    ``bands`` equal bands, whose counts show where the middle lies, and only the
    distinct values of that band are put in order.  Nulls in ``value`` must be removed before.
    """
    counted = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    whole = counted.groupBy(key).agg(F.sum("_n").alias("n"), F.min(value).alias("_least"), F.max(value).alias("_greatest"))
    width = F.col("_greatest") - F.col("_least")
    band = F.when(width > 0, F.floor((F.col(value) - F.col("_least")) / width * bands)).otherwise(F.lit(0))
    banded = counted.join(whole, key).select(key, value, "_n", "n", band.alias("_band"))
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1

    sizes = banded.groupBy(key, "_band").agg(F.sum("_n").alias("_size"), F.first("n").alias("n"))
    upto_band = F.sum("_size").over(Window.partitionBy(key).orderBy("_band"))
    middle = (
        sizes.withColumn("_before", upto_band - F.col("_size"))
        .where((F.col("_before") < high) & (F.col("_before") + F.col("_size") >= low))
        .select(key, "_band", "_before")
    )
    upto_value = F.col("_before") + F.sum("_n").over(Window.partitionBy(key, "_band").orderBy(value))
    ranked = banded.join(middle, [key, "_band"]).withColumn("_upto", upto_value)
    at_rank = lambda rank: F.min(F.when(F.col("_upto") >= rank, F.col(value)))
    return ranked.groupBy(key).agg(F.first("n").alias("n"), ((at_rank(low) + at_rank(high)) / 2).alias("median"))
