"""Find store and vendor names that differ by a small typing error, without comparing all pairs.

Two edits can't touch all three pieces of a name, so a name within that distance holds one
piece unchanged, at most two places away.  Names are joined on such pieces, and only the
pairs found there are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.names import name_match_key
from starforge.session import checkpoint_root
from starforge.sources.tables import read_bronze

MAX_EDITS = 2


def names_in_use(bronze: DataFrame) -> DataFrame:
    """``kind``, ``name`` (its match key), the ``ids`` that have it and its ``rows``."""
    kinds = [F.struct(F.lit(kind).alias("kind"), F.col(name).alias("raw"), F.col(key).alias("id"))
             for kind, name, key in (("store", "StoreName", "Store_ID"), ("vendor", "VendorName", "Vendor_ID"))]
    counted = bronze.select(F.inline(F.array(*kinds))).where("raw IS NOT NULL").groupBy("kind", "raw", "id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        counted.withColumn("name", name_match_key("raw"))
        .groupBy("kind", "name")
        .agg(F.array_sort(F.collect_set("id")).alias("ids"), F.sum("rows").alias("rows"))
    )


def near_pairs(names: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs ``name_a < name_b`` of one ``kind`` at 1 to ``max_edits`` edits, with their ``distance``."""
    each = lambda values: F.explode(F.array(*map(F.lit, values)))
    pieces = max_edits + 1
    known = names.select("kind", "name", F.length("name").alias("length"), each(range(pieces)).alias("piece"))
    cut = lambda piece: F.floor(F.col("length") * piece / pieces).cast("int")
    cut_up = known.withColumns({"start": cut(F.col("piece")), "size": cut(F.col("piece") + 1) - cut(F.col("piece"))})
    held = cut_up.select("kind", F.col("name").alias("shorter"), "length", "piece", F.substr("name", F.col("start") + 1, F.col("size")).alias("letters"))

    wanted = (
        names.select("kind", F.col("name").alias("longer"), each(range(pieces)).alias("less"))
        .select("*", (F.length("longer") - F.col("less")).alias("length"), each(range(pieces)).alias("piece"))
        .where("length >= 0")
        .withColumns({"start": cut(F.col("piece")), "size": cut(F.col("piece") + 1) - cut(F.col("piece"))})
        .select("*", each(range(-max_edits, pieces)).alias("shift"))
        .withColumn("at", F.col("start") + F.col("shift"))
        .where(F.col("at").between(0, F.length("longer") - F.col("size")))
        .select("kind", "longer", "length", "piece", F.substr("longer", F.col("at") + 1, F.col("size")).alias("letters"))
        .distinct()
    )
    met = wanted.join(held, ["kind", "length", "piece", "letters"]).where("longer != shorter")
    pairs = met.select("kind", F.least("longer", "shorter").alias("name_a"), F.greatest("longer", "shorter").alias("name_b")).distinct()
    return pairs.withColumn("distance", F.levenshtein("name_a", "name_b")).where(F.col("distance") <= max_edits)


def near_duplicate_names_of(bronze: DataFrame) -> DataFrame:
    """Pairs of names that a typing error could explain, with the members and rows behind each."""
    checkpoint_root(bronze.sparkSession)
    names = names_in_use(bronze).checkpoint()
    side = lambda s: names.select("kind", F.col("name").alias(f"name_{s}"), F.col("ids").alias(f"ids_{s}"), F.col("rows").alias(f"rows_{s}"))
    found = near_pairs(names).join(side("a"), ["kind", "name_a"]).join(side("b"), ["kind", "name_b"])
    return found.select("kind", "name_a", "name_b", "distance", "ids_a", "ids_b", "rows_a", "rows_b")


def near_duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_names_of(read_bronze(spark, tables_dir))
