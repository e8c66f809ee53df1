"""The store dimension with one row for each period a name was in use, kept up to date load by load.

The current name on every sale is stored in blocks of neighbouring ids, and for each block the
runs of sales under one name.  A load works only on the blocks its sales lie in, wherever a
late sale or a correction splits, moves or joins runs; the periods are then put together
from the runs, of which there are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.names import name_match_key
from starforge.operators.versions import VERSION_ORDER, current_sales, latest_by
from starforge.plans.dates import by_quarter
from starforge.plans.warehouse import DIM_STORE, StarSchema
from starforge.session import new_work_dir
from starforge.sources.parts import PART, PartedTable
from starforge.sources.snapshots import SnapshotTable
from starforge.sources.tables import read_bronze

#: Sales whose ids begin with the same characters share a block; of 15 characters, 8 leave 10 million ids.
BLOCK_CHARACTERS = 8

_TEXT = T.StringType()
NAMES_SCHEMA = T.StructType(
    [T.StructField(c, _TEXT) for c in ("Transaction_ID", "Store_ID", "StoreName", "match_key")]
    + [T.StructField("Ingested_At", T.TimestampType()), T.StructField("Copy_Run_ID", T.LongType())]
)
RUNS_SCHEMA = T.StructType([T.StructField(c, _TEXT) for c in ("Store_ID", "StoreName", "match_key", "first_id", "last_id")])
PERIODS_SCHEMA = T.StructType(
    [T.StructField(DIM_STORE.key, T.LongType())] + [T.StructField(c, _TEXT) for c in ("Store_ID", "StoreName", "valid_from", "valid_to")]
)


def name_runs(named: DataFrame, first: str, last: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Join neighbouring rows of a store whose names have one match key; the last row's name stands for all."""
    order = Window.partitionBy("Store_ID", *within).orderBy(first)
    starts = F.coalesce(F.lag("match_key").over(order) != F.col("match_key"), F.lit(True)).cast("int")
    numbered = named.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order))
    return numbered.groupBy("Store_ID", *within, "_run").agg(
        F.max_by("StoreName", last).alias("StoreName"), F.first("match_key").alias("match_key"),
        F.min(first).alias("first_id"), F.max(last).alias("last_id"),
    ).drop("_run")


class NamePeriods:
    """Name periods of the stores of one star schema, under a folder of their own."""

    def __init__(self, star: StarSchema, root: str, block_characters: int = BLOCK_CHARACTERS):
        self.star, self.block_characters = star, block_characters
        self.names = PartedTable(star.spark, f"{root}/names", NAMES_SCHEMA, sort_by=["Store_ID", "Transaction_ID"])
        self.runs = PartedTable(star.spark, f"{root}/runs", RUNS_SCHEMA)
        self.periods = SnapshotTable(star.spark, f"{root}/periods", PERIODS_SCHEMA)

    def _block(self, sale_id: str) -> Column:
        return F.concat(F.lit("b"), F.hex(F.left(sale_id, F.lit(self.block_characters))))

    def load(self, sales: DataFrame) -> DataFrame:
        """Take in new, late or corrected ``sales``, whose stores the dimension holds; return all periods.

        Loading the same sales again changes nothing.  Of two versions of a sale the
        later one counts, whichever load brings it.
        """
        batch = current_sales(sales, ["Store_ID", "StoreName", *VERSION_ORDER])
        keys = batch.select("StoreName").where("StoreName IS NOT NULL").distinct().withColumn("match_key", name_match_key("StoreName"))
        blocks = {row[0] for row in batch.select(self._block("Transaction_ID")).distinct().collect()}
        known = self.names.read(blocks).unionByName(batch.join(keys, "StoreName", "left"))
        self.names.write(latest_by(known, "Transaction_ID", VERSION_ORDER, NAMES_SCHEMA.fieldNames()), self._block("Transaction_ID"), replaces=blocks)
        named = self.names.read(blocks, with_part=True).where("Store_ID IS NOT NULL AND match_key IS NOT NULL")
        self.runs.write(name_runs(named, "Transaction_ID", "Transaction_ID", within=(PART,)), self._block("first_id"), replaces=blocks)
        following = F.lead("first_id").over(Window.partitionBy("Store_ID").orderBy("first_id"))
        periods = name_runs(self.runs.read(), "first_id", "last_id").withColumns({"valid_from": F.col("first_id"), "valid_to": following})
        self.periods.publish(periods.join(self.star.dimension(DIM_STORE).select("Store_ID", DIM_STORE.key), "Store_ID"))
        return self.periods.read()


def with_name_at_sale(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``name_at_sale``, the store's name in the period that a sale's id falls in; null before the first."""
    used = periods.select("Store_ID", F.col("StoreName").alias("name_at_sale"), "valid_from", "valid_to")
    sale_id = sales["Transaction_ID"]
    inside = (sale_id >= used["valid_from"]) & (used["valid_to"].isNull() | (sale_id < used["valid_to"]))
    return sales.join(used, (sales["Store_ID"] == used["Store_ID"]) & inside, "left").select(*[sales[c] for c in sales.columns], "name_at_sale")


def store_dimension_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load bronze one quarter at a time into the store dimension and its name periods; return the periods."""
    root = root or new_work_dir(spark, "stores")
    star = StarSchema(spark, f"{root}/gold")
    history = NamePeriods(star, f"{root}/store_names")
    needed = read_bronze(spark, tables_dir).select("Transaction_ID", "Store_ID", "StoreName", *VERSION_ORDER)
    for _, rows in by_quarter(needed):
        star.load_dimension(DIM_STORE, rows)
        history.load(rows)
    return history.periods.read_or_empty()
