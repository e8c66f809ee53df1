"""Jobs around the date dimension: the dimension itself, and a star loaded quarter by quarter with date keys."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.silver import silver_sales
from starforge.plans.warehouse import DIM_DATE, StarSchema, build_star
from starforge.schema import SILVER_SCHEMA
from starforge.session import new_work_dir
from starforge.sources.snapshots import BatchFolderTable
from starforge.sources.tables import read_bronze


def dim_date_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the star schema from all of bronze, date keys in the fact included; return the date dimension."""
    return build_star(spark, silver_sales(read_bronze(spark, tables_dir)), root).dimension(DIM_DATE)


def by_quarter(bronze: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """The rows that arrived in each calendar quarter (UTC) as one load each, in time order, with the quarter's name.

    The rows are first dealt into a folder per quarter, so that a load reads only its own.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("Ingested_At") / 86_400_000_000).cast("int"))
    named = bronze.withColumn("_quarter", F.concat(F.year(day), F.lit("q"), F.quarter(day))).where("_quarter IS NOT NULL")
    path = new_work_dir(bronze.sparkSession, "quarters")
    named.write.partitionBy("_quarter").parquet(path)
    dealt = bronze.sparkSession.read.schema(named.schema).parquet(path)
    for row in dealt.select("_quarter").distinct().orderBy("_quarter").collect():  # a few for each year
        yield row[0], dealt.where(F.col("_quarter") == row[0]).drop("_quarter")


def dated_star_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load bronze one quarter at a time into the star schema; return the fact with its date key.

    The load of a quarter that silver already holds adds no rows to it, so the last
    quarter can be loaded again.
    """
    root = root or new_work_dir(spark, "dated")
    star, silver = StarSchema(spark, f"{root}/gold"), BatchFolderTable(spark, f"{root}/silver", SILVER_SCHEMA)
    for name, rows in by_quarter(read_bronze(spark, tables_dir)):
        load_quarter(star, silver, name, silver_sales(rows))
    return star.fact.read()


def load_quarter(star: StarSchema, silver: BatchFolderTable, name: str, rows: DataFrame) -> None:
    """Append one quarter to silver, then upsert the dimensions and the fact from it."""
    if name not in silver.batches():
        silver.append(rows, name)
    star.load_dimensions(rows)
    star.load_fact(rows)
