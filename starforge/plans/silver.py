"""Bronze to silver, the yearly store report, and the clustered silver layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.scalars import with_silver_columns
from starforge.schema import BRONZE_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from starforge.session import new_work_dir
from starforge.sources.tables import read_bronze, sink_append, sink_clustered


def silver_sales(bronze: DataFrame) -> DataFrame:
    """Bronze rows with ``Product_Category_Code`` and ``revenue_per_unit`` added; no row removed."""
    return with_silver_columns(bronze.select(*BRONZE_COLUMNS)).select(*SILVER_COLUMNS)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Read a silver folder back with its declared column order and types."""
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_path).select(*SILVER_COLUMNS)


def append_silver(bronze: DataFrame, silver_path: str) -> None:
    """Append every bronze row, with the derived columns, to the silver folder."""
    sink_append(silver_sales(bronze), silver_path)


def bronze_to_silver(spark: SparkSession, tables_dir: str, silver_path: str | None = None) -> DataFrame:
    """Read bronze with its stored schema, append it to silver, and return silver read back by path.

    Silver is append-only: running the job twice on the same bronze appends the rows twice.
    """
    silver_path = silver_path or new_work_dir(spark, "silver")
    append_silver(read_bronze(spark, tables_dir), silver_path)
    return read_silver(spark, silver_path)


def store_year_units_report(silver: DataFrame) -> DataFrame:
    """Units sold per (Year, StoreName), by year, then best-selling store first, then name.

    Stores sharing a name are combined; names compare exactly.
    """
    return (
        silver.groupBy("Year", "StoreName")
        .agg(F.sum("Units_Sold").cast("long").alias("Total_Units_Sold"))
        .orderBy(
            F.col("Year").asc_nulls_first(),
            F.col("Total_Units_Sold").desc_nulls_last(),
            F.col("StoreName").asc_nulls_first(),
        )
    )


def store_year_units(spark: SparkSession, tables_dir: str, silver_path: str | None = None) -> DataFrame:
    """The yearly store report over silver (derived from bronze when no silver folder is given)."""
    silver = read_silver(spark, silver_path) if silver_path else silver_sales(read_bronze(spark, tables_dir))
    return store_year_units_report(silver.select("Year", "StoreName", "Units_Sold"))


SILVER_PARTITIONS = ("Year", "Month")
SILVER_SORT = ("Store_ID", "Category", "Sales_Channel", "Day")


def write_silver_clustered(silver: DataFrame, path: str) -> None:
    """Partition silver by Year and Month and sort each file by store, category, channel and day.

    This replaces the source table's four indexes: a query on one month opens only that
    month's folder, and min/max statistics on the sorted columns let Parquet skip row groups.
    Rows with a null or out-of-range Year or Month keep folders of their own.
    """
    sink_clustered(silver, path, SILVER_PARTITIONS, SILVER_SORT)


def read_silver_clustered(spark: SparkSession, path: str) -> DataFrame:
    """Read the clustered layout back with the original column types and order."""
    return (
        spark.read.schema(SILVER_SCHEMA)
        .option("basePath", path)
        .parquet(path)
        .select(*SILVER_COLUMNS)
    )


def layout_silver_clustered(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    path = path or new_work_dir(spark, "silver_clustered")
    write_silver_clustered(silver_sales(read_bronze(spark, tables_dir)), path)
    return read_silver_clustered(spark, path)


def sales_in_date_range(
    sales: DataFrame,
    store_id: str,
    start: tuple[int, int, int],
    end: tuple[int, int, int],
) -> DataFrame:
    """Sales of one store whose (Year, Month, Day), compared as a tuple, lies in [start, end].

    Days are not checked against their month.  Written as bounds on Year and Month plus the
    tuple test, so partition pruning on a Year/Month layout and Parquet row-group skipping on
    Store_ID both apply.
    """
    ys, ms, ds = start
    ye, me, de = end
    y, m, d = F.col("Year"), F.col("Month"), F.col("Day")
    after_start = (y > ys) | ((y == ys) & ((m > ms) | ((m == ms) & (d >= ds))))
    before_end = (y < ye) | ((y == ye) & ((m < me) | ((m == me) & (d <= de))))
    coarse = y.between(ys, ye)
    if ys == ye:
        coarse = coarse & m.between(ms, me)
    return sales.where(
        (F.col("Store_ID") == store_id) & coarse & after_start & before_end & d.isNotNull()
    )


def sales_lookup_by_store_date(
    spark: SparkSession,
    tables_dir: str,
    store_id: str = "ST0001",
    start: tuple[int, int, int] = (2024, 11, 1),
    end: tuple[int, int, int] = (2024, 11, 30),
) -> DataFrame:
    """Every bronze row of one store within an inclusive date range, repeated rows included."""
    return sales_in_date_range(read_bronze(spark, tables_dir), store_id, start, end).select(*BRONZE_COLUMNS)
