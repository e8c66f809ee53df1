"""Reading and writing Parquet tables by path or by catalog name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starforge.schema import BRONZE_COLUMNS, SALE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables (``<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with the schema stored in its footers."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(tables_dir, name))


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze sales table with its 19 columns in their stored types."""
    return read_table(spark, tables_dir, "bronze_sales").select(*BRONZE_COLUMNS)


def scan_path_sql(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Query Parquet files by path with Spark SQL, without a catalog entry."""
    cols = ", ".join(f"`{c}`" for c in columns) if columns else "*"
    escaped = path.replace("`", "``")
    return spark.sql(f"SELECT {cols} FROM parquet.`{escaped}`")


def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a catalog table, optionally projecting columns."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def scan_or_empty(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """The catalog table if it exists, else a typed empty relation.

    First and later loads then share one code path; on an empty relation the
    optimizer removes the joins that read it.
    """
    if spark.catalog.tableExists(name):
        return spark.table(name).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


def create_table(
    spark: SparkSession, name: str, schema: T.StructType | str, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Declare an empty typed Parquet table (idempotent)."""
    cols = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parted = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    location = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parted}{location}")
    return spark.table(name)


def sink_append(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet folder (plain append: a rerun appends again)."""
    df.write.mode("append").parquet(path)


def sink_overwrite_table(df: DataFrame, name: str, path: str) -> None:
    """Replace the data at ``path`` and register it as catalog table ``name``."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)


def sink_clustered(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    mode: str = "overwrite",
    max_records_per_file: int = 5_000_000,
) -> None:
    """Lay a table out for lookups: folders per partition value, rows sorted in each file.

    Rows are range-partitioned on the partition columns followed by the sort
    columns, so a large folder (one busy month, one busy store) is split over
    many tasks, each writing a sorted slice; within a folder, files cover
    disjoint ranges of the sort columns, so Parquet min/max statistics let
    readers skip whole files and row groups.
    """
    order = [*partition_by, *sort_by]
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType = SALE_SCHEMA) -> DataFrame:
    """Load headed sales CSV files into the typed sales schema, failing on malformed lines.

    The schema is declared, never inferred, and the header must name the
    columns in the declared order.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )
