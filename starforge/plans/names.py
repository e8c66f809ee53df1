"""Gold tables by name in the catalog and silver by its path, for readers who use SQL.

A gold name is a view of one load: that with the highest number in a one-column table.
A load's files are registered first and its number is added last, so all names show the
new load from the same moment.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.silver import silver_sales
from starforge.plans.warehouse import DIMENSIONS, FACT_COLUMNS, FACT_NAME, StarSchema
from starforge.schema import SILVER_COLUMNS, SILVER_SCHEMA
from starforge.session import new_work_dir
from starforge.sources.releases import Releases
from starforge.sources.snapshots import BatchFolderTable
from starforge.sources.tables import create_table, read_bronze, read_table, scan_path_sql, scan_table

DATABASE = "gold"
GOLD_COLUMNS: dict[str, Sequence[str]] = {spec.name: spec.columns for spec in DIMENSIONS} | {FACT_NAME: FACT_COLUMNS}


class GoldNames:
    """The names of one star schema in the catalog; ``database`` holds the views, a second one the loads behind them."""

    def __init__(self, star: StarSchema, database: str = DATABASE):
        self.spark, self.database = star.spark, database
        self.releases = Releases(star.spark, f"{star.root}/releases", {**star.dims, FACT_NAME: star.fact})
        self.loads = f"{database}_{zlib.crc32(star.root.encode()):08x}"

    def declare(self) -> None:
        """Declare all tables with their column types; they are empty until the first load is released."""
        for database in (self.database, self.loads):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        root = self.releases.list.root
        create_table(self.spark, f"{self.loads}.released", "load int", f"{root}-by-name/released")
        for name, columns in GOLD_COLUMNS.items():
            schema = self.releases.tables[name].schema
            types = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
            create_table(self.spark, f"{self.loads}.{name}", f"{types}, load int, piece int", f"{root}-by-name/{name}", ("load", "piece"))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT {', '.join(columns)} FROM {self.loads}.{name}"
                f" WHERE load = (SELECT max(load) FROM {self.loads}.released)"
            )

    def release(self) -> None:
        """Show the tables as they are now under their names, all at once."""
        self.releases.publish()
        load = self.releases.list.current_number()
        for name, folders in self.releases.folders().items():
            if name in GOLD_COLUMNS:
                pieces = " ".join(f"PARTITION (load={load}, piece={i}) LOCATION '{path}'" for i, path in enumerate(folders))
                self.spark.sql(f"ALTER TABLE {self.loads}.{name} ADD IF NOT EXISTS {pieces}")
        self.spark.sql(f"INSERT INTO {self.loads}.released VALUES ({load})")


def gold_tables_by_name(spark: SparkSession, tables_dir: str, root: str | None = None, database: str = DATABASE) -> DataFrame:
    """Load bronze in two parts, split at the stored cursor; list what readers see before and after each load."""
    root = root or new_work_dir(spark, "named")
    star, silver = StarSchema(spark, f"{root}/gold"), BatchFolderTable(spark, f"{root}/silver", SILVER_SCHEMA)
    names = GoldNames(star, database)
    last_load = read_table(spark, tables_dir, "load_watermark").first()["last_load"]
    first = F.coalesce(F.col("Transaction_ID") <= F.lit(last_load), F.lit(False))
    rows = silver_sales(read_bronze(spark, tables_dir))
    seen = []

    def look(load: int) -> None:
        tables = {name: scan_table(spark, f"{database}.{name}") for name in GOLD_COLUMNS}
        tables["silver"] = scan_path_sql(spark, silver.root, SILVER_COLUMNS)
        seen.extend((load, name, table.count(), table.columns) for name, table in tables.items())

    silver.append(spark.createDataFrame([], SILVER_SCHEMA), "0")
    names.declare()
    look(0)
    for load, batch in enumerate((rows.where(first), rows.where(~first)), start=1):
        silver.append(batch, str(load))
        star.load_dimensions(batch)
        star.load_fact(batch)
        names.release()
        look(load)
    return spark.createDataFrame(seen, "load int, table_name string, rows long, columns array<string>")
