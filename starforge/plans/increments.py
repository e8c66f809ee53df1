"""Take the increment files that stores upload into the warehouse, on top of what bronze brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.contract import with_rules
from starforge.operators.upsert import upsert_into
from starforge.plans.incremental import Warehouse, loaded_warehouse
from starforge.plans.landing import LANDING_SCHEMA, LINE_KEY, latest_line_per_sale, parse_landing, read_landing
from starforge.plans.silver import silver_sales
from starforge.schema import BRONZE_SCHEMA, SALE_COLUMNS
from starforge.session import checkpoint_root, new_work_dir
from starforge.sources.parts import PartedTable
from starforge.sources.tables import read_bronze

REJECTED_SCHEMA = T.StructType(
    [*LANDING_SCHEMA.fields, T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("line", T.StringType())]
)
#: Parts of silver that hold uploaded sales.
UPLOADED = "uploaded"


def read_increment_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of headed CSV files as landing rows, with the file's path and the line's number in it.

    Fields stay text.  ``line`` holds a line whole if it has too few or too many fields, else
    null.  Empty lines are not counted; the header is line 1.
    """
    fields = T.StructType([*(T.StructField(c, T.StringType()) for c in SALE_COLUMNS), T.StructField("line", T.StringType())])
    lines = (
        spark.read.schema(fields)
        .options(header=True, mode="PERMISSIVE", columnNameOfCorruptRecord="line")
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("_from"))
        .withColumn("_at", F.monotonically_increasing_id())
    )
    number = F.row_number().over(Window.partitionBy("source_file").orderBy("_from", "_at")) + 1
    return lines.select("source_file", number.cast("long").alias("line_no"), *SALE_COLUMNS, "line")


class IncrementFiles:
    """Loads uploaded lines into ``warehouse`` and keeps those it refuses."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.rejected = PartedTable(warehouse.spark, f"{warehouse.root}/rejected_lines", REJECTED_SCHEMA)

    def load(self, landing: DataFrame) -> DataFrame:
        """Load the lines that parse and keep the rules of the sales table; return them, one for each sale.

        Of several lines for one sale the last one counts, by file and line.  Rejected lines
        are stored with the field that doesn't parse or the rules they break.  A line that
        comes again changes nothing, and a load that stopped can be run again.
        """
        whole = landing if "line" in landing.columns else landing.withColumn("line", F.lit(None).cast("string"))
        torn = whole.where("line IS NOT NULL").dropDuplicates(list(LINE_KEY)).withColumn("reasons", F.array(F.lit("fields")))
        lines = whole.where("line IS NULL").select(*LINE_KEY, *SALE_COLUMNS)
        parsed, unparsed = parse_landing(lines)
        checkpoint_root(self.wh.spark)
        checked = with_rules(parsed, check_key=False).checkpoint()
        broken = checked.where(F.size("rules") > 0).select(*LINE_KEY, *[F.col(c).cast("string") for c in SALE_COLUMNS], F.col("rules").alias("reasons"))
        refused = unparsed.withColumn("reasons", F.array("failed_column")).drop("failed_column").unionByName(broken)
        by_file = lambda: F.left(F.md5("source_file"), F.lit(1))
        upsert_into(self.rejected, refused.unionByName(torn, allowMissingColumns=True), LINE_KEY, by_file)

        batch = latest_line_per_sale(checked.where(F.size("rules") == 0)).checkpoint()
        unknown = {c: F.lit(None).cast(BRONZE_SCHEMA[c].dataType) for c in ("Copy_Run_ID", "Ingested_At")}  # no copy run brought them
        sales = silver_sales(batch.withColumns(unknown))
        held = {part for part in self.wh.silver.parts() if part.startswith(UPLOADED)}
        self.wh.silver.write(sales.subtract(self.wh.silver.read(held)), F.lit(f"{UPLOADED}-{len(held)}"))
        self.wh.star.load_dimensions(sales)
        self.wh.star.load_fact(sales, one_row_per_sale=True)
        self.wh.releases.publish()
        return batch


def load_increment_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all of bronze, then the uploaded lines; return the whole fact and which rows the lines wrote."""
    wh = loaded_warehouse(spark, read_bronze(spark, tables_dir), root or new_work_dir(spark, "increments"))
    batch = IncrementFiles(wh).load(read_landing(spark, tables_dir))
    return with_origin(wh, batch)


def with_origin(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """The fact with its dimensions; ``from_increment`` tells the sales of ``batch``."""
    written = batch.select("Transaction_ID", F.lit(True).alias("from_increment"))
    return wh.star.enriched().join(written, "Transaction_ID", "left").fillna(False, ["from_increment"])
