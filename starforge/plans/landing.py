"""Increment files uploaded by stores: strict parsing, file summaries and merging into sales.

Each landing row is one text line of an uploaded CSV file, split into the 17
sale fields but not parsed.  A field is accepted only when it is exactly a
literal of its declared type: an optional minus and digits for integers within
the type's range, plus an optional point and at most ``scale`` digits for
decimals within the precision.  Currency signs, thousands separators, percent
signs, spaces and empty text are rejected, never guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.scalars import parse_exact
from starforge.operators.sieve import sifted
from starforge.operators.upsert import upsert_null_safe
from starforge.operators.versions import current_whole_sales
from starforge.schema import SALE_COLUMNS, SALE_FIELDS
from starforge.session import new_work_dir
from starforge.sources.snapshots import SnapshotTable
from starforge.sources.tables import read_bronze, table_path

LINE_KEY = ("source_file", "line_no")

# Landing rows as uploaded: file and line number, then the 17 sale fields as text.
LANDING_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in SALE_COLUMNS]
)
PARSED_COLUMNS = [*LINE_KEY, *SALE_COLUMNS]
NUMERIC_FIELDS = [(name, dt) for name, dt in SALE_FIELDS if not isinstance(dt, T.StringType)]


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows read with the declared text schema, never an inferred one."""
    return spark.read.schema(LANDING_SCHEMA).parquet(table_path(tables_dir, "landing_sales"))


def is_header(columns=SALE_COLUMNS) -> Column:
    """True when every field equals its own column name (a header line repeated inside a file)."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.coalesce(F.col(name) == F.lit(name), F.lit(False))
    return cond


def distinct_lines(landing: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); repeated deliveries of a line are identical copies."""
    return landing.dropDuplicates(list(LINE_KEY))


def annotate_lines(lines: DataFrame) -> DataFrame:
    """Add the typed sale columns, ``_header`` and ``failed_column`` (first field that does not parse)."""
    typed = {name: parse_exact(F.col(name), dt) for name, dt in NUMERIC_FIELDS}
    failures = [F.when(F.col(name).isNotNull() & typed[name].isNull(), F.lit(name)) for name, _ in NUMERIC_FIELDS]
    return lines.select(
        *LINE_KEY,
        *[typed[name].alias(name) if name in typed else F.col(name) for name in SALE_COLUMNS],
        is_header().alias("_header"),
        F.coalesce(*failures).alias("failed_column"),
    )


def parse_landing(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed lines typed as sales, rejected lines with the raw text and their first failing column)."""
    lines = distinct_lines(landing)
    annotated = annotate_lines(lines).where(~F.col("_header"))
    parsed = annotated.where(F.col("failed_column").isNull()).select(*PARSED_COLUMNS)
    rejected = (
        lines.join(annotated.where(F.col("failed_column").isNotNull()).select(*LINE_KEY, "failed_column"), list(LINE_KEY))
        .select(*LINE_KEY, *SALE_COLUMNS, "failed_column")
    )
    return parsed, rejected


def ingest_landing(landing: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse once and write parsed and rejected lines in one pass, partitioned by outcome."""
    lines = distinct_lines(landing)
    annotated = annotate_lines(lines).where(~F.col("_header"))
    raw = lines.select(*LINE_KEY, F.struct(*[F.col(c) for c in SALE_COLUMNS]).alias("raw"))
    outcome = F.when(F.col("failed_column").isNull(), F.lit("parsed")).otherwise(F.lit("rejected"))
    annotated.join(raw, list(LINE_KEY)).withColumn("outcome", outcome).drop("_header").write.mode(
        "errorifexists"
    ).partitionBy("outcome").parquet(out_path)
    written = landing.sparkSession.read.parquet(out_path)
    parsed = written.where(F.col("outcome") == "parsed").select(*PARSED_COLUMNS)
    rejected = written.where(F.col("outcome") == "rejected").select(
        *LINE_KEY, *[F.col(f"raw.{c}").alias(c) for c in SALE_COLUMNS], "failed_column"
    )
    return parsed, rejected


def ingest_landing_csv(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse the landing lines, write parsed and quarantined lines, and return the parsed ones."""
    parsed, _ = ingest_landing(read_landing(spark, tables_dir), out_path or new_work_dir(spark, "landing_parsed"))
    return parsed


def landing_file_summary_of(landing: DataFrame) -> DataFrame:
    """Per uploaded file: lines, repeats, header repeats, parsed and rejected lines, line range."""
    per_line = landing.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in SALE_COLUMNS]
    )
    annotated = annotate_lines(per_line).join(per_line.select(*LINE_KEY, "_copies"), list(LINE_KEY))
    parsed = ~F.col("_header") & F.col("failed_column").isNull()
    rejected = ~F.col("_header") & F.col("failed_column").isNotNull()
    return (
        annotated.groupBy("source_file")
        .agg(
            F.sum("_copies").cast("long").alias("lines"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.count_if(F.col("_header")).alias("header_lines"),
            F.count_if(parsed).alias("parsed_lines"),
            F.count_if(rejected).alias("rejected_lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .select(
            "source_file",
            "lines",
            "distinct_lines",
            (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
            "header_lines",
            "parsed_lines",
            "rejected_lines",
            "first_line_no",
            "last_line_no",
        )
    )


def landing_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_file_summary_of(read_landing(spark, tables_dir))


def _same_sale(left: DataFrame, right: DataFrame) -> Column:
    cond = left["Transaction_ID"] == right["Transaction_ID"]
    for name in SALE_COLUMNS:
        if name != "Transaction_ID":
            cond = cond & left[name].eqNullSafe(right[name])
    return cond


def landing_already_stored_of(parsed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Parsed lines whose Transaction_ID bronze holds: how many copies, and whether one is identical.

    Bronze is first cut down to the ids the landing lines carry (a semi-join), so
    copies are counted and versions deduplicated only for those ids.
    """
    wanted = parsed.where(F.col("Transaction_ID").isNotNull()).select("Transaction_ID").distinct()
    likely, _ = sifted(bronze, wanted, "Transaction_ID")
    relevant = likely.join(wanted, "Transaction_ID", "left_semi")
    copies = relevant.groupBy("Transaction_ID").agg(F.count(F.lit(1)).alias("bronze_copies"))
    versions = relevant.select(*SALE_COLUMNS).distinct()
    stored = parsed.join(copies, "Transaction_ID")
    identical = (
        stored.alias("l")
        .join(versions.alias("b"), _same_sale(stored.alias("l"), versions.alias("b")), "left_semi")
        .select(*LINE_KEY)
        .withColumn("same_values", F.lit(True))
    )
    return stored.join(identical, list(LINE_KEY), "left").select(
        *LINE_KEY, "Transaction_ID", "bronze_copies", F.coalesce("same_values", F.lit(False)).alias("same_values")
    )


def landing_already_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed, _ = parse_landing(read_landing(spark, tables_dir))
    return landing_already_stored_of(parsed, read_bronze(spark, tables_dir))


def latest_line_per_sale(parsed: DataFrame) -> DataFrame:
    """One parsed line per Transaction_ID: the greatest (source_file, line_no)."""
    others = [c for c in SALE_COLUMNS if c != "Transaction_ID"]
    return (
        parsed.groupBy("Transaction_ID")
        .agg(F.max_by(F.struct(*others), F.struct(*LINE_KEY)).alias("_v"))
        .select(*[F.col(f"_v.{c}").alias(c) if c != "Transaction_ID" else F.col(c) for c in SALE_COLUMNS])
    )


def merge_landing_into_sales(target: DataFrame, parsed: DataFrame) -> DataFrame:
    """Type 1 merge by Transaction_ID: source ids take every source value, other target rows stay.

    A line without an id replaces the stored row without one, so that a rerun changes
    nothing; rows from earlier merges keep their ``from_landing`` mark.
    """
    marked = target if "from_landing" in target.columns else target.withColumn("from_landing", F.lit(False))
    source = latest_line_per_sale(parsed).withColumn("from_landing", F.lit(True))
    return upsert_null_safe(marked.select(*SALE_COLUMNS, "from_landing"), source, ["Transaction_ID"])


def landing_upsert_into_sales(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge parsed landing lines into the current sales and publish the merged table."""
    table = SnapshotTable(spark, root or new_work_dir(spark, "sales_merged"))
    target = table.read() if table.exists() else current_whole_sales(read_bronze(spark, tables_dir), SALE_COLUMNS)
    parsed, _ = parse_landing(read_landing(spark, tables_dir))
    table.publish(merge_landing_into_sales(target, parsed))
    return table.read()
