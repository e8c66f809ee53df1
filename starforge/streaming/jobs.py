"""Structured Streaming jobs over bronze.

Bronze is a folder that copy runs keep adding Parquet files to, which makes it a
natural file stream source.  Every job keeps its progress in a checkpoint folder,
so it can be stopped at any point and started again: sources resume from the
recorded offsets, stateful operators restore their state, and each sink is either
Spark's exactly-once file sink or an idempotent per-batch write.

Jobs run with ``availableNow`` triggers here (process what has arrived, then
stop), the usual way to run a stream on a schedule; the same query runs
continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.scalars import sale_date, utc_wall_clock, with_silver_columns
from starforge.operators.contract import with_rules
from starforge.operators.sieve import repeated_keys, sifted
from starforge.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from starforge.session import new_work_dir
from starforge.sources.parts import PartedTable
from starforge.sources.snapshots import BatchFolderTable, SnapshotTable
from starforge.sources.tables import table_path

def read_bronze_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The bronze table as a stream of its files, whether it is one file or a folder that files arrive in."""
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a pattern that matches the table alone: a stream takes a plain path for a folder
    return reader.parquet(table_path(tables_dir, "bronze_sale[s]"))


def _run(writer, name: str) -> None:
    query = writer.queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()


def _to_files(stream: DataFrame, checkpoint: str, path: str, name: str, partition_by: str | None = None) -> None:
    """Append a stream to a Parquet folder with Spark's exactly-once file sink."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    _run(writer.option("path", path), name)


def _to_batches(stream: DataFrame, checkpoint: str, sink, name: str, mode: str = "append") -> None:
    """Hand each micro-batch to ``sink(batch, batch_id)``."""
    _run(stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink), name)


class StreamRun:
    """Locations of one streaming job: its checkpoint and its output."""

    def __init__(self, spark: SparkSession, root: str | None, label: str):
        self.spark = spark
        self.root = (root or new_work_dir(spark, label)).rstrip("/")
        self.checkpoint = f"{self.root}/_checkpoint"
        self.output = f"{self.root}/output"


# ---------------------------------------------------------------- stateless: silver and late alerts


def stream_silver(stream: DataFrame, run: StreamRun) -> DataFrame:
    """Append every bronze row with the derived silver columns; the file sink writes each row once."""
    silver = with_silver_columns(stream.select(*BRONZE_COLUMNS)).select(*SILVER_COLUMNS)
    _to_files(silver, run.checkpoint, run.output, "bronze_to_silver")
    return run.spark.read.schema(SILVER_SCHEMA).parquet(run.output).select(*SILVER_COLUMNS)


def stream_bronze_to_silver(
    spark: SparkSession, tables_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep silver up to date from the bronze stream; rerunning resumes from saved progress."""
    run = StreamRun(spark, root, "stream_silver")
    return stream_silver(read_bronze_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger), run)


LATE_ALERT_SCHEMA = "Transaction_ID string, Copy_Run_ID bigint, sale_date date, Ingested_At timestamp, lag_days int"


def late_sales(stream: DataFrame, lag_days: int = 7) -> DataFrame:
    """Rows whose sale date lies more than ``lag_days`` calendar days before their UTC ingest date."""
    dated = stream.withColumn("sale_date", sale_date()).where(F.col("sale_date").isNotNull())
    tz = stream.sparkSession.conf.get("spark.sql.session.timeZone")
    lag = F.datediff(F.to_date(utc_wall_clock("Ingested_At", tz)), F.col("sale_date"))
    return dated.withColumn("lag_days", lag.cast("int")).where(F.col("lag_days") > lag_days).select(
        "Transaction_ID", "Copy_Run_ID", "sale_date", "Ingested_At", "lag_days"
    )


def stream_late_sales_alerts(spark: SparkSession, tables_dir: str, root: str | None = None, lag_days: int = 7) -> DataFrame:
    run = StreamRun(spark, root, "late_alerts")
    alerts = late_sales(read_bronze_stream(spark, tables_dir), lag_days)
    _to_files(alerts, run.checkpoint, run.output, "late_sales_alerts")
    return spark.read.schema(LATE_ALERT_SCHEMA).parquet(run.output)


# ---------------------------------------------------------------- first copy wins, and the contract


#: Ids that begin with the same characters share a block; of 15 characters, 9 leave a million ids.
BLOCK_CHARACTERS = 9
SEEN_BLOCKS = 4096
SEEN_SCHEMA = T.StructType([BRONZE_SCHEMA["Transaction_ID"]])


class CheckedBatches:
    """The batches a stream wrote, and the ids in them in blocks, so that a batch reads only the blocks it needs.

    Ids grow with time, so a batch lies in the newest blocks and, for late rows, in a few others.
    """

    def __init__(self, run: StreamRun, schema: T.StructType):
        self.output = BatchFolderTable(run.spark, run.output, schema)
        self.seen = PartedTable(run.spark, f"{run.root}/seen_ids", SEEN_SCHEMA)
        self._block = F.concat(F.lit("b"), F.pmod(F.xxhash64(F.left("Transaction_ID", F.lit(BLOCK_CHARACTERS))), F.lit(SEEN_BLOCKS)))

    def sink(self, check: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        """A sink that writes ``check(batch, ids of earlier batches)``.

        The ids are noted after the batch is written.  A batch that is run again finds its
        folder, writes no row twice and only notes its ids, which the next batch relies on.
        """

        def write(batch: DataFrame, batch_id: int) -> None:
            name = f"{batch_id:012d}"
            if name not in self.output.batches():
                blocks = {row[0] for row in batch.select(self._block).distinct().collect()}  # SEEN_BLOCKS at most
                self.output.append(check(batch, self.seen.read(blocks)), name)
            written = batch.sparkSession.read.schema(SEEN_SCHEMA).parquet(f"{self.output.root}/batch={name}")
            self.seen.write(written.where("Transaction_ID IS NOT NULL").distinct(), self._block)

        return write


def first_copies_of(batch: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Per Transaction_ID not seen before: its earliest copy in the batch (lowest run on a tie).

    Only ids that the batch holds several times are grouped.  ``min_by`` is combined
    map-side, so an id copied onto many rows never gathers in one task.
    """
    others = [c for c in BRONZE_COLUMNS if c != "Transaction_ID"]
    several, single = sifted(batch.select(*BRONZE_COLUMNS), repeated_keys(batch, "Transaction_ID"), "Transaction_ID")
    first = (
        several.groupBy("Transaction_ID")
        .agg(F.min_by(F.struct(*others), F.struct("Ingested_At", "Copy_Run_ID")).alias("_v"))
        .select("Transaction_ID", *[F.col(f"_v.{c}").alias(c) for c in others])
        .unionByName(single)
    )
    return first.join(seen_ids.select("Transaction_ID"), "Transaction_ID", "left_anti").select(*BRONZE_COLUMNS)


def stream_dedup_transactions(spark: SparkSession, tables_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each Transaction_ID on once, the first copy to arrive winning, across restarts.

    Each micro-batch is reduced to one earliest copy per id, ids already passed on
    by earlier batches are removed, and the result lands as one batch folder
    renamed into place.  A batch re-run after a failure finds its folder and
    writes nothing, so no id is emitted twice.
    """
    run = StreamRun(spark, root, "dedup")
    batches = CheckedBatches(run, BRONZE_SCHEMA)
    stream = read_bronze_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger).select(*BRONZE_COLUMNS)
    _to_batches(stream, run.checkpoint, batches.sink(first_copies_of), "dedup_transactions")
    return batches.output.read()


CHECKED_STREAM_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields + [T.StructField("rules", T.ArrayType(T.StringType())), T.StructField("status", T.StringType())]
)


def check_batch(batch: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Contract rules for one micro-batch; the key rule fails every copy after the first to arrive.

    The first arrival of an id is its row with the least (Ingested_At, Copy_Run_ID),
    one of several identical rows being chosen by a row id; it passes the key rule
    unless an earlier batch already brought the id.  The first arrival per id is an
    aggregate, not a window, so many copies of one id do not meet in one task.
    """
    rows = with_rules(batch.select(*BRONZE_COLUMNS), check_key=False).withColumn("_row", F.monotonically_increasing_id())
    arrival = F.struct("Ingested_At", "Copy_Run_ID", "_row")
    first = rows.groupBy("Transaction_ID").agg(F.min(arrival).alias("_first"))
    seen = seen_ids.select("Transaction_ID").distinct().withColumn("_seen", F.lit(True))
    marked = rows.join(first, "Transaction_ID", "left").join(seen, "Transaction_ID", "left")
    repeated = F.col("Transaction_ID").isNotNull() & (
        F.coalesce(F.col("_seen"), F.lit(False)) | (arrival != F.col("_first"))
    )
    rules = F.when(repeated, F.concat(F.col("rules"), F.array(F.lit("check_primary_key")))).otherwise(F.col("rules"))
    checked = marked.withColumn("rules", rules)
    status = F.when(F.size("rules") == 0, F.lit("valid")).otherwise(F.lit("quarantine"))
    return checked.withColumn("status", status).select(*CHECKED_STREAM_SCHEMA.fieldNames())


def stream_contract_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate bronze as it streams in; valid rows and the quarantine are written per batch.

    Returns the quarantine; ``valid_stream_output`` reads the rows passed on.
    """
    run = StreamRun(spark, root, "contract_stream")
    batches = CheckedBatches(run, CHECKED_STREAM_SCHEMA)
    stream = read_bronze_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    _to_batches(stream, run.checkpoint, batches.sink(check_batch), "contract_quarantine")
    written = batches.output.read()
    return written.where(F.col("status") == "quarantine").select("Transaction_ID", "Copy_Run_ID", "Ingested_At", "rules")


def valid_stream_output(spark: SparkSession, root: str) -> DataFrame:
    """The rows a contract stream passed on."""
    table = BatchFolderTable(spark, f"{root.rstrip('/')}/output", CHECKED_STREAM_SCHEMA)
    return table.read().where(F.col("status") == "valid").select(*BRONZE_COLUMNS)


# ---------------------------------------------------------------- streaming aggregates merged into tables


def _merge_updates(table: SnapshotTable, keys: list[str]):
    """A foreachBatch sink: upsert the updated aggregate rows of each batch into ``table``.

    Re-running a batch after a failure produces the same rows, so the upsert is idempotent.
    """

    def merge(updates: DataFrame, batch_id: int) -> None:
        current = table.read()
        if current is None:
            table.publish(updates)
            return
        condition = None
        for k in keys:
            term = current[k].eqNullSafe(updates[k])
            condition = term if condition is None else condition & term
        kept = current.join(updates.select(*keys), condition, "left_anti").select(*current.columns)
        table.publish(kept.unionByName(updates.select(*current.columns)))

    return merge


def hourly_ingest(stream: DataFrame) -> DataFrame:
    """Rows, revenue and units per tumbling UTC hour of Ingested_At and copy run; the state holds numbers only."""
    return (
        stream.withWatermark("Ingested_At", "1 hour")
        .groupBy(F.window("Ingested_At", "1 hour"), "Copy_Run_ID")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("Revenue").cast("decimal(20,2)").alias("revenue"),
            F.sum("Units_Sold").cast("long").alias("units"),
        )
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "Copy_Run_ID", "rows", "revenue", "units")
    )


def hourly_totals(by_run: DataFrame) -> DataFrame:
    """The hours with the figures of their runs added up, and how many runs there were."""
    return by_run.groupBy("window_start", "window_end").agg(
        F.sum("rows").alias("rows"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("units").alias("units"),
        F.count("Copy_Run_ID").alias("runs"),
    )


def stream_hourly_ingest_revenue(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Hourly ingest throughput; each batch merges the hours and runs it changed into the stored table."""
    run = StreamRun(spark, root, "hourly_ingest")
    table = SnapshotTable(spark, run.output)
    query = hourly_ingest(read_bronze_stream(spark, tables_dir))
    _to_batches(query, run.checkpoint, _merge_updates(table, ["window_start", "Copy_Run_ID"]), "hourly_ingest_revenue", "update")
    return hourly_totals(table.read())


def store_running_totals(stream: DataFrame) -> DataFrame:
    """Live rows, units and revenue per Store_ID (null is a store of its own)."""
    return stream.groupBy("Store_ID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("Units_Sold").cast("long").alias("units"),
        F.sum("Revenue").cast("decimal(20,2)").alias("revenue"),
    )


def stream_store_units_running(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running totals per store; the aggregation state in the checkpoint carries them across restarts."""
    run = StreamRun(spark, root, "store_running")
    table = SnapshotTable(spark, run.output)
    query = store_running_totals(read_bronze_stream(spark, tables_dir))
    _to_batches(query, run.checkpoint, _merge_updates(table, ["Store_ID"]), "store_units_running", "update")
    return table.read()


def daily_revenue_closed(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Revenue per sale day, emitted once the event-time watermark has passed the day.

    The event time is the sale date (midnight UTC); rows arriving after their day
    has closed are dropped by the watermark.
    """
    dated = stream.withColumn("_sale_ts", F.timestamp_seconds(F.unix_date(sale_date()) * 86400)).where(F.col("_sale_ts").isNotNull())
    return (
        dated.withWatermark("_sale_ts", lateness)
        .groupBy(F.window("_sale_ts", "1 day"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("Revenue").cast("decimal(20,2)").alias("revenue"),
            F.sum("Units_Sold").cast("long").alias("units"),
        )
        .select(F.date_from_unix_date((F.unix_seconds("window.start") / 86400).cast("int")).alias("sale_date"), "sales", "revenue", "units")
    )


def stream_daily_revenue_watermark(
    spark: SparkSession, tables_dir: str, root: str | None = None, lateness: str = "3 days"
) -> DataFrame:
    """Closed days of revenue by sale date, appended to a Parquet folder as each day closes."""
    run = StreamRun(spark, root, "daily_revenue")
    query = daily_revenue_closed(read_bronze_stream(spark, tables_dir), lateness)
    _to_files(query, run.checkpoint, run.output, "daily_revenue_watermark")
    return spark.read.schema("sale_date date, sales bigint, revenue decimal(20,2), units bigint").parquet(run.output)
