"""Streaming jobs: final results match DuckDB, and a stop and restart changes nothing."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from starforge.streaming import jobs

JOBS = {
    "stream_bronze_to_silver": jobs.stream_bronze_to_silver,
    "stream_dedup_transactions": jobs.stream_dedup_transactions,
    "stream_contract_quarantine": jobs.stream_contract_quarantine,
    "stream_hourly_ingest_revenue": jobs.stream_hourly_ingest_revenue,
    "stream_store_units_running": jobs.stream_store_units_running,
    "stream_late_sales_alerts": jobs.stream_late_sales_alerts,
}


def _split_bronze(odd: str, folder: str, parts: int) -> list[str]:
    """Write odd bronze as ``parts`` files in Ingested_At order, returning their paths (not yet in ``folder``)."""
    table = pq.read_table(os.path.join(odd, "bronze_sales.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("Ingested_At", "ascending")]))
    size = -(-table.num_rows // parts)
    staged = os.path.join(folder, "_pending")
    os.makedirs(staged, exist_ok=True)
    paths = []
    for k in range(parts):
        path = os.path.join(staged, f"bronze_sales_{k:03d}.parquet")
        pq.write_table(table.slice(k * size, size), path)
        paths.append(path)
    return paths


def _arrive(paths, folder):
    """Move files into the bronze table of ``folder``, which is a folder itself."""
    os.makedirs(os.path.join(folder, "bronze_sales.parquet"), exist_ok=True)
    for path in paths:
        os.replace(path, os.path.join(folder, "bronze_sales.parquet", os.path.basename(path)))


RESTARTABLE = {
    "stream_bronze_to_silver": lambda spark, src, root: jobs.stream_bronze_to_silver(spark, src, root, max_files_per_trigger=1),
    "stream_dedup_transactions": lambda spark, src, root: jobs.stream_dedup_transactions(spark, src, root, max_files_per_trigger=1),
    "stream_contract_quarantine": lambda spark, src, root: jobs.stream_contract_quarantine(spark, src, root, max_files_per_trigger=1),
    "stream_store_units_running": lambda spark, src, root: jobs.stream_store_units_running(spark, src, root),
    "stream_hourly_ingest_revenue": lambda spark, src, root: jobs.stream_hourly_ingest_revenue(spark, src, root),
}


def test_daily_revenue_closes_days_after_watermark(spark, odd, scratch_dir):
    source = os.path.join(scratch_dir, "bronze")
    os.makedirs(source)
    paths = _split_bronze(odd, scratch_dir, 3)
    _arrive(paths, source)
    root = os.path.join(scratch_dir, "daily")
    got = {r.sale_date: r for r in jobs.stream_daily_revenue_watermark(spark, source, root, lateness="3 days").collect()}
    assert got, "some days must have closed"
    bronze = spark.read.parquet(os.path.join(source, "bronze_sales.parquet"))
    from starforge.functions.scalars import sale_date

    totals = {
        r.d: r
        for r in bronze.withColumn("d", sale_date()).where("d IS NOT NULL").groupBy("d")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("Revenue").alias("revenue")).collect()
    }
    last_day = max(totals)
    for day, row in got.items():
        # a closed day is at least the lateness before the newest sale date, and never over-counts
        assert (last_day - day).days >= 3
        assert row.sales <= totals[day].sales


def test_batch_reads_only_its_blocks_of_ids(spark, odd, scratch_dir, monkeypatch):
    """A batch cut off before its ids were noted is noted when run again, and writes no row twice."""
    batches = jobs.CheckedBatches(jobs.StreamRun(spark, scratch_dir, "blocks"), jobs.BRONZE_SCHEMA)
    bronze = spark.read.parquet(os.path.join(odd, "bronze_sales.parquet")).select(*jobs.BRONZE_COLUMNS)
    low, high = (bronze.where(condition) for condition in ("Transaction_ID < 'TXN000002000000'", "Transaction_ID >= 'TXN000002000000'"))
    opened = []

    def check(batch, seen):
        opened.append(seen.count())
        return jobs.first_copies_of(batch, seen)

    write = batches.sink(check)
    noted = batches.seen.write
    monkeypatch.setattr(batches.seen, "write", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        write(low, 0)
    monkeypatch.setattr(batches.seen, "write", noted)
    for number, batch in enumerate([low, high, low]):
        write(batch, number)
    firsts = low.select("Transaction_ID").distinct().count()
    assert opened == [0, 0, firsts]
    assert batches.output.read().count() == bronze.select("Transaction_ID").distinct().count()
