"""Contract, quality and copy-run checks agree with independent DuckDB statements."""

import pytest

from starforge.functions.scalars import utc_text
from starforge.plans import quality
from starforge.plans import sql as oracle
from helpers import assert_same_rows, duckdb_rows


def test_schema_conformance_of_shipped_bronze(spark, sf001):
    rows = {r.column_name: r for r in quality.bronze_schema_conformance(spark, sf001).collect()}
    assert len(rows) == 19
    assert rows["Revenue"].found_type == "decimal(10,2)" and rows["Revenue"].status == "ok"
    assert rows["Copy_Run_ID"].status == "extra" and rows["Ingested_At"].status == "extra"
    assert sum(r.status == "ok" for r in rows.values()) == 17


def test_schema_conformance_reports_drift():
    from pyspark.sql import types as T

    drifted = T.StructType([T.StructField("Store_ID", T.IntegerType()), T.StructField("Extra", T.StringType())])
    got = {r[0]: r[3] for r in quality.schema_conformance(drifted)}
    assert got["Store_ID"] == "type_mismatch"
    assert got["Extra"] == "extra"
    assert got["Revenue"] == "missing"


@pytest.mark.parametrize("dataset", ["odd", "sf001"])
def test_store_name_history_matches_sql(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    got = quality.store_name_history(spark, tables_dir)
    expected = duckdb_rows(tables_dir, oracle.statement("store_name_history"))
    assert_same_rows(got, expected)


def test_store_name_history_across_chunks(spark):
    # made-up sales of one store renamed and renamed back, split over many range partitions
    names = ["North"] * 40 + [None] * 5 + ["Harbour"] * 30 + ["North"] * 25
    rows = [("S1", f"T{i:04d}", n) for i, n in enumerate(names)] + [("S2", "T9999", "Solo")]
    df = spark.createDataFrame(rows, "Store_ID string, Transaction_ID string, StoreName string").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        got = sorted(tuple(r) for r in quality.store_name_history_of(df).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert got == [
        ("S1", 1, "North", "T0000", "T0039", 40, False),
        ("S1", 2, None, "T0040", "T0044", 5, False),
        ("S1", 3, "Harbour", "T0045", "T0074", 30, False),
        ("S1", 4, "North", "T0075", "T0099", 25, True),
        ("S2", 1, "Solo", "T9999", "T9999", 1, True),
    ]


def test_store_name_history_has_more_chunks_for_more_sales(spark, monkeypatch):
    # made-up sales of one store, renamed after every tenth
    rows = [("S1", f"T{i:04d}", f"Name {i // 10 % 3}") for i in range(100)]
    df = spark.createDataFrame(rows, "Store_ID string, Transaction_ID string, StoreName string")
    monkeypatch.setattr(quality, "SALES_PER_CHUNK", 8)
    history = quality.store_name_history_of(df, len(rows))
    got = sorted(tuple(r) for r in history.collect())
    assert got == [("S1", k + 1, f"Name {k % 3}", f"T{10 * k:04d}", f"T{10 * k + 9:04d}", 10, k == 9) for k in range(10)]


def test_column_profile_renders_timestamps_in_utc(spark, odd):
    utc = {r.column_name: (r.min_value, r.max_value) for r in quality.column_profile(spark, odd).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = {r.column_name: (r.min_value, r.max_value) for r in quality.column_profile(spark, odd).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_schema_conformance_of_a_changed_table(spark, odd, scratch_dir):
    changed = spark.read.parquet(f"{odd}/bronze_sales.parquet").drop("Category").selectExpr("*", "1 AS Loyalty_Points")
    changed.limit(5).write.parquet(f"{scratch_dir}/bronze_sales.parquet")
    found = {r.column_name: (r.found_type, r.status) for r in quality.bronze_schema_conformance(spark, scratch_dir).collect()}
    assert found["Category"] == (None, "missing") and found["Loyalty_Points"] == ("int", "extra")


def test_utc_text_in_the_hour_that_summer_time_skips(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        times = spark.sql("SELECT timestamp_micros(m) AS t FROM VALUES (1710037800000001), (-1), (NULL) AS v(m)")
        got = [r[0] for r in times.select(utc_text("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-03-10 02:30:00.000001", "1969-12-31 23:59:59.999999", None]


def test_profile_counts_the_values_of_each_column_apart(spark):
    """One aggregate over the values of all columns would hold them all in a task's memory."""
    plan = quality.column_profile_of(spark.createDataFrame([(1, "a"), (2, "a")], "x long, y string"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") <= 1 and "column_name#" in plan
