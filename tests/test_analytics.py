"""Sketches, sampling and models: checked against exact answers, error bounds or held-out quality."""

import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starforge.operators.versions import current_sales
from starforge.plans import analytics
from starforge.plans import sql as oracle
from starforge.sources.tables import read_bronze
from helpers import assert_same_rows, duckdb_rows

CURRENT = """
WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
)
"""


@pytest.mark.parametrize("dataset", ["odd", "sf001"])
def test_distinct_products_within_bound(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    exact = duckdb_rows(tables_dir, "SELECT Store_ID, count(*) AS rows, count(DISTINCT Product_SKU) AS d FROM bronze_sales GROUP BY Store_ID")
    truth = {r.Store_ID: (r.rows, r.d) for r in exact.itertuples()}
    got = analytics.approx_distinct_products_by_store(spark, tables_dir).collect()
    assert len(got) == len(truth)
    for r in got:
        rows, d = truth[r.Store_ID if r.Store_ID is not None else None] if r.Store_ID is not None else next(
            v for k, v in truth.items() if k is None or (isinstance(k, float) and math.isnan(k))
        )
        assert r.rows == rows
        assert abs(r.products_est - d) <= 0.1 * d + 1


@pytest.mark.parametrize("dataset", ["odd", "sf001"])
def test_revenue_quantiles_within_rank_bound(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    values = duckdb_rows(tables_dir, CURRENT + "SELECT Category, Revenue FROM cur WHERE Category IS NOT NULL AND Revenue IS NOT NULL")
    groups = {}
    for r in values.itertuples():
        groups.setdefault(r.Category, []).append(float(r.Revenue))
    got = analytics.approx_revenue_quantiles_by_category(spark, tables_dir).collect()
    assert {r.Category for r in got} == set(groups)
    for r in got:
        xs = sorted(groups[r.Category])
        n = len(xs)
        assert r.sales == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == float(v)]
            assert ranks and min(ranks) <= hi and max(ranks) >= lo, (r.Category, q, v)


@pytest.mark.parametrize("dataset", ["odd", "sf001"])
def test_top_vendors_bounds(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    exact = duckdb_rows(tables_dir, "SELECT Vendor_ID, count(*) AS c FROM bronze_sales WHERE Vendor_ID IS NOT NULL GROUP BY Vendor_ID")
    counts = dict(zip(exact.Vendor_ID, exact.c))
    total = sum(counts.values())
    got = {r.Vendor_ID: r.est_rows for r in analytics.approx_top_vendors(spark, tables_dir).collect()}
    for vendor, c in counts.items():
        if c >= 0.012 * total:
            assert vendor in got
        if c < 0.008 * total:
            assert vendor not in got
    for vendor, est in got.items():
        assert abs(est - counts[vendor]) <= 0.001 * total


@pytest.mark.parametrize("dataset", ["odd", "sf001"])
def test_stratified_sample_bounds(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    sizes = duckdb_rows(tables_dir, CURRENT + "SELECT Store_ID, count(*) AS n FROM cur WHERE Store_ID IS NOT NULL GROUP BY Store_ID")
    sample = analytics.sample_sales_by_store(spark, tables_dir, seed=3)
    kept = {r.Store_ID: r.k for r in sample.groupBy("Store_ID").agg(F.count(F.lit(1)).alias("k")).collect()}
    for store, n in zip(sizes.Store_ID, sizes.n):
        f = 0.01 if n >= 10000 else 0.1
        assert abs(kept.get(store, 0) - f * n) <= 4 * math.sqrt(f * n) + 2
    assert sample.select("Transaction_ID").distinct().count() == sample.count()
    again = analytics.sample_sales_by_store(spark, tables_dir, seed=3)
    assert sorted(r[0] for r in again.select("Transaction_ID").collect()) == sorted(
        r[0] for r in sample.select("Transaction_ID").collect()
    )


@pytest.mark.parametrize("dataset", ["odd", "sf001"])
def test_regression_matches_sql(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    got = analytics.discount_units_regression(spark, tables_dir)
    expected = duckdb_rows(tables_dir, oracle.statement("discount_units_regression"))
    assert_same_rows(got, expected, float_columns={"slope", "intercept", "r2"})


def test_regression_by_hand(spark):
    # made-up sales: a perfect line, a constant discount, and a single sale
    rows = [("A", 1, 0.0), ("A", 3, 0.1), ("A", 5, 0.2), ("B", 2, 0.05), ("B", 4, 0.05), ("C", 7, 0.3)]
    df = spark.createDataFrame(rows, "Category string, Units_Sold int, Discount_Applied double").withColumn(
        "Discount_Applied", F.col("Discount_Applied").cast("decimal(4,3)")
    )
    got = {r.Category: r for r in analytics.discount_units_regression_of(df).collect()}
    assert got["A"].slope == pytest.approx(20.0) and got["A"].intercept == pytest.approx(1.0)
    assert got["A"].r2 == pytest.approx(1.0)
    assert got["B"].slope is None and got["B"].r2 is None and got["B"].intercept == pytest.approx(3.0)
    assert got["C"].n == 1 and got["C"].slope is None and got["C"].intercept == pytest.approx(7.0)


def _auc(pairs):
    pairs = sorted(pairs)
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if pairs[k][1] == 1)
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_channel_propensity_quality(spark, sf001):
    scored = analytics.channel_propensity_model(spark, sf001)
    cur = current_sales(read_bronze(spark, sf001), ["Sales_Channel", "Year"])
    labels = cur.where("Year = 2024 AND Sales_Channel IN ('Online', 'In-Store')").select(
        "Transaction_ID", (F.col("Sales_Channel") == "Online").cast("int").alias("y")
    )
    joined = scored.join(labels, "Transaction_ID").collect()
    assert len(joined) == scored.count() == labels.count()
    assert all(0.0 <= r.p_online <= 1.0 for r in joined)
    assert _auc([(r.p_online, r.y) for r in joined]) >= 0.65
    mean_p = sum(r.p_online for r in joined) / len(joined)
    share = sum(r.y for r in joined) / len(joined)
    assert abs(mean_p - share) <= 0.05


def test_channel_propensity_after_observed_counts(spark, sf0001):
    """Counting rows while they are written must not keep the same session from scoring sales."""
    counts = Observation()
    spark.range(3).observe(counts, F.count(F.lit(1)).alias("rows")).collect()
    assert counts.get == {"rows": 3}
    assert len(analytics.channel_propensity_model(spark, sf0001).select("p_online").collect()) > 0


def test_channel_propensity_reads_the_sales_once(spark, sf0001):
    reads = spark.sparkContext.accumulator(0)

    def noted(store):
        reads.add(1)
        return store

    columns = ["Sales_Channel", "Year", *analytics.PROPENSITY_CATEGORICAL, "Discount_Applied"]
    cur = current_sales(read_bronze(spark, sf0001), columns).where("Year IS NOT NULL AND Sales_Channel IN ('Online', 'In-Store')")
    analytics.channel_propensity(cur.withColumn("Store_ID", F.udf(noted)("Store_ID"))).collect()
    assert reads.value == cur.count()


def test_forecast_shape(spark, odd):
    got = analytics.monthly_units_forecast(spark, odd).collect()
    assert got and all(r.forecast_units >= 0 for r in got)
    per_group = {}
    for r in got:
        per_group.setdefault((r.Store_ID, r.Category), []).append((r.Year, r.Month))
    assert all(len(v) == 3 and len(set(v)) == 3 for v in per_group.values())


def test_forecast_follows_a_trend(spark):
    # made-up history: one store's units grow by 10 a month with no seasonality
    rows = [("S", "Audio", 2023 + (m // 12), m % 12 + 1, 10 * (m + 1), f"T{m}") for m in range(24)]
    df = spark.createDataFrame(rows, "Store_ID string, Category string, Year int, Month int, Units_Sold int, Transaction_ID string")
    got = sorted((r.Year, r.Month, r.forecast_units) for r in analytics.monthly_units_forecast_of(df).collect())
    assert [g[:2] for g in got] == [(2025, 1), (2025, 2), (2025, 3)]
    assert [round(g[2]) for g in got] == [250, 260, 270]


def test_store_clustering_assigns_every_store(spark, odd):
    got = analytics.store_clustering(spark, odd, k=3).collect()
    stores = duckdb_rows(odd, CURRENT + "SELECT DISTINCT Store_ID FROM cur WHERE Store_ID IS NOT NULL AND Revenue IS NOT NULL AND Category IS NOT NULL")
    assert {r.Store_ID for r in got} == set(stores.Store_ID)
    assert {r.cluster for r in got} <= {0, 1, 2}


def test_forecast_joins_spellings_and_follows_the_season(spark):
    # made-up sales: two stores sell three times as much every December as in other months
    rows = [(store, "Audio" if month % 4 else " audio", year, month, 30 if month == 12 else 10)
            for store in ("S1", "S2") for year in (2021, 2022, 2023) for month in range(1, 13) if (year, month) < (2023, 12)]
    frame = spark.createDataFrame(rows, "Store_ID string, Category string, Year smallint, Month tinyint, Units_Sold int")
    got = {(r.Store_ID, r.Category, r.Year, r.Month): r.forecast_units for r in analytics.monthly_units_forecast_of(frame).collect()}
    assert set(got) == {(s, "Audio", y, m) for s in ("S1", "S2") for y, m in ((2023, 12), (2024, 1), (2024, 2))}
    assert got["S1", "Audio", 2023, 12] > 2 * got["S1", "Audio", 2024, 1]
