"""Reports over the current sales agree with independent DuckDB statements."""

import random
from statistics import median

import pytest

from starforge.operators.medians import exact_medians
from starforge.plans import reports
from starforge.plans import sql as oracle
from helpers import assert_same_rows, duckdb_rows

REPORTS = [
    "monthly_revenue_by_category",
    "store_month_revenue",
    "top_products_by_category",
    "vendor_revenue_share",
    "channel_mix_by_store",
    "segment_channel_pivot",
    "revenue_rollup_year_quarter_month",
    "category_channel_cube",
    "store_rank_by_year",
    "store_yoy_growth",
    "store_running_units",
    "daily_revenue_moving_average",
    "returns_by_category",
    "discount_bands_summary",
    "price_per_unit_by_sku",
    "price_outliers",
    "store_first_last_sale",
]

FLOATS = {"avg_sale_value", "share", "online_share", "percent_rank", "units_growth", "revenue_growth",
          "avg_7d", "return_rate", "avg_units", "mean_price", "median_price", "unit_price", "ratio"}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("dataset", ["odd", "sf001"])
def test_report_matches_sql(spark, request, dataset, name):
    tables_dir = request.getfixturevalue(dataset)
    got = getattr(reports, name)(spark, tables_dir)
    expected = duckdb_rows(tables_dir, oracle.statement(name))
    assert_same_rows(got, expected, float_columns=FLOATS)


def test_a_third_of_the_median_is_no_outlier(spark):
    # made-up sales of one product
    sales = [(f"T{i}", "A-1", "100.00", 1) for i in range(5)] + [("T5", "A-1", "100.00", 3), ("T6", "A-1", "99.00", 3)]
    frame = spark.createDataFrame(sales, "Transaction_ID string, Product_SKU string, Revenue string, Units_Sold int")
    found = reports.price_outliers_report(frame.withColumn("Revenue", frame["Revenue"].cast("decimal(10,2)")))
    assert [row["Transaction_ID"] for row in found.collect()] == ["T6"]


def test_three_times_the_median_is_no_outlier(spark):
    # made-up sales of one product; 0.7 * 3 is less than 2.1 in binary
    prices = ["0.70"] * 5 + ["2.10", "2.11", "0.00", "-0.70"]
    sales = [(f"T{i}", "A-1", price, 1) for i, price in enumerate(prices)]
    frame = spark.createDataFrame(sales, "Transaction_ID string, Product_SKU string, Revenue string, Units_Sold int")
    found = reports.price_outliers_report(frame.withColumn("Revenue", frame["Revenue"].cast("decimal(10,2)")))
    assert sorted(row["Transaction_ID"] for row in found.collect()) == ["T6", "T7", "T8"]


@pytest.mark.parametrize("bands", [1, 3, 1000])
def test_exact_medians(spark, bands):
    draw = random.Random(bands)
    groups = {k: [round(draw.gauss(5, 3), 1) for _ in range(n)] for k, n in {"a": 1, "b": 2, "c": 301, "d": 400}.items()}
    groups["e"] = [2.0] * 50
    groups["f"] = [1.0] * 5 + [9.0] * 5
    frame = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    got = {r["k"]: (r["n"], r["median"]) for r in exact_medians(frame, "k", "v", bands).collect()}
    assert got == {k: (len(values), pytest.approx(median(values))) for k, values in groups.items()}
