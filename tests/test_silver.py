"""Bronze to silver, the yearly report, the clustered layout and the store/date lookup."""

import os

import pytest
from pyspark.sql import functions as F

from starforge.plans import silver


def test_store_year_units_order(spark, odd):
    rows = silver.store_year_units(spark, odd).collect()
    keys = [
        (r.Year is not None, r.Year or 0, -(r.Total_Units_Sold if r.Total_Units_Sold is not None else -(2**62)),
         r.StoreName is not None, r.StoreName or "")
        for r in rows
    ]
    assert keys == sorted(keys)


def test_silver_is_append_only(spark, odd, scratch_dir):
    path = os.path.join(scratch_dir, "silver")
    silver.bronze_to_silver(spark, odd, path)
    twice = silver.bronze_to_silver(spark, odd, path)
    assert twice.count() == 2 * spark.read.parquet(os.path.join(odd, "bronze_sales.parquet")).count()


def test_derived_columns_by_hand(spark):
    # made-up rows: hyphen cases, zero and negative units, null SKU
    rows = [("AB-1", "100.00", 4), ("CD-1-X", "10.00", 3), ("AA", "9.00", 0), ("-Z", "-7.00", -2), (None, None, 1)]
    df = spark.createDataFrame(rows, "Product_SKU string, Revenue string, Units_Sold int").withColumn(
        "Revenue", F.col("Revenue").cast("decimal(10,2)")
    )
    from starforge.functions.scalars import with_silver_columns

    got = [(r.Product_Category_Code, r.revenue_per_unit) for r in with_silver_columns(df).collect()]
    assert [g[0] for g in got] == ["AB", "CD", "AA", "", None]
    assert [str(g[1]) if g[1] is not None else None for g in got] == [
        "25.0000000000000", "3.3333333333333", None, "3.5000000000000", None,
    ]


def test_clustered_layout_prunes_months(spark, odd, scratch_dir):
    path = os.path.join(scratch_dir, "clustered")
    silver.layout_silver_clustered(spark, odd, path)
    assert any(name.startswith("Year=") for name in os.listdir(path))
    one_month = silver.read_silver_clustered(spark, path).where("Year = 2024 AND Month = 11")
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "(Year" in plan and "(Month" in plan
    folder = os.path.join(path, "Year=2024", "Month=11")
    assert one_month.count() == spark.read.parquet(folder).count() > 0
