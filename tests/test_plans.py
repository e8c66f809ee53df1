"""Plan shape: filters and column pruning reach the Parquet scan; aggregation is combined map-side."""

from pyspark.sql import functions as F

from starforge.plans import reports, silver
from starforge.sources.tables import read_bronze


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_its_columns(spark, odd):
    plan = _plan(reports.monthly_revenue_by_category(spark, odd))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for needed in ("Category", "Year", "Month", "Revenue", "Units_Sold", "Transaction_ID", "Ingested_At"):
        assert needed in scan
    for unused in ("StoreName", "VendorName", "Product_Brand", "Customer_Segment"):
        assert unused not in scan


def test_yearly_report_aggregates_partially_before_the_shuffle(spark, odd):
    plan = _plan(silver.store_year_units(spark, odd))
    assert "partial_sum" in plan


def test_current_versions_combine_map_side(spark, odd):
    from starforge.operators.versions import current_sales

    plan = _plan(current_sales(read_bronze(spark, odd), ["Store_ID"]).where(F.col("Store_ID").isNotNull()))
    assert "partial_max_by" in plan
