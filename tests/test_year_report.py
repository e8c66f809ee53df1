"""The report kept by differences: agreement with SQL, with a report made anew, and on repeated or odd steps."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duckdb_rows
from starforge.operators.versions import current_sales
from starforge.plans import sql as oracle
from starforge.plans.back_out import remove_from_silver
from starforge.plans.silver import silver_sales
from starforge.plans.year_report import FIGURES, GROUP, YearReport, refresh_store_year_report
from starforge.schema import SILVER_SCHEMA
from starforge.sources.parts import PartedTable
from starforge.sources.tables import read_bronze


@pytest.mark.parametrize("dataset", ["odd", "sf0001"])
def test_each_step_matches_sql(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    assert_same_rows(refresh_store_year_report(spark, tables_dir), duckdb_rows(tables_dir, oracle.statement("refresh_store_year_report")))


def _anew(silver):
    figures = [F.count("*").alias("sales"), F.sum("Units_Sold").alias("Total_Units_Sold"), F.sum("Revenue").alias("revenue")]
    return current_sales(silver.read(), [*GROUP, "Units_Sold", "Revenue"]).groupBy(*GROUP).agg(*figures).select(*GROUP, *FIGURES)


def test_report_equals_one_made_anew_after_every_change(spark, sf0001, scratch_dir):
    silver = PartedTable(spark, f"{scratch_dir}/silver", SILVER_SCHEMA)
    report = YearReport(silver, f"{scratch_dir}/report")
    report.refresh()
    assert report.steps.batches() == []
    first = silver_sales(read_bronze(spark, sf0001).where("Year = 2022"))
    sale = first.orderBy("Transaction_ID").limit(1)
    later = F.col("Ingested_At") + F.expr("INTERVAL 9 YEARS")
    moved = sale.withColumns({"Ingested_At": later, "StoreName": F.lit("Made-up store"), "Revenue": F.lit(None), "Copy_Run_ID": F.lit(-2)})
    settled = moved.withColumns({"Revenue": F.lit(0), "Copy_Run_ID": F.lit(-1)})
    for name, rows in [("a", first), ("b", moved), ("c", settled), ("d", first)]:
        silver.write(rows.select([F.col(f.name).cast(f.dataType) for f in SILVER_SCHEMA]), F.lit(name))
        report.refresh()
        report.refresh()
        assert_same_rows(report.read(), _anew(silver).toPandas())
    assert [r["revenue"] for r in report.changes().where("StoreName = 'Made-up store'").orderBy("step").collect()] == [None, 0]
    for run in (-1, -2, -3):
        remove_from_silver(silver, run)
        report.refresh()
        assert_same_rows(report.read(), _anew(silver).toPandas())
    gone = report.changes().where("StoreName = 'Made-up store'").orderBy(F.desc("step")).first()
    assert (gone["sales"], gone["Total_Units_Sold"], gone["revenue"]) == (0, None, None)
    assert len(report.steps.batches()) == 6
