"""The yearly store report, kept current from what each load or withdrawal changes in silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.versions import VERSION_ORDER, latest_by
from starforge.plans.back_out import latest_good_run, remove_from_silver
from starforge.plans.copy_runs import read_copy_runs
from starforge.plans.dates import by_quarter
from starforge.plans.silver import silver_sales
from starforge.schema import SILVER_SCHEMA
from starforge.session import new_work_dir
from starforge.sources.parts import PartedTable
from starforge.sources.snapshots import BatchFolderTable
from starforge.sources.tables import read_bronze

GROUP = ("Year", "StoreName")
FIGURES = ("sales", "Total_Units_Sold", "revenue")
#: ``with_units`` and ``with_revenue`` count the sales that have a value; a sum over none is null.
#: ``changed`` is false where only these counts differ from the step before.
STEPS_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("Year", T.ShortType()),
        T.StructField("StoreName", T.StringType()),
        T.StructField("sales", T.LongType()),
        T.StructField("Total_Units_Sold", T.LongType()),
        T.StructField("revenue", T.DecimalType(20, 2)),
        T.StructField("with_units", T.LongType()),
        T.StructField("with_revenue", T.LongType()),
        T.StructField("changed", T.BooleanType()),
    ]
)


class YearReport:
    """Sales, units and revenue per year and store name over the current sales in ``silver``.

    Each step stores only the groups it changed, under the number of the silver version it
    took in; a group's latest row holds its figures.  A step lands all at once, so one that
    was interrupted is simply made again.
    """

    def __init__(self, silver: PartedTable, root: str):
        self.silver = silver
        self.steps = BatchFolderTable(silver.spark, root, STEPS_SCHEMA)

    def _latest(self) -> DataFrame:
        return latest_by(self.steps.read(), GROUP, ["step"])

    def read(self) -> DataFrame:
        """The report as it stands; a group without sales has no row."""
        return self._latest().where("sales > 0").select(*GROUP, *FIGURES)

    def changes(self) -> DataFrame:
        """The figures that each step changed, as they were after it."""
        return self.steps.read().where("changed").select("step", *GROUP, *FIGURES)

    def refresh(self) -> None:
        """Take in all that changed in silver since the last step; without a change nothing is written.

        Only sales with a row in an added or removed file are looked at.  Their version
        before and after is chosen in one pass, the old one is taken off its group and the
        new one added to its own.
        """
        now, done = self.silver.listing.current_number(), self.steps.batches()
        last = int(done[-1]) if done else None
        if now is None or now == last:
            return
        changed, kept = self.silver.compare(last, now)
        ids = changed.select("Transaction_ID").distinct()
        least, greatest = changed.agg(F.min("Transaction_ID"), F.max("Transaction_ID")).first()
        near = kept.where(F.col("Transaction_ID").between(least, greatest)).join(ids, "Transaction_ID", "left_semi")
        self.steps.append(self._moved(near.unionByName(changed)).withColumn("step", F.lit(now)), f"{now:06d}")

    def _moved(self, rows: DataFrame) -> DataFrame:
        """The groups that these sales change, with their new figures."""
        order, version = F.struct(*VERSION_ORDER), F.struct(*GROUP, "Units_Sold", "Revenue")
        sales = rows.groupBy("Transaction_ID").agg(
            F.max_by(version, F.when(F.col("in_old"), order)).alias("old"), F.max_by(version, F.when(F.col("in_new"), order)).alias("new")
        )
        signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("sale")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("sale")))
        sides = sales.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.inline(signed)).where("sale IS NOT NULL")
        total = lambda value: F.coalesce(F.sum(F.col("sign") * value), F.lit(0))
        difference = sides.groupBy("sale.Year", "sale.StoreName").agg(
            total(F.lit(1)).alias("sales"),
            total(F.col("sale.Units_Sold").cast("long")).alias("Total_Units_Sold"),
            total(F.col("sale.Revenue")).alias("revenue"),
            total(F.col("sale.Units_Sold").isNotNull().cast("int")).alias("with_units"),
            total(F.col("sale.Revenue").isNotNull().cast("int")).alias("with_revenue"),
        ).alias("d")
        stored = self._latest().alias("s")
        same_group = F.col("d.Year").eqNullSafe(F.col("s.Year")) & F.col("d.StoreName").eqNullSafe(F.col("s.StoreName"))
        added = lambda name: F.coalesce(f"s.{name}", F.lit(0)) + F.col(f"d.{name}")
        summed = lambda name, count: F.when(added(count) > 0, added(name)).cast(STEPS_SCHEMA[name].dataType).alias(name)
        figures = [added("sales").alias("sales"), summed("Total_Units_Sold", "with_units"), summed("revenue", "with_revenue")]
        before = [F.coalesce("s.sales", F.lit(0)), F.col("s.Total_Units_Sold"), F.col("s.revenue")]
        differs = [~new.eqNullSafe(old) for new, old in zip(figures, before, strict=True)]
        return difference.join(stored, same_group, "left").select(
            "d.Year", "d.StoreName", *figures, added("with_units").alias("with_units"), added("with_revenue").alias("with_revenue"),
            (differs[0] | differs[1] | differs[2]).alias("changed"),
        )


def refresh_store_year_report(spark: SparkSession, tables_dir: str, run_id: int | None = None, root: str | None = None) -> DataFrame:
    """Load bronze quarter by quarter, then take out one run; return what each step changed in the report.

    The run is by default the latest that succeeded.
    """
    root = root or new_work_dir(spark, "year-report")
    silver = PartedTable(spark, f"{root}/silver", SILVER_SCHEMA, sort_by=["Transaction_ID"])
    report = YearReport(silver, f"{root}/report")
    for name, rows in by_quarter(read_bronze(spark, tables_dir)):
        if name not in silver.parts():
            silver.write(silver_sales(rows), F.lit(name))
        report.refresh()
    remove_from_silver(silver, latest_good_run(read_copy_runs(spark, tables_dir)) if run_id is None else run_id)
    report.refresh()
    return report.changes()
