"""Take a wrongly copied run back out of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.sieve import having, lacking
from starforge.operators.versions import current_sales
from starforge.plans.copy_runs import read_copy_runs, run_order
from starforge.plans.incremental import Warehouse, loaded_warehouse
from starforge.plans.warehouse import DIM_TRANSACTION, fact_rows, part_of_key
from starforge.session import checkpoint_root, new_work_dir
from starforge.sources.parts import PART, PartedTable
from starforge.sources.tables import read_bronze

CHANGES = "Transaction_ID string, action string, Revenue decimal(10,2), Units_Sold int"


def remove_from_silver(silver: PartedTable, run_id: int) -> None:
    """Rewrite the loads that hold rows of a copy run without them; a run without rows changes nothing."""
    of_run = F.col("Copy_Run_ID") == run_id
    loads = {row[0] for row in silver.read(with_part=True).where(of_run).select(PART).distinct().collect()}
    if loads:
        silver.write(silver.read(loads, with_part=True).where(~of_run), F.col(PART), replaces=loads)


def back_out(wh: Warehouse, run_id: int) -> DataFrame:
    """Remove a copy run's rows from silver and leave the fact as if they had never come.

    Returns the sales whose fact row changed: ``restored`` to their latest version from
    other runs, with its figures, or ``removed``.  Dimension members keep their keys.  Only
    the parts of silver and fact that hold these sales are rewritten, the fact first, so a
    job stopped in between can be run again.  Readers of ``wh.releases`` see both at once.
    """
    of_run = F.col("Copy_Run_ID") == run_id
    held = wh.silver.read()
    least, greatest = held.where(of_run).agg(F.min("Transaction_ID"), F.max("Transaction_ID")).first()
    if least is None:
        return wh.spark.createDataFrame([], CHANGES)
    near = held.where(F.col("Transaction_ID").between(least, greatest))
    checkpoint_root(wh.spark)
    touched = having(near, near.where(of_run).select("Transaction_ID").distinct(), "Transaction_ID").checkpoint()
    affected = current_sales(touched, ["Copy_Run_ID"]).where(of_run).select("Transaction_ID")
    earlier = touched.where(~of_run).join(affected, "Transaction_ID", "left_semi")
    restored = current_sales(earlier, ["Revenue", "Units_Sold"]).withColumn("action", F.lit("restored"))
    changes = (
        affected.join(restored, "Transaction_ID", "left")
        .select("Transaction_ID", F.coalesce("action", F.lit("removed")).alias("action"), "Revenue", "Units_Sold")
        .checkpoint()
    )
    star, key = wh.star, DIM_TRANSACTION.key
    part = part_of_key(star.sales_per_part)
    stale = having(star.dimension(DIM_TRANSACTION), changes, "Transaction_ID").checkpoint()
    parts = {row[0] for row in stale.select(part).distinct().collect()}
    kept = lacking(star.fact.read(parts), stale, key)
    again = fact_rows(earlier, star.dimensions() | {DIM_TRANSACTION.name: stale})
    star.fact.write(kept.unionByName(again), part, replaces=parts)
    remove_from_silver(wh.silver, run_id)
    wh.releases.publish()
    return changes


def latest_good_run(runs: DataFrame) -> int | None:
    """The run that started last among those that succeeded."""
    return runs.where("status = 'Succeeded'").agg(F.max_by("run_id", run_order())).first()[0]


def back_out_run(spark: SparkSession, tables_dir: str, run_id: int | None = None, root: str | None = None) -> DataFrame:
    """Load all of bronze, then take out one run, by default the latest that succeeded."""
    wh = loaded_warehouse(spark, read_bronze(spark, tables_dir), root or new_work_dir(spark, "back-out"))
    run_id = latest_good_run(read_copy_runs(spark, tables_dir)) if run_id is None else run_id
    return back_out(wh, run_id)
