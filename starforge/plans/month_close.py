"""Explain why a month's revenue differs today from the figure at its close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.versions import VERSION_ORDER
from starforge.sources.tables import read_bronze


def month_close_differences_of(bronze: DataFrame) -> DataFrame:
    """Revenue of each month at its close and now, the difference split into late sales and corrections.

    A month closes at the end of the month after it (UTC).  A sale's version then is the
    latest that had arrived; it counts in the month that this version names.  A sale is
    looked at only for the months its versions name, nearly always one, and its versions
    are reduced before the shuffle, however many copies there are.
    """
    sales = bronze.select("Transaction_ID", "Year", "Month", "Revenue", *VERSION_ORDER)
    months = sales.where(F.col("Year").between(1, 9999) & F.col("Month").between(1, 12)).select(
        "Transaction_ID", F.col("Year").alias("year"), F.col("Month").alias("month")
    ).distinct()
    closing = F.add_months(F.make_date("y", "m", F.lit(1)), 2)
    arrived = F.unix_micros("Ingested_At") < F.unix_date(closing).cast("long") * 86_400_000_000
    order, version = F.struct(*VERSION_ORDER), F.struct("Year", "Month", "Revenue")
    states = (
        sales.join(months.toDF("Transaction_ID", "y", "m"), "Transaction_ID")
        .groupBy("Transaction_ID", "y", "m")
        .agg(F.max_by(version, F.when(arrived, order)).alias("closed"), F.max_by(version, order).alias("now"))
    )
    inside = lambda state: F.coalesce((F.col(f"{state}.Year") == F.col("y")) & (F.col(f"{state}.Month") == F.col("m")), F.lit(False))
    revenue = lambda state: F.when(inside(state), F.coalesce(f"{state}.Revenue", F.lit(0))).otherwise(0).cast("decimal(10,2)")
    late = F.col("closed").isNull()
    compared = states.where(inside("closed") | inside("now")).select(
        "y", "m", late.alias("late"), revenue("closed").alias("before"), revenue("now").alias("after")
    )
    change = F.col("after") - F.col("before")
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)")
    return compared.groupBy(F.col("y").alias("Year"), F.col("m").alias("Month")).agg(
        total(F.col("before")).alias("closed_revenue"),
        F.count_if("late").alias("late_sales"),
        total(F.when(F.col("late"), F.col("after"))).alias("late_revenue"),
        F.count_if(~F.col("late") & (change != 0)).alias("corrected_sales"),
        total(F.when(~F.col("late"), change)).alias("corrected_revenue"),
        total(F.col("after")).alias("current_revenue"),
    )


def month_close_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_close_differences_of(read_bronze(spark, tables_dir))
