"""Business reports over the current sales (one latest version per transaction).

Each report has a DataFrame-level function taking the current sales and a job
function taking ``(spark, tables_dir)`` that reads bronze, reduces it to current
versions with only the columns the report needs, and runs the report.

Sums of ``Revenue`` are decimal(20,2) and unit sums bigint.  Ratios are doubles
computed from the exact decimal or integer totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.scalars import revenue_per_unit, sale_date
from starforge.operators.medians import exact_medians
from starforge.operators.versions import current_sales
from starforge.sources.tables import read_bronze

REVENUE_SUM = "decimal(20,2)"


def load_current(spark: SparkSession, tables_dir: str, columns: Sequence[str]) -> DataFrame:
    """Current sales of bronze with just ``columns`` (plus ``Transaction_ID``)."""
    return current_sales(read_bronze(spark, tables_dir), columns)


def revenue_sum(c: str | Column = "Revenue") -> Column:
    return F.sum(c).cast(REVENUE_SUM)


def units_sum(c: str | Column = "Units_Sold") -> Column:
    return F.sum(c).cast("long")


def month_known() -> Column:
    return F.col("Year").isNotNull() & F.col("Month").between(1, 12)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as doubles; null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


# ---------------------------------------------------------------- trend reports


def monthly_revenue_by_category_report(cur: DataFrame) -> DataFrame:
    return (
        cur.where(F.col("Category").isNotNull() & month_known())
        .groupBy("Category", "Year", "Month")
        .agg(F.count(F.lit(1)).alias("sales"), revenue_sum().alias("revenue"), units_sum().alias("units"))
    )


def monthly_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and sale counts per category and calendar month."""
    cur = load_current(spark, tables_dir, ["Category", "Year", "Month", "Revenue", "Units_Sold"])
    return monthly_revenue_by_category_report(cur)


def store_month_revenue_report(cur: DataFrame) -> DataFrame:
    return (
        cur.where(F.col("Store_ID").isNotNull() & month_known())
        .groupBy("Store_ID", "Year", "Month")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            revenue_sum().alias("revenue"),
            units_sum().alias("units"),
            F.count("Revenue").alias("_priced"),
        )
        .withColumn("avg_sale_value", ratio(F.col("revenue"), F.col("_priced")))
        .drop("_priced")
    )


def store_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units, sales and average sale value per store and month."""
    cur = load_current(spark, tables_dir, ["Store_ID", "Year", "Month", "Revenue", "Units_Sold"])
    return store_month_revenue_report(cur)


def top_products_by_category_report(cur: DataFrame, top: int = 10) -> DataFrame:
    per_product = (
        cur.where(
            F.col("Category").isNotNull()
            & F.col("Year").isNotNull()
            & F.col("Product_SKU").isNotNull()
            & F.col("Revenue").isNotNull()
        )
        .groupBy("Category", "Year", "Product_SKU")
        .agg(revenue_sum().alias("revenue"), units_sum().alias("units"))
    )
    w = Window.partitionBy("Category", "Year").orderBy(F.col("revenue").desc(), F.col("Product_SKU").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("Category", "Year", F.col("rank").cast("int"), "Product_SKU", "revenue", "units")
    )


def top_products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products by revenue per category and year, ranked without ties."""
    cur = load_current(spark, tables_dir, ["Category", "Year", "Product_SKU", "Revenue", "Units_Sold"])
    return top_products_by_category_report(cur)


def vendor_revenue_share_report(cur: DataFrame) -> DataFrame:
    per_vendor = (
        cur.where(F.col("Vendor_ID").isNotNull() & F.col("Year").isNotNull() & F.col("Revenue").isNotNull())
        .groupBy("Year", "Vendor_ID")
        .agg(F.count(F.lit(1)).alias("sales"), revenue_sum().alias("revenue"))
    )
    year_total = F.sum("revenue").over(Window.partitionBy("Year"))
    return per_vendor.withColumn("share", ratio(F.col("revenue"), year_total))


def vendor_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's revenue and its share of the year's revenue."""
    cur = load_current(spark, tables_dir, ["Vendor_ID", "Year", "Revenue"])
    return vendor_revenue_share_report(cur)


def channel_mix_by_store_report(cur: DataFrame) -> DataFrame:
    online = F.col("Sales_Channel") == "Online"
    instore = F.col("Sales_Channel") == "In-Store"
    zero = F.lit(0).cast(REVENUE_SUM)
    return (
        cur.where(F.col("Store_ID").isNotNull() & F.col("Year").isNotNull() & (online | instore))
        .groupBy("Store_ID", "Year")
        .agg(
            F.count_if(online).alias("online_sales"),
            F.count_if(instore).alias("instore_sales"),
            F.coalesce(revenue_sum(F.when(online, F.col("Revenue"))), zero).alias("online_revenue"),
            F.coalesce(revenue_sum(F.when(instore, F.col("Revenue"))), zero).alias("instore_revenue"),
        )
        .withColumn("online_share", ratio(F.col("online_sales"), F.col("online_sales") + F.col("instore_sales")))
    )


def channel_mix_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online and in-store sales and revenue of each store per year, with the online share."""
    cur = load_current(spark, tables_dir, ["Store_ID", "Year", "Sales_Channel", "Revenue"])
    return channel_mix_by_store_report(cur)


def segment_channel_pivot_report(cur: DataFrame) -> DataFrame:
    """Revenue per (segment, year) pivoted into one column per channel.

    The channel set is fixed, so the pivot is conditional sums in one aggregate
    rather than ``pivot()``, which would first run a job to find the values.
    """
    channel = F.col("Sales_Channel")
    zero = F.lit(0).cast(REVENUE_SUM)
    online = channel == "Online"
    instore = channel == "In-Store"
    other = channel.isNull() | ~(online | instore)
    return (
        cur.where(F.col("Customer_Segment").isNotNull() & F.col("Year").isNotNull() & F.col("Revenue").isNotNull())
        .groupBy("Customer_Segment", "Year")
        .agg(
            F.coalesce(revenue_sum(F.when(online, F.col("Revenue"))), zero).alias("online_revenue"),
            F.coalesce(revenue_sum(F.when(instore, F.col("Revenue"))), zero).alias("instore_revenue"),
            F.coalesce(revenue_sum(F.when(other, F.col("Revenue"))), zero).alias("other_revenue"),
        )
        .withColumn(
            "total_revenue",
            (F.col("online_revenue") + F.col("instore_revenue") + F.col("other_revenue")).cast(REVENUE_SUM),
        )
    )


def segment_channel_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by customer segment and year, one column per sales channel."""
    cur = load_current(spark, tables_dir, ["Customer_Segment", "Year", "Sales_Channel", "Revenue"])
    return segment_channel_pivot_report(cur)


def revenue_rollup_report(cur: DataFrame) -> DataFrame:
    level = F.lit(3) - (F.grouping("Year") + F.grouping("Quarter") + F.grouping("Month"))
    return (
        cur.where(F.col("Quarter").between(1, 4) & month_known())
        .rollup("Year", "Quarter", "Month")
        .agg(
            level.cast("int").alias("level"),
            F.count(F.lit(1)).alias("sales"),
            revenue_sum().alias("revenue"),
            units_sum().alias("units"),
        )
        .select("level", "Year", "Quarter", "Month", "sales", "revenue", "units")
    )


def revenue_rollup_year_quarter_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per month with quarter and year subtotals and a grand total."""
    cur = load_current(spark, tables_dir, ["Year", "Quarter", "Month", "Revenue", "Units_Sold"])
    return revenue_rollup_report(cur)


def category_channel_cube_report(cur: DataFrame) -> DataFrame:
    return (
        cur.where(F.col("Category").isNotNull() & F.col("Sales_Channel").isin("Online", "In-Store"))
        .cube("Category", "Sales_Channel")
        .agg(
            F.grouping_id("Category", "Sales_Channel").cast("int").alias("grouping_id"),
            F.count(F.lit(1)).alias("sales"),
            revenue_sum().alias("revenue"),
        )
        .select("grouping_id", "Category", "Sales_Channel", "sales", "revenue")
    )


def category_channel_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue over every combination of category and channel, with subtotals and grand total."""
    cur = load_current(spark, tables_dir, ["Category", "Sales_Channel", "Revenue"])
    return category_channel_cube_report(cur)


# ---------------------------------------------------------------- store league tables


def _store_year_totals(cur: DataFrame) -> DataFrame:
    """Units (and revenue, when present) per store and year; 0 when all values are null."""
    totals = [F.coalesce(units_sum(), F.lit(0).cast("long")).alias("units")]
    if "Revenue" in cur.columns:
        totals.append(F.coalesce(revenue_sum(), F.lit(0).cast(REVENUE_SUM)).alias("revenue"))
    return cur.where(F.col("Store_ID").isNotNull() & F.col("Year").isNotNull()).groupBy("Store_ID", "Year").agg(*totals)


def store_rank_by_year_report(cur: DataFrame) -> DataFrame:
    totals = _store_year_totals(cur)
    by_units = Window.partitionBy("Year").orderBy(F.col("units").desc())
    by_units_then_id = Window.partitionBy("Year").orderBy(F.col("units").desc(), F.col("Store_ID").asc())
    return totals.select(
        "Year",
        "Store_ID",
        "units",
        F.dense_rank().over(by_units).cast("int").alias("dense_rank"),
        F.row_number().over(by_units_then_id).cast("int").alias("row_rank"),
        F.percent_rank().over(by_units).alias("percent_rank"),
    )


def store_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores ranked by units within each year: dense, row and percent ranks."""
    cur = load_current(spark, tables_dir, ["Store_ID", "Year", "Units_Sold"])
    return store_rank_by_year_report(cur)


def store_yoy_growth_report(cur: DataFrame) -> DataFrame:
    totals = _store_year_totals(cur)
    w = Window.partitionBy("Store_ID").orderBy("Year")
    previous_is_last_year = F.lag("Year").over(w) == F.col("Year") - 1
    with_prev = totals.select(
        "Store_ID",
        "Year",
        "units",
        "revenue",
        F.when(previous_is_last_year, F.lag("units").over(w)).alias("prev_units"),
        F.when(previous_is_last_year, F.lag("revenue").over(w)).alias("prev_revenue"),
    )
    return with_prev.withColumn("units_growth", ratio(F.col("units"), F.col("prev_units")) - 1).withColumn(
        "revenue_growth", ratio(F.col("revenue"), F.col("prev_revenue")) - 1
    )


def store_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's units and revenue against the previous calendar year."""
    cur = load_current(spark, tables_dir, ["Store_ID", "Year", "Units_Sold", "Revenue"])
    return store_yoy_growth_report(cur)


def store_running_units_report(cur: DataFrame) -> DataFrame:
    monthly = (
        cur.where(F.col("Store_ID").isNotNull() & month_known())
        .groupBy("Store_ID", "Year", "Month")
        .agg(F.coalesce(units_sum(), F.lit(0).cast("long")).alias("units"))
    )
    upto = (Window.unboundedPreceding, Window.currentRow)
    all_time = Window.partitionBy("Store_ID").orderBy("Year", "Month").rowsBetween(*upto)
    in_year = Window.partitionBy("Store_ID", "Year").orderBy("Month").rowsBetween(*upto)
    return monthly.select(
        "Store_ID",
        "Year",
        "Month",
        "units",
        F.sum("units").over(all_time).cast("long").alias("cumulative_units"),
        F.sum("units").over(in_year).cast("long").alias("cumulative_year_units"),
    )


def store_running_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running unit totals per store by month, over all time and within each year."""
    cur = load_current(spark, tables_dir, ["Store_ID", "Year", "Month", "Units_Sold"])
    return store_running_units_report(cur)


def daily_revenue_moving_average_report(cur: DataFrame, days: int = 7) -> DataFrame:
    """Daily chain revenue with a trailing ``days``-day average.

    A window ordered by date with no partition key would run in one task, so each
    day's total is instead sent to the ``days`` dates whose window contains it and
    summed there: a distributed aggregate with exactly the same result.
    """
    daily = (
        cur.withColumn("sale_date", sale_date())
        .where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(F.coalesce(revenue_sum(), F.lit(0).cast(REVENUE_SUM)).alias("revenue"))
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("sale_date"), F.date_add(F.col("sale_date"), days - 1))).alias("sale_date"),
        F.col("revenue").alias("_contribution"),
    )
    windows = spread.groupBy("sale_date").agg(
        F.sum("_contribution").alias("_window_revenue"), F.count(F.lit(1)).cast("int").alias("days_with_sales")
    )
    return daily.join(windows, "sale_date", "inner").select(
        "sale_date",
        "revenue",
        (F.col("_window_revenue").cast("double") / F.lit(float(days))).alias("avg_7d"),
        "days_with_sales",
    )


def daily_revenue_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily chain revenue with a trailing seven-day moving average."""
    cur = load_current(spark, tables_dir, ["Year", "Month", "Day", "Revenue"])
    return daily_revenue_moving_average_report(cur)


# ---------------------------------------------------------------- returns, discounts, prices


def returns_by_category_report(cur: DataFrame) -> DataFrame:
    is_return = F.col("Units_Sold") < 0
    return (
        cur.where(F.col("Category").isNotNull() & F.col("Year").isNotNull() & F.col("Quarter").isNotNull())
        .groupBy("Category", "Year", "Quarter")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count_if(is_return).alias("returns"),
            F.coalesce(-units_sum(F.when(is_return, F.col("Units_Sold"))), F.lit(0).cast("long")).alias(
                "units_returned"
            ),
            F.coalesce(-revenue_sum(F.when(is_return, F.col("Revenue"))), F.lit(0).cast(REVENUE_SUM))
            .cast(REVENUE_SUM)
            .alias("refunded"),
        )
        .withColumn("return_rate", ratio(F.col("returns"), F.col("sales")))
    )


def returns_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns per category and quarter: count, units returned and revenue refunded."""
    cur = load_current(spark, tables_dir, ["Category", "Year", "Quarter", "Units_Sold", "Revenue"])
    return returns_by_category_report(cur)


def discount_band(discount: str | Column = "Discount_Applied") -> Column:
    """Discount band label: none, 0-10%, 10-20%, 20-30%, 30%+ or invalid (outside 0-1)."""
    d = F.col(discount) if isinstance(discount, str) else discount
    return (
        F.when((d < 0) | (d > 1), "invalid")
        .when(d == 0, "none")
        .when(d <= 0.1, "0-10%")
        .when(d <= 0.2, "10-20%")
        .when(d <= 0.3, "20-30%")
        .otherwise("30%+")
    )


def discount_bands_summary_report(cur: DataFrame) -> DataFrame:
    return (
        cur.where(F.col("Category").isNotNull() & F.col("Discount_Applied").isNotNull())
        .withColumn("band", discount_band())
        .groupBy("Category", "band")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            units_sum().alias("units"),
            revenue_sum().alias("revenue"),
            F.count("Units_Sold").alias("_counted"),
        )
        .withColumn("avg_units", ratio(F.col("units"), F.col("_counted")))
        .drop("_counted")
    )


def discount_bands_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, units and revenue per discount band and category."""
    cur = load_current(spark, tables_dir, ["Category", "Discount_Applied", "Units_Sold", "Revenue"])
    return discount_bands_summary_report(cur)


def priced_sales(cur: DataFrame) -> DataFrame:
    """Sales with a product, a revenue and positive units, with their exact unit price."""
    return cur.where(
        F.col("Product_SKU").isNotNull() & F.col("Revenue").isNotNull() & (F.col("Units_Sold") > 0)
    ).withColumn("unit_price", revenue_per_unit())


def price_per_unit_by_sku_report(cur: DataFrame) -> DataFrame:
    priced = priced_sales(cur)
    spread = priced.groupBy("Product_SKU").agg(
        F.count(F.lit(1)).alias("sales"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        (F.sum("unit_price").cast("double") / F.count(F.lit(1))).alias("mean_price"),
    )
    medians = exact_medians(priced.withColumn("unit_price", F.col("unit_price").cast("double")), "Product_SKU", "unit_price")
    return spread.join(medians.select("Product_SKU", F.col("median").alias("median_price")), "Product_SKU")


def price_per_unit_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least, greatest, mean and exact median unit price per product."""
    cur = load_current(spark, tables_dir, ["Product_SKU", "Revenue", "Units_Sold"])
    return price_per_unit_by_sku_report(cur)


def price_outliers_report(cur: DataFrame, factor: float = 3.0, min_sales: int = 5) -> DataFrame:
    # not the rounded decimal price, which would flag exactly a third of the median
    priced = priced_sales(cur).withColumn("unit_price", F.col("Revenue").cast("double") / F.col("Units_Sold"))
    medians = (
        exact_medians(priced, "Product_SKU", "unit_price")
        .where((F.col("n") >= min_sales) & (F.col("median") > 0))
        .select("Product_SKU", F.col("median").alias("median_price"))
    )
    # rounded, as 0.7 * 3 is a little under 2.1 in binary; a price of nothing or less is always too low
    times = lambda a, b: F.round(F.col(a) / F.col(b), 12) > factor
    too_low = F.when(F.col("unit_price") > 0, times("median_price", "unit_price")).otherwise(F.lit(True))
    flagged = priced.join(medians, "Product_SKU").where(times("unit_price", "median_price") | too_low)
    return flagged.select(
        "Transaction_ID",
        "Product_SKU",
        "unit_price",
        "median_price",
        (F.col("unit_price") / F.col("median_price")).alias("ratio"),
    )


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose unit price is over 3 times, or under a third of, the product's median."""
    cur = load_current(spark, tables_dir, ["Product_SKU", "Revenue", "Units_Sold"])
    return price_outliers_report(cur)


def store_first_last_sale_report(cur: DataFrame) -> DataFrame:
    """First and last sale date, active days and sales per store.

    Counting distinct days is done as two aggregates (per store and day, then
    per store), which combine map-side instead of expanding rows.
    """
    per_day = (
        cur.withColumn("sale_date", sale_date())
        .where(F.col("sale_date").isNotNull() & F.col("Store_ID").isNotNull())
        .groupBy("Store_ID", "sale_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("Transaction_ID").alias("_first_txn"))
    )
    return per_day.groupBy("Store_ID").agg(
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("_n").cast("long").alias("sales"),
        F.min("_first_txn").alias("first_transaction_id"),
    )


def store_first_last_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's first and last sale date and number of active days."""
    cur = load_current(spark, tables_dir, ["Store_ID", "Year", "Month", "Day"])
    return store_first_last_sale_report(cur)
