"""Approximate answers, sampling and models over the sales.

Sketches (HyperLogLog++, quantile summaries) and model training are Spark's own
distributed implementations: each partition builds a partial sketch or gradient
and only those small summaries are merged, so no group or table ever has to fit
in one task or on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.versions import current_sales, current_whole_sales
from starforge.session import checkpoint_root, new_work_dir
from starforge.sources.tables import read_bronze

# ---------------------------------------------------------------- sketches


def approx_distinct_products_by_store_of(bronze: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct products per store (null store included)."""
    return bronze.groupBy("Store_ID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("Product_SKU", rsd=relative_sd).cast("long").alias("products_est"),
    )


def approx_distinct_products_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_products_by_store_of(read_bronze(spark, tables_dir))


def approx_revenue_quantiles_of(cur: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of revenue per category from mergeable quantile summaries.

    With ``accuracy`` = 10000 the rank error is at most n / 10000, and every value
    returned is one of the group's own revenues.
    """
    quantiles = F.percentile_approx("Revenue", [0.5, 0.9, 0.99], accuracy).alias("_q")
    return (
        cur.where(F.col("Category").isNotNull() & F.col("Revenue").isNotNull())
        .groupBy("Category")
        .agg(F.count(F.lit(1)).alias("sales"), quantiles)
        .select(
            "Category",
            "sales",
            F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
        )
    )


def approx_revenue_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_sales(read_bronze(spark, tables_dir), ["Category", "Revenue"])
    return approx_revenue_quantiles_of(cur)


def top_vendors_of(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Vendors behind at least ``share`` of the rows with a vendor, with their row counts.

    Counts are exact (combined map-side, one row per vendor after the shuffle); the
    total is a scalar subquery over the same aggregate, whose exchange Spark reuses,
    so bronze is scanned once.
    """
    counts = (
        bronze.where(F.col("Vendor_ID").isNotNull())
        .groupBy("Vendor_ID")
        .agg(F.count(F.lit(1)).alias("est_rows"))
    )
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(share) * total)


def approx_top_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_vendors_of(read_bronze(spark, tables_dir))


# ---------------------------------------------------------------- sampling


def uniform_draw(key: Column, seed: int) -> Column:
    """A repeatable draw in [0, 1) from a hash of ``key`` and ``seed``, independent of partitioning."""
    positive = F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return positive.cast("double") / F.lit(float(2**63))


def stratified_sample(
    cur: DataFrame,
    seed: int = 7,
    big_store_sales: int = 10000,
    big_fraction: float = 0.01,
    small_fraction: float = 0.1,
) -> DataFrame:
    """Each sale kept independently with its store's fraction; small stores are sampled more densely.

    Store sizes are an aggregate joined back (small, so adaptive execution
    broadcasts it); the draw hashes the Transaction_ID with the seed, so the same
    seed gives the same sample however the data is partitioned.
    """
    sales = cur.where(F.col("Store_ID").isNotNull())
    sizes = sales.groupBy("Store_ID").agg(F.count(F.lit(1)).alias("_n"))
    fraction = F.when(F.col("_n") >= big_store_sales, F.lit(big_fraction)).otherwise(F.lit(small_fraction))
    return (
        sales.join(sizes, "Store_ID")
        .withColumn("_f", fraction)
        .where(uniform_draw(F.col("Transaction_ID"), seed) < F.col("_f"))
        .withColumn("sample_weight", F.lit(1.0) / F.col("_f"))
        .select(*cur.columns, "sample_weight")
    )


def sample_sales_by_store(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    return stratified_sample(current_whole_sales(read_bronze(spark, tables_dir)), seed)


# ---------------------------------------------------------------- least squares


def discount_units_regression_of(cur: DataFrame) -> DataFrame:
    """Per category, the least-squares line units = intercept + slope * discount, and its r².

    Discounts have three decimals, so x is scaled to whole thousandths and every
    sum and centred moment is exact integer arithmetic; only the final ratios are
    doubles.  A category whose discounts are all equal has no slope.
    """
    x = (F.col("Discount_Applied") * 1000).cast("long")
    y = F.col("Units_Sold").cast("long")
    counted = cur.where(
        F.col("Category").isNotNull() & (F.col("Units_Sold") > 0) & F.col("Discount_Applied").between(0, 1)
    ).select("Category", x.alias("x"), y.alias("y"))
    big = "decimal(38,0)"
    sums = counted.groupBy("Category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("x").cast(big)).alias("sx"),
        F.sum(F.col("y").cast(big)).alias("sy"),
        F.sum((F.col("x") * F.col("x")).cast(big)).alias("sxx"),
        F.sum((F.col("x") * F.col("y")).cast(big)).alias("sxy"),
        F.sum((F.col("y") * F.col("y")).cast(big)).alias("syy"),
    )
    n = F.col("n").cast(big)
    cxx = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast(big)
    cxy = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast(big)
    cyy = (n * F.col("syy") - F.col("sy") * F.col("sy")).cast(big)
    slope_per_thousandth = F.when(cxx != 0, cxy.cast("double") / cxx.cast("double"))
    sx, sy, count = (F.col(c).cast("double") for c in ("sx", "sy", "n"))
    intercept = F.when(cxx != 0, (sy - slope_per_thousandth * sx) / count).otherwise(sy / count)
    dxy, dxx, dyy = (c.cast("double") for c in (cxy, cxx, cyy))
    r2 = F.when((cxx != 0) & (cyy != 0), (dxy * dxy) / (dxx * dyy))
    return sums.select(
        "Category",
        F.col("n").cast("long").alias("n"),
        (slope_per_thousandth * F.lit(1000.0)).alias("slope"),
        intercept.alias("intercept"),
        r2.alias("r2"),
    )


def discount_units_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_sales(read_bronze(spark, tables_dir), ["Category", "Units_Sold", "Discount_Applied"])
    return discount_units_regression_of(cur)


# ---------------------------------------------------------------- channel propensity

PROPENSITY_CATEGORICAL = ("Customer_Segment", "Category", "Store_ID", "Product_Brand", "Month")


def channel_propensity(cur: DataFrame, score_year: int = 2024) -> DataFrame:
    """Probability that a sale is online, learned on earlier years and scored on ``score_year``.

    Features are the segment, category, store, brand and month (one-hot, with an
    extra level for nulls and unseen values) and the discount with a missing flag.
    Logistic regression in MLlib trains by distributed gradient aggregation.
    The counted sales are written once, as every step of the training reads them.
    """
    counted = cur.where(F.col("Sales_Channel").isin("Online", "In-Store") & F.col("Year").isNotNull()).select(
        "Transaction_ID",
        "Year",
        (F.col("Sales_Channel") == "Online").cast("double").alias("label"),
        *[F.col(c).cast("string").alias(c) for c in PROPENSITY_CATEGORICAL],
        F.coalesce(F.col("Discount_Applied").cast("double"), F.lit(0.0)).alias("discount"),
        F.col("Discount_Applied").isNull().cast("double").alias("discount_missing"),
    )
    path = new_work_dir(cur.sparkSession, "propensity")
    counted.write.parquet(f"{path}/sales")
    counted = cur.sparkSession.read.schema(counted.schema).parquet(f"{path}/sales")
    indexer = StringIndexer(
        inputCols=PROPENSITY_CATEGORICAL, outputCols=[f"{c}_ix" for c in PROPENSITY_CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in PROPENSITY_CATEGORICAL],
        outputCols=[f"{c}_vec" for c in PROPENSITY_CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in PROPENSITY_CATEGORICAL] + ["discount", "discount_missing"], outputCol="features"
    )
    features = Pipeline(stages=[indexer, encoder, assembler]).fit(counted.where(F.col("Year") < score_year))
    known = features.transform(counted)
    model_spec = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    # a fitted model keeps its training session, which cannot always be sent to the executors; a loaded one does not
    model_spec.fit(known.where(F.col("Year") < score_year)).save(f"{path}/model")
    scored = LogisticRegressionModel.load(f"{path}/model").transform(known.where(F.col("Year") == score_year))
    return scored.select("Transaction_ID", vector_to_array("probability")[1].alias("p_online"))


def channel_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["Sales_Channel", "Year", *PROPENSITY_CATEGORICAL, "Discount_Applied"]
    return channel_propensity(current_sales(read_bronze(spark, tables_dir), cols))


# ---------------------------------------------------------------- forecast


def monthly_units_history(cur: DataFrame) -> DataFrame:
    """Units per (Store_ID, Category, Year, Month) with a running month index.

    Categories that differ only in case and outer spaces are one, under the commonest spelling.
    """
    folded = F.lower(F.trim("Category"))
    checkpoint_root(cur.sparkSession)
    # the sales are reduced once; all later steps read the few monthly totals
    totals = (
        cur.where("Category IS NOT NULL")
        .groupBy("Store_ID", "Category", "Year", "Month")
        .agg(F.sum("Units_Sold").alias("Units_Sold"), F.count(F.lit(1)).alias("_sales"))
        .checkpoint()
    )
    counted = totals.groupBy("Category").agg(F.sum("_sales").alias("count"))
    spelling = counted.groupBy(folded.alias("_category")).agg(F.max_by("Category", F.struct("count", "Category")).alias("_spelling"))
    known = totals.join(spelling, folded == F.col("_category")).withColumn("Category", F.col("_spelling"))
    return (
        known.where(
            F.col("Store_ID").isNotNull() & F.col("Category").isNotNull() & F.col("Year").isNotNull()
            & F.col("Month").between(1, 12)
        )
        .groupBy("Store_ID", "Category", "Year", "Month")
        .agg(F.coalesce(F.sum("Units_Sold"), F.lit(0)).cast("long").alias("units"))
        .withColumn("t", F.col("Year").cast("int") * 12 + F.col("Month").cast("int") - 1)
    )


def monthly_units_forecast_of(cur: DataFrame, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of units per store and category: linear trend times a seasonal index.

    The trend is a least-squares line over the group's monthly totals (months
    without sales count as zero between its first and last month).  The seasonal
    index of a calendar month is the category's chain-wide actual units in that
    month over the units its trend lines predict, so sparse stores borrow
    seasonality from the whole chain and a pure trend gets an index of one.
    Forecasts are floored at zero.  Everything is grouped aggregates: each
    (store, category) series is a handful of sums.
    """
    history = monthly_units_history(cur)
    last_t = history.agg(F.max("t")).scalar()
    span = history.groupBy("Store_ID", "Category").agg(
        F.min("t").alias("t0"),
        F.count(F.lit(1)).alias("_m"),
        F.sum("units").cast("double").alias("sy"),
        F.sum(F.col("t").cast("double")).alias("_st"),
        F.sum(F.col("t").cast("double") * F.col("units")).alias("sty"),
    )
    # months without sales between the first month and the last month count as zero units
    a, b = F.col("t0").cast("double"), last_t.cast("double")
    n = b - a + 1
    st = (a + b) * n / 2

    def squares_to(m: Column) -> Column:
        return m * (m + 1) * (2 * m + 1) / 6

    stt = squares_to(b) - squares_to(a - 1)
    cxx = n * stt - st * st
    slope = F.when(cxx > 0, (n * F.col("sty") - st * F.col("sy")) / cxx).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * st) / n
    lines = span.select(
        "Store_ID", "Category", slope.alias("slope"), intercept.alias("intercept"), n.alias("history_months")
    )
    fitted = history.join(lines, ["Store_ID", "Category"]).withColumn(
        "_fit", F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("t"))
    )
    seasonal = (
        fitted.groupBy("Category", "Month")
        .agg(F.sum("units").cast("double").alias("_actual"), F.sum("_fit").alias("_trend"))
        .select(
            "Category",
            "Month",
            F.when(F.col("_trend") > 0, F.col("_actual") / F.col("_trend")).alias("seasonal_index"),
        )
    )
    steps = F.explode(F.array(*[F.lit(h) for h in range(1, horizon + 1)])).alias("_h")
    ahead = (
        lines.select("*", steps)
        .withColumn("t", last_t + F.col("_h"))
        .withColumn("Month", (F.col("t") % 12 + 1).cast("tinyint"))
    )
    return (
        ahead.join(seasonal, ["Category", "Month"], "left")
        .withColumn("trend", F.col("intercept") + F.col("slope") * F.col("t"))
        .select(
            "Store_ID",
            "Category",
            (F.floor(F.col("t") / 12)).cast("smallint").alias("Year"),
            "Month",
            F.greatest(F.lit(0.0), F.col("trend") * F.coalesce("seasonal_index", F.lit(1.0))).alias("forecast_units"),
            F.col("history_months").cast("int").alias("history_months"),
        )
    )


def monthly_units_forecast(spark: SparkSession, tables_dir: str, horizon: int = 3) -> DataFrame:
    cur = current_whole_sales(read_bronze(spark, tables_dir), ["Store_ID", "Category", "Year", "Month", "Units_Sold"])
    return monthly_units_forecast_of(cur, horizon)


# ---------------------------------------------------------------- store clustering


def store_profiles(cur: DataFrame) -> DataFrame:
    """Per store: revenue share of each category (one column each), online share and revenue.

    Categories are case-folded and trimmed first, so spelling variants share a column.
    """
    priced = cur.where(
        F.col("Store_ID").isNotNull() & F.col("Revenue").isNotNull() & F.col("Category").isNotNull()
    ).withColumn("Category", F.lower(F.trim("Category")))
    shares = (
        priced.groupBy("Store_ID", "Category")
        .agg(F.sum("Revenue").cast("double").alias("_rev"))
        .withColumn("_share", F.col("_rev") / F.sum("_rev").over(Window.partitionBy("Store_ID")))
        .groupBy("Store_ID")
        .pivot("Category")
        .agg(F.first("_share"))
        .na.fill(0.0)
    )
    channel = priced.groupBy("Store_ID").agg(
        F.avg((F.col("Sales_Channel") == "Online").cast("double")).alias("online_share"),
        F.sum("Revenue").cast("decimal(20,2)").alias("revenue"),
    )
    return shares.join(channel, "Store_ID").na.fill({"online_share": 0.0})


def store_clusters(cur: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means over standardised category-mix and channel features, one cluster per store."""
    profiles = store_profiles(cur)
    feature_cols = [c for c in profiles.columns if c not in ("Store_ID", "revenue")]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    clustered = model.transform(profiles)
    category_cols = [c for c in feature_cols if c != "online_share"]
    top = F.sort_array(F.array(*[F.struct(-F.col(f"`{c}`"), F.lit(c)) for c in category_cols]))[0]
    return clustered.select(
        "Store_ID",
        F.col("cluster").cast("int").alias("cluster"),
        top.getField("col2").alias("top_category"),
        "online_share",
        "revenue",
    )


def store_clustering(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    cur = current_sales(read_bronze(spark, tables_dir), ["Store_ID", "Category", "Sales_Channel", "Revenue"])
    return store_clusters(cur, k)
