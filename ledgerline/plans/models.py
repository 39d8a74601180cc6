"""Learned and statistical models over the commerce tables, with Spark ML.

Return propensity (logistic regression on order contents), behaviour
segments (k-means on recency, frequency and spend) and a per-country
trend-plus-season forecast of monthly net revenue. Features are built with
DataFrame aggregates; models are fitted and applied by Spark ML, so training
and scoring run distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import round_money
from ledgerline.functions.text import label_key
from ledgerline.operators.relations import join_null_safe
from ledgerline.operators.sequence import materialise
from ledgerline.plans.analytics import customer_rfm
from ledgerline.plans.commerce import Commerce


def order_features(c: Commerce, buckets: int = 32) -> DataFrame:
    """Per order of the order view: amounts, discount, customer attributes and line mix.

    Line mix is the share of the order's lines in each of ``buckets`` groups of
    categories, which a hash forms, so every category counts however many there
    are. To it come line, unit and product counts. Status is not used.
    """
    fact = c.fact
    bucket = F.pmod(F.xxhash64("category"), F.lit(buckets))
    mix = [(F.count_if(bucket == i) / F.count(F.lit(1))).alias(f"_cat{i}") for i in range(buckets)]
    lines = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("_units"),
        F.count_distinct("product_id").alias("_products"),
        F.coalesce(F.max("unit_price"), F.lit(0)).cast("double").alias("_max_price"),
        *mix,
    )
    ov = c.order_view.select(
        "order_id",
        F.col("discount_pct").cast("double").alias("_discount"),
        (F.col("discount_pct") >= 25).cast("double").alias("_deep_discount"),
        F.col("total_amount").cast("double").alias("_total"),
        F.log1p(F.greatest(F.col("net_amount").cast("double"), F.lit(0.0))).alias("_log_net"),
        label_key(F.col("customer_tier"), "none").alias("_tier"),
        label_key(F.col("country"), "none").alias("_country"),
    )
    return ov.join(lines, "order_id")


def return_propensity_model(c: Commerce, held_out_digits: str = "01") -> DataFrame:
    """Fit a return classifier on orders not held out and score the held-out ones.

    Held-out orders are those whose order id ends in one of ``held_out_digits``.
    The label is whether a clean return names the order. Logistic regression
    keeps the mean predicted probability equal to the training return rate.
    """
    returned = c.clean_returns.select("order_id").distinct().withColumn("_ret", F.lit(1.0))
    feats = order_features(c).join(returned, "order_id", "left").withColumn("label", F.coalesce("_ret", F.lit(0.0)))
    feats = materialise(feats, "return-features")
    held = F.substring(F.col("order_id"), -1, 1).isin(*list(held_out_digits))
    numeric = [c_ for c_ in feats.columns if c_.startswith("_") and c_ not in ("_tier", "_country", "_ret")]
    stages = [
        StringIndexer(inputCols=["_tier", "_country"], outputCols=["_tier_i", "_country_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_tier_i", "_country_i"], outputCols=["_tier_v", "_country_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["_tier_v", "_country_v"], outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(feats.where(~held))
    scored = model.transform(feats.where(held))
    return scored.select(
        "order_id",
        (F.col("label") > 0).alias("returned"),
        vector_to_array("probability")[1].alias("return_probability"),
    )


def customer_segments(c: Commerce, k: int = 4, seed: int = 7, as_of: str = "2025-01-01") -> DataFrame:
    """Cluster buying customers into ``k`` segments on recency, frequency and spend.

    Features are recency in days (median-imputed when a customer has no dated
    order), log frequency and log of non-negative spend, standardised.
    """
    rfm = customer_rfm(c, as_of=as_of).where(F.col("customer_id").isNotNull())
    feats = rfm.select(
        "*",
        F.col("recency_days").cast("double").alias("_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("_freq"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_spend"),
    )
    feats = materialise(feats, "segment-features")  # each stage's fit reads them again
    stages = [
        Imputer(inputCols=["_recency"], outputCols=["_recency_f"], strategy="median"),
        VectorAssembler(inputCols=["_recency_f", "_freq", "_spend"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]
    model = Pipeline(stages=stages).fit(feats)
    return model.transform(feats).select(
        "customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int")
    )


def net_revenue_forecast(c: Commerce) -> DataFrame:
    """Forecast the next quarter's monthly net revenue per country."""
    return forecast_revenue(c.order_view)


def forecast_revenue(order_view: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast net revenue per country for the ``horizon`` months after the latest month of any order.

    Per country, a least-squares linear trend over its months since its first
    order, those without orders counting as 0, plus the mean residual of the
    same calendar month. Net revenue is never negative, nor is its forecast.
    """
    month = (F.col("order_year") * 12 + F.col("order_month") - 1).cast("int")
    monthly = order_view.where(F.col("order_year").isNotNull()).groupBy("country", month.alias("month"))
    monthly = materialise(monthly.agg(F.sum("net_amount").cast("double").alias("y")), "monthly-revenue")
    latest = monthly.agg(F.max("month")).first()[0] or 0
    span = monthly.groupBy("country").agg(F.min("month").alias("first"))
    months = span.select("country", F.explode(F.sequence("first", F.lit(latest))).alias("month"))
    # Months are numbered back from the latest one, which is 0.
    history = join_null_safe(months, monthly, ["country", "month"], "left").select(
        "country", (F.col("month") % 12).alias("season"), (F.col("month") - latest).cast("double").alias("t"), F.coalesce("y", F.lit(0.0)).alias("y")
    )
    slope = F.coalesce(F.regr_slope("y", "t"), F.lit(0.0))
    fit = history.groupBy("country").agg(
        F.count(F.lit(1)).alias("history_months"), slope.alias("slope"), (F.avg("y") - slope * F.avg("t")).alias("intercept")
    )
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    seasons = join_null_safe(history, fit, ["country"]).groupBy("country", "season").agg(F.avg(F.col("y") - trend).alias("usual"))
    ahead = fit.withColumn("t", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn("season", (F.col("t") + latest) % 12)
    value = F.greatest(trend + F.coalesce("usual", F.lit(0.0)), F.lit(0.0))
    return join_null_safe(ahead, seasons, ["country", "season"], "left").select(
        "country",
        F.make_date(F.floor((F.col("t") + latest) / 12).cast("int"), F.col("season") + 1, F.lit(1)).alias("forecast_month"),
        round_money(value.cast("decimal(20,4)")).alias("forecast_net_revenue"),
        F.col("slope").alias("trend_per_month"),
        "history_months",
    )
