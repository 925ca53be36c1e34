"""Learned models over the clean tables, trained with Spark ML.

* `late_delivery_model`: will a clean order arrive after its estimate?
  Features known at purchase time; trained on delivered orders bought
  before a time cut; scores every order, open ones too.
* `review_score_model`: a review's score from its title and comment text
  (TF-IDF and multinomial logistic regression); scores every review with text.
* `customer_value_clusters`: k-means on recency, frequency and spend.
* `category_demand_forecast`: next week's daily item rows per category
  group from the same weekday of recent weeks.

Training runs distributed (the optimisers aggregate gradients across
partitions); the driver holds only model coefficients and centres.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IDF, Imputer, OneHotEncoder, RegexTokenizer,
                                StandardScaler, StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import entities as E
from ..functions.money import to_cents
from ..sources.feeds import read_feed
from .ods import live_clean
from .views import DEFAULT_AS_OF, as_of_ts, order_payment_pairs, FeedSource

SEED = 7


def _days(a, b) -> F.Column:
    return F.timestamp_diff("SECOND", a, b) / F.lit(86400.0)


def late_delivery_features(spark: SparkSession, base: str) -> DataFrame:
    """One row per live clean order with purchase-time features and, for
    delivered orders, the label `late` (delivered after the estimate)."""
    orders = live_clean(spark, base, E.ORDERS)
    items = (live_clean(spark, base, E.ORDER_ITEMS).groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("n_items"),
                  F.sum("price").alias("items_value"), F.sum("freight_value").alias("freight")))
    payments = (live_clean(spark, base, E.PAYMENTS).groupBy("order_id")
                .agg(F.sum("payment_value").alias("paid"),
                     F.count(F.lit(1)).alias("n_payments")))
    customers = live_clean(spark, base, E.CUSTOMERS).select("customer_id", "state_region")
    purchase = F.col("order_purchase_timestamp")
    return (orders.join(items, "order_id", "left").join(payments, "order_id", "left")
            .join(customers, "customer_id", "left")
            .select("order_id", purchase.alias("purchased_at"),
                    F.hour(purchase).cast("double").alias("hour"),
                    F.dayofweek(purchase).cast("double").alias("weekday"),
                    _days(purchase, F.col("order_estimated_delivery_date")).alias("promised_days"),
                    F.coalesce("n_items", F.lit(0)).cast("double").alias("n_items"),
                    F.coalesce("items_value", F.lit(0.0)).alias("items_value"),
                    F.coalesce("freight", F.lit(0.0)).alias("freight"),
                    F.coalesce("paid", F.lit(0.0)).alias("paid"),
                    F.coalesce("n_payments", F.lit(0)).cast("double").alias("n_payments"),
                    F.coalesce("state_region", F.lit("unknown")).alias("state_region"),
                    F.when(F.col("order_delivered_customer_date").isNotNull()
                           & F.col("order_estimated_delivery_date").isNotNull(),
                           (F.col("order_delivered_customer_date")
                            > F.col("order_estimated_delivery_date")).cast("double"))
                    .alias("late")))


def balanced(rows: DataFrame, label: str) -> DataFrame:
    """Adds `_weight`, with which every class of `label` weighs the same."""
    classes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))  # one row per class
    total = classes.agg(F.sum("_n").alias("_all"), F.count(F.lit(1)).alias("_classes"))
    weights = classes.crossJoin(total).select(label, (F.col("_all") / F.col("_n") / F.col("_classes")).alias("_weight"))
    return rows.join(F.broadcast(weights), label)


def late_delivery_model(spark: SparkSession, base: str, holdout_fraction: float = 0.25) -> DataFrame:
    """Train on earlier delivered orders, score all clean orders: order_id,
    label (null while an order is open), predicted probability of lateness, the
    predicted class and `held_out`, true for orders that were not learned from."""
    stamped = late_delivery_features(spark, base).withColumn(
        "_t", F.unix_micros(F.col("purchased_at").cast("timestamp")))
    known = F.col("late").isNotNull() & F.col("promised_days").isNotNull()
    cuts = stamped.where(known).approxQuantile("_t", [1 - holdout_fraction], 0.001)
    if not cuts:  # no delivered order to learn from
        return spark.createDataFrame([], "order_id string, purchased_at timestamp_ntz, late int, p_late double, predicted_late int, held_out boolean")
    cut = cuts[0]
    rows = stamped.withColumn("held_out", ~F.coalesce(known & (F.col("_t") < cut), F.lit(False)))
    train = balanced(rows.where(~F.col("held_out")), "late")
    dated = ["hour", "weekday", "promised_days"]  # null where an order lacks a date
    numeric = ["hour", "weekday", "promised_days", "n_items", "items_value", "freight", "paid",
               "n_payments"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="state_region", outputCol="_region_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_region_ix"], outputCols=["_region"]),
        Imputer(inputCols=dated, outputCols=[f"_{name}" for name in dated]),
        VectorAssembler(inputCols=[f"_{name}" if name in dated else name for name in numeric] + ["_region"],
                        outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(labelCol="late", featuresCol="features", weightCol="_weight", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(rows)
    return scored.select("order_id", "purchased_at", F.col("late").cast("int").alias("late"),
                         vector_to_array("probability")[1].alias("p_late"),
                         F.col("prediction").cast("int").alias("predicted_late"), "held_out")


def review_texts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct review images with some comment text; invalid scores are null."""
    ch = read_feed(spark, base, E.REVIEWS).dropDuplicates(["seq"])
    text = F.concat_ws(" ", F.col("after.review_comment_title"),
                       F.col("after.review_comment_message"))
    score = F.col("after.review_score")
    return (ch.select("seq", F.col("after.review_id").alias("review_id"),
                    F.when(score.between(1, 5), score.cast("double")).alias("score"),
                    text.alias("text"))
            .where(F.length(F.trim("text")) > 0))


def review_score_model(spark: SparkSession, base: str, test_share: int = 20) -> DataFrame:
    """TF-IDF + multinomial logistic regression from comment text to score.
    Reviews without a valid score and those whose id hashes into the first
    `test_share` percent are not learned from (`held_out`). All are scored:
    seq, review_id, score, predicted score, held_out."""
    bucket = F.pmod(F.xxhash64(F.coalesce("review_id", F.lit(""))), F.lit(100))
    rows = review_texts(spark, base).withColumn("held_out", F.col("score").isNull() | (bucket < test_share))
    train = rows.where(~F.col("held_out"))
    if train.isEmpty():
        return spark.createDataFrame([], "seq long, review_id string, review_score int, predicted_score int, held_out boolean")
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_words", pattern="[^\\p{L}\\p{M}\\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 18),
        IDF(inputCol="_tf", outputCol="features"),
        LogisticRegression(labelCol="score", featuresCol="features", family="multinomial",
                           maxIter=60, regParam=0.02),
    ])
    model = pipeline.fit(train)
    return (model.transform(rows)
            .select("seq", "review_id", F.col("score").cast("int").alias("review_score"),
                    F.col("prediction").cast("int").alias("predicted_score"), "held_out"))


def rfm(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency (days since last purchase), frequency (distinct orders) and
    spend per customer over live clean order-payment pairs."""
    pairs = order_payment_pairs(FeedSource(spark, base))
    return (pairs.groupBy("customer_id")
            .agg(F.max("order_purchase_timestamp").alias("_last"),
                 F.count_distinct("order_id").alias("frequency"),
                 F.sum(to_cents(F.col("payment_value"))).alias("_cents"))
            .select("customer_id",
                    F.greatest(_days(F.col("_last"), as_of_ts(as_of)), F.lit(0.0))
                    .alias("recency_days"),
                    "frequency", (F.col("_cents") / F.lit(100.0)).alias("monetary")))


def customer_value_clusters(spark: SparkSession, base: str, k: int = 4,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """k-means (Lloyd's iterations until no centre moves) on log-scaled, standardised recency, frequency and spend."""
    data = rfm(spark, base, as_of).withColumns({
        "_r": F.log1p("recency_days"), "_f": F.log1p(F.col("frequency").cast("double")),
        "_m": F.log1p("monetary")})
    if data.isEmpty():
        return data.select("customer_id", "recency_days", "frequency", "monetary", F.lit(None).cast("int").alias("cluster"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        KMeans(k=k, seed=SEED, maxIter=1_000_000, tol=0.0, featuresCol="features",
               predictionCol="cluster"),
    ])
    model = pipeline.fit(data)
    return model.transform(data).select("customer_id", "recency_days", "frequency", "monetary",
                                        F.col("cluster").cast("int").alias("cluster"))


def daily_group_items(spark: SparkSession, base: str) -> DataFrame:
    """Live clean item rows per category group and purchase date."""
    items = live_clean(spark, base, E.ORDER_ITEMS).select("order_id", "product_id")
    orders = live_clean(spark, base, E.ORDERS).select(
        "order_id", F.to_date("order_purchase_timestamp").alias("day"))
    products = live_clean(spark, base, E.PRODUCTS).select("product_id", "category_group")
    return (items.join(orders, "order_id").join(products, "product_id")
            .groupBy("category_group", "day").agg(F.count(F.lit(1)).alias("items")))


def seasonal_forecast(history: DataFrame, start, weeks: int = 4, horizon: int = 7) -> DataFrame:
    """Forecast each of the `horizon` days from `start` as the mean of the
    same weekday over the last `weeks` weeks before `start` (days without
    rows count as zero)."""
    groups = history.select("category_group").distinct()
    lookback = (F.sequence(F.date_sub(start, 7 * weeks), F.date_sub(start, 1)))
    calendar = groups.select("category_group", F.explode(lookback).alias("day"))
    filled = (calendar.join(history, ["category_group", "day"], "left")
              .select("category_group", "day", F.coalesce("items", F.lit(0)).alias("items")))
    profile = (filled.groupBy("category_group", F.dayofweek("day").alias("_dow"))
               .agg(F.avg("items").alias("forecast_items")))
    days = groups.select("category_group", F.explode(
        F.sequence(start, F.date_add(start, horizon - 1))).alias("forecast_date"))
    return (days.withColumn("_dow", F.dayofweek("forecast_date"))
            .join(profile, ["category_group", "_dow"], "left")
            .select("category_group", "forecast_date",
                    F.coalesce("forecast_items", F.lit(0.0)).alias("forecast_items")))


def category_demand_forecast(spark: SparkSession, base: str, weeks: int = 4,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Next week's daily item rows per category group: the seven days after
    as_of's date, each the mean of its weekday over the `weeks` weeks up to
    as_of."""
    history = daily_group_items(spark, base)
    start = F.date_add(F.to_date(as_of_ts(as_of)), 1)
    return seasonal_forecast(history, start, weeks)
