"""Predictions with Spark MLlib: late delivery at purchase time, delivery delay, and low review scores.

Features use only what is known when the order is placed (buyer state,
purchase time, promised date, lines, prices, freight, sellers). Models are
trained on orders purchased before a cut-off date and score the orders after
it, so evaluation never looks into the future. Training and scoring are
distributed MLlib pipelines; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.charsets import repair_mojibake
from orderlens.functions.times import local_date, local_timestamp
from orderlens.operators.deliveries import LATE_THRESHOLD_DAYS, local_delay
from orderlens.operators.dimensions import UNKNOWN_STATE, buyer_states
from orderlens.operators.joins import salted_join
from orderlens.session import cut_lineage
from orderlens.sources.tables import read_table

ORDER_CUTOFF = "2018-07-01"
REVIEW_CUTOFF = "2018-06-01"
SEED = 7

NUMERIC_FEATURES = (
    "purchase_month",
    "purchase_dow",
    "purchase_hour",
    "promised_days",
    "lines",
    "sellers",
    "products",
    "price_total",
    "freight_total",
    "freight_share",
)


def delivered_orders(orders: DataFrame, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Delivered orders with a known delay: label, delay, purchase time and promised date."""
    delivered = F.coalesce(F.col("order_status") == "delivered", F.lit(False))
    rows = orders.select(
        "order_id",
        "customer_id",
        F.when(delivered, local_delay()).alias("delay"),
        local_date("order_purchase_timestamp").alias("purchase_date"),
        local_timestamp("order_purchase_timestamp").alias("purchase_ts"),
        local_date("order_estimated_delivery_date").alias("promised_date"),
    )
    per_order = rows.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.max("delay").alias("delay"),
        F.min("purchase_date").alias("purchase_date"),
        F.min("purchase_ts").alias("purchase_ts"),
        F.min("promised_date").alias("promised_date"),
    )
    return per_order.where(F.col("delay").isNotNull() & F.col("purchase_date").isNotNull()).withColumn(
        "label", (F.col("delay") > F.lit(threshold)).cast("double")
    )


def line_features(lines: DataFrame) -> DataFrame:
    distinct_lines = lines.dropDuplicates()
    return distinct_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("seller_id").alias("sellers"),
        F.count_distinct("product_id").alias("products"),
        F.sum(F.coalesce("price", F.lit(0.0))).alias("price_total"),
        F.sum(F.coalesce("freight_value", F.lit(0.0))).alias("freight_total"),
    )


def order_features(spark: SparkSession, data_dir: str, cutoff: str = ORDER_CUTOFF) -> DataFrame:
    """One row per delivered order: label, delay, split flag and purchase-time features."""
    orders = delivered_orders(read_table(spark, data_dir, "purchase_orders"))
    lines = read_table(spark, data_dir, "order_lines")
    states = buyer_states(read_table(spark, data_dir, "buyers"))
    with_lines = orders.join(line_features(lines), "order_id", "left")
    joined = salted_join(with_lines, states, "customer_id", "left")
    return joined.select(
        "order_id",
        "label",
        F.col("delay").cast("double").alias("delay"),
        "purchase_date",
        (F.col("purchase_date") < F.lit(cutoff).cast("date")).alias("is_train"),
        F.coalesce(F.col("state"), F.lit(UNKNOWN_STATE)).alias("state"),
        F.month("purchase_date").cast("double").alias("purchase_month"),
        F.dayofweek("purchase_date").cast("double").alias("purchase_dow"),
        F.coalesce(F.hour("purchase_ts"), F.lit(12)).cast("double").alias("purchase_hour"),
        F.coalesce(F.datediff("promised_date", "purchase_date"), F.lit(0)).cast("double").alias("promised_days"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
        F.coalesce("sellers", F.lit(0)).cast("double").alias("sellers"),
        F.coalesce("products", F.lit(0)).cast("double").alias("products"),
        F.coalesce("price_total", F.lit(0.0)).alias("price_total"),
        F.coalesce("freight_total", F.lit(0.0)).alias("freight_total"),
        (F.coalesce("freight_total", F.lit(0.0)) / (F.coalesce("price_total", F.lit(0.0)) + F.lit(1.0))).alias("freight_share"),
    )


def _feature_stages(numeric: Sequence[str] = NUMERIC_FEATURES):
    return [
        StringIndexer(inputCol="state", outputCol="state_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["state_idx"], outputCols=["state_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["state_vec", *numeric], outputCol="features"),
    ]


def late_delivery_classifier(spark: SparkSession, data_dir: str, cutoff: str = ORDER_CUTOFF) -> DataFrame:
    """Probability that a delivered order is late, trained on orders purchased before ``cutoff``."""
    data = cut_lineage(order_features(spark, data_dir, cutoff), "order-features")
    model = Pipeline(
        stages=_feature_stages()
        + [GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=SEED)]
    ).fit(data.where("is_train"))
    scored = model.transform(data.where(~F.col("is_train")))
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_probability"))


def delivery_promise_model(spark: SparkSession, data_dir: str, cutoff: str = ORDER_CUTOFF, kept: float = 0.9, recent_days: int = 91) -> DataFrame:
    """Days to promise at purchase, so that about a share ``kept`` of the orders arrives in time.

    A delay model is trained on the orders before ``cutoff`` but for the last
    ``recent_days``. The recent ones tell by what factor delays exceed it at
    present, so that orders that are slow, and vary more, get more days. The
    promise printed on the order is not used.
    """
    data = cut_lineage(order_features(spark, data_dir, cutoff), "order-features")
    stages = _feature_stages([c for c in NUMERIC_FEATURES if c != "promised_days"])
    regressor = GBTRegressor(labelCol="delay", featuresCol="features", lossType="absolute", maxIter=10, maxDepth=2, seed=SEED)
    recent = F.col("purchase_date") >= F.date_sub(F.lit(cutoff).cast("date"), recent_days)
    trained = data.where("is_train")
    model = Pipeline(stages=[*stages, regressor]).fit(trained.where(~recent))
    excess = F.col("delay") / F.greatest("prediction", F.lit(1.0))
    share = model.transform(trained.where(recent)).agg(F.percentile_approx(excess, F.lit(kept), F.lit(10000)).alias("stretch"))
    scored = model.transform(data.where(~F.col("is_train"))).join(F.broadcast(share))
    days = F.ceil(F.greatest("prediction", F.lit(1.0)) * F.coalesce("stretch", F.lit(1.0)))
    return scored.select("order_id", F.greatest(days, F.lit(0)).cast("int").alias("promised_days"))


def delivery_delay_regression(spark: SparkSession, data_dir: str, cutoff: str = ORDER_CUTOFF) -> DataFrame:
    """Predicted local delivery delay in days, trained on orders purchased before ``cutoff``.

    Trained with absolute error as the loss, which suits the skewed delay distribution.
    """
    data = cut_lineage(order_features(spark, data_dir, cutoff), "order-features")
    model = Pipeline(
        stages=_feature_stages()
        + [GBTRegressor(labelCol="delay", featuresCol="features", lossType="absolute", maxIter=40, maxDepth=4, seed=SEED)]
    ).fit(data.where("is_train"))
    scored = model.transform(data.where(~F.col("is_train")))
    return scored.select("order_id", F.col("prediction").alias("predicted_delay_days"))


def review_texts(reviews: DataFrame) -> DataFrame:
    """Distinct reviews with a message: repaired, lower-cased text, low-score label and split flag."""
    distinct = reviews.where(F.col("review_comment_message").isNotNull()).dropDuplicates(["review_id", "order_id"])
    return distinct.select(
        "review_id",
        "order_id",
        F.lower(repair_mojibake("review_comment_message")).alias("text"),
        F.col("review_score").isin(1, 2).cast("double").alias("label"),
        (F.col("review_creation_date") < F.lit(REVIEW_CUTOFF)).alias("is_train"),
    )


def review_low_score_classifier(spark: SparkSession, data_dir: str, word_slots: int = 1 << 18) -> DataFrame:
    """Probability that a review's score is 1 or 2, from its repaired text (TF-IDF and logistic regression).

    Words are hashed into ``word_slots`` features; a much larger vocabulary calls for more.
    """
    data = review_texts(read_table(spark, data_dir, "order_reviews"))
    model = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=word_slots),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
        ]
    ).fit(data.where("is_train"))
    scored = model.transform(data.where(~F.col("is_train")))
    return scored.select("review_id", "order_id", vector_to_array("probability")[1].alias("low_probability"))
