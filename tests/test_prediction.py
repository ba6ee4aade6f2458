from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlens.plans import prediction as M


def test_late_classifier_quality_on_held_out_orders(spark, mid_dir):
    feats = M.order_features(spark, mid_dir)
    scored = M.late_delivery_classifier(spark, mid_dir)
    held_out = feats.where(~F.col("is_train"))
    assert scored.count() == held_out.count()
    joined = scored.join(held_out.select("order_id", "label"), "order_id")
    assert joined.where("late_probability < 0 or late_probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.70


def test_delay_regression_beats_median_baseline(spark, mid_dir):
    feats = M.order_features(spark, mid_dir)
    median = feats.where("is_train").approxQuantile("delay", [0.5], 0.0)[0]
    scored = M.delivery_delay_regression(spark, mid_dir).join(feats.select("order_id", "delay"), "order_id")
    mae = scored.agg(F.avg(F.abs(F.col("predicted_delay_days") - F.col("delay")))).first()[0]
    base = scored.agg(F.avg(F.abs(F.lit(median) - F.col("delay")))).first()[0]
    assert mae <= 0.95 * base


def test_review_classifier_quality(spark, mid_dir):
    texts = M.review_texts(spark.read.parquet(f"{mid_dir}/order_reviews.parquet"))
    scored = M.review_low_score_classifier(spark, mid_dir)
    assert scored.count() == texts.where(~F.col("is_train")).count()
    joined = scored.join(texts.select("review_id", "order_id", "label"), ["review_id", "order_id"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="low_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.90


def test_promises_are_short_and_mostly_kept(spark, mid_dir):
    orders = M.order_features(spark, mid_dir).drop("promised_days")
    usual = orders.where("is_train").selectExpr("percentile(delay, 0.9)").first()[0]
    promised = M.delivery_promise_model(spark, mid_dir).join(orders, "order_id")
    n, kept, mean = promised.selectExpr("count(*)", "avg(int(delay <= promised_days))", "avg(promised_days)").first()
    assert n == orders.where("NOT is_train").count()
    assert kept >= 0.85 and mean <= 0.95 * usual
