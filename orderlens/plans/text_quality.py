"""Encoding audits and repairs of text columns across whole tables.

Reviews, titles, city names and notes pass through systems that sometimes
decode UTF-8 bytes as Latin-1. These jobs classify every value (see
:func:`orderlens.functions.charsets.encoding_class`), measure what a blind
charset fix would change, and repair only the values that are mojibake. All of
it is built-in expressions, evaluated inside the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.charsets import encoding_class, repair_mojibake
from orderlens.functions.times import stripped
from orderlens.operators.dimensions import UNKNOWN_STATE, normalized_state
from orderlens.operators.text import (
    audit_encoding,
    audit_table_columns,
    reinterpret_charset,
    repair_encoding,
)
from orderlens.session import fresh_dir
from orderlens.sources.tables import read_table

REVIEW_TEXT_COLUMNS = ("review_comment_title", "review_comment_message")
AUDITED_TABLES = ("buyers", "buyer_contacts", "order_reviews")


def _reviews(spark, data_dir):
    return read_table(spark, data_dir, "order_reviews")


def reinterpret_review_charset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both review text columns with the blind Latin-1 to UTF-8 fix applied to every value."""
    reviews = _reviews(spark, data_dir).select("review_id", "order_id", *REVIEW_TEXT_COLUMNS)
    return reinterpret_charset(reviews, REVIEW_TEXT_COLUMNS)


def repair_review_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both review text columns with mojibake repaired and every other value kept."""
    reviews = _reviews(spark, data_dir).select("review_id", "order_id", *REVIEW_TEXT_COLUMNS)
    return repair_encoding(reviews, REVIEW_TEXT_COLUMNS)


def audit_review_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review messages per score and encoding class, and how many the blind fix would change."""
    return audit_encoding(_reviews(spark, data_dir), "review_comment_message", by=("review_score",))


def encoding_audit_all_columns(spark: SparkSession, data_dir: str, tables=AUDITED_TABLES) -> DataFrame:
    """Encoding classes of every text column (ids excluded) of several tables."""
    audits = [audit_table_columns(read_table(spark, data_dir, t), t) for t in tables]
    result = audits[0]
    for audit in audits[1:]:
        result = result.unionByName(audit)
    return result


def write_repaired_reviews(
    spark: SparkSession, reviews: DataFrame, table_dir: str, counts_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write a repaired copy of the reviews and per-column counts of repaired and lossy values.

    The counts are one aggregation over the two text columns, laid out as one
    row per column.
    """
    repair_encoding(reviews, REVIEW_TEXT_COLUMNS).write.mode(mode).parquet(table_dir)
    per_column = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), encoding_class(c).alias("cls")) for c in REVIEW_TEXT_COLUMNS])
    )
    counts = (
        reviews.select(per_column.alias("p"))
        .groupBy(F.col("p.column_name").alias("column_name"))
        .agg(F.count_if(F.col("p.cls") == "mojibake").alias("repaired"), F.count_if(F.col("p.cls") == "lossy").alias("lossy"))
    )
    counts.write.mode(mode).parquet(counts_dir)
    return spark.read.parquet(table_dir)


def repair_reviews_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired copy of the reviews table, written and read back; counts go beside it."""
    base = fresh_dir(spark, "reviews-repaired")
    return write_repaired_reviews(spark, _reviews(spark, data_dir), f"{base}/table", f"{base}/repair_counts")


def clean_city(column: str = "customer_city"):
    """City name with mojibake repaired, surrounding white space removed and lower-cased."""
    return F.lower(stripped(repair_mojibake(column)))


def buyer_city_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw and cleaned city names per state."""
    buyers = read_table(spark, data_dir, "buyers").select(
        F.coalesce(normalized_state(), F.lit(UNKNOWN_STATE)).alias("state"),
        F.col("customer_city").alias("raw"),
        clean_city().alias("clean"),
    )
    return buyers.groupBy("state").agg(
        F.count_distinct("raw").alias("raw_cities"), F.count_distinct("clean").alias("clean_cities")
    )
