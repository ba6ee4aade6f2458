"""Exact de-duplication by sorting contents.

Splitters sampled from the corpus range-partition the normalised texts, an
external sort places equal texts next to each other, and neighbours are
compared in full. Of equal texts the smallest identifier stays.

Whole texts would make splitters as long as the longest documents, so rows are
ordered by their first characters, then a hash of all bytes, then the text
itself. Splitters stay a few dozen bytes each, and texts with a long common
beginning still spread over partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import keep_rows, normalised, shuffle_width
from orderlens.session import cut_lineage
from orderlens.sources import read_table

LEAD_CHARS = 32


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: doc_id, keep_id, group_size, kept and text_sha256 of its group of equal texts.

    Texts are equal when identical after every run of white space became one
    space; null counts as empty. Exactly one row of a group is kept, the one
    with the smallest identifier; null identifiers come last, and of rows that
    repeat the smallest identifier one is kept. An empty table gives an empty
    result. Other columns are not read, so their names cannot clash.

    A text with more rows than an average partition is dealt out in pieces.
    Each piece is sorted like any other text, and the pieces' first rows, no
    more than two per partition, are then compared with each other.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), normalised(F.col(f"`{text_col}`")).alias("content"))
    rows = rows.withColumns({"lead": F.substring("content", 1, LEAD_CHARS), "mark": F.xxhash64("content")})
    share = max(1.0, docs.count() / shuffle_width(docs))
    counts = rows.groupBy("mark").agg(F.count(F.lit(1)).alias("n"))
    # At most one text per partition can hold more than an average partition.
    large = counts.where(F.col("n") > share).select("mark", F.ceil(F.col("n") / share).alias("pieces"))
    dealt = rows.join(F.broadcast(large), "mark", "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64(F.lit("piece"), "doc_id"), "pieces"), F.lit(0))
    )
    equal = Window.partitionBy("lead", "mark", "piece", "content")
    place = F.row_number().over(equal.orderBy(F.asc_nulls_last("doc_id")))
    ordered = dealt.repartitionByRange("lead", "mark", "piece").select(
        "doc_id",
        F.sha2("content", 256).alias("text_sha256"),
        F.min("doc_id").over(equal).alias("first_id"),
        F.count(F.lit(1)).over(equal).alias("n"),
        place.alias("place"),
        F.when(F.col("pieces").isNotNull() & (place == 1), F.col("content")).alias("piece_content"),
    )
    found = cut_lineage(ordered, "exact-copies")
    whole = (
        found.where(F.col("piece_content").isNotNull())
        .groupBy("piece_content")
        .agg(F.min("first_id").alias("whole_id"), F.sum("n").alias("whole_n"))
        .select(F.sha2("piece_content", 256).alias("text_sha256"), "whole_id", "whole_n")
    )
    keep_id = F.when(F.col("whole_n").isNull(), F.col("first_id")).otherwise(F.col("whole_id"))
    return found.join(F.broadcast(whole), "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("whole_n", "n").alias("group_size"),
        ((F.col("place") == 1) & F.col("first_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the smallest doc_id."""
    return keep_rows(docs, exact_copies(docs).where("kept"))


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one word for word, and which of them stay."""
    return exact_copies(read_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY content) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY content) AS kept,
       sha256(content) AS text_sha256
FROM texts
"""
