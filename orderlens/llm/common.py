"""What the text operators share: white space, text digests, and keeping chosen rows of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = r"[\x20\x09-\x0D]"


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE}+", " ")


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use, whatever the case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def shuffle_width(df: DataFrame) -> int:
    """How many partitions a shuffle of this session has."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def keep_rows(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``chosen`` names, each once, with all columns of ``docs``.

    ``chosen`` has doc_id, and text_sha256 (of the normalised text) where rows
    that share an identifier but not a text are to be told apart. A repeated
    row stays once. Null identifiers match each other: fields of a struct
    compare as equal when both are null.
    """
    key, digest = free_name(docs, "row_key"), free_name(docs, "row_digest")
    keyed = docs.withColumns(
        {key: F.struct(F.col(f"`{id_col}`").alias("doc_id")), digest: F.sha2(normalised(F.col(f"`{text_col}`")), 256)}
    )
    wanted = chosen.withColumn(key, F.struct("doc_id"))
    on = [key]
    if "text_sha256" in chosen.columns:
        wanted, on = wanted.withColumnRenamed("text_sha256", digest), [key, digest]
    kept = keyed.join(wanted.select(on), on, "left_semi").dropDuplicates([key, digest])
    return kept.select([F.col(f"`{c}`") for c in docs.columns])
