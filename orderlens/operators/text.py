"""Encoding operators over any DataFrame: blind reinterpretation, selective repair, audits.

See :mod:`orderlens.functions.charsets` for the encoding classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.functions.charsets import encoding_class, reinterpret_latin1_as_utf8, repair_mojibake

# Identifier columns excluded from all-columns audits.
ID_COLUMNS = ("customer_id", "customer_unique_id", "review_id", "order_id")


def reinterpret_charset(df: DataFrame, columns) -> DataFrame:
    """Blind charset fix: every value of ``columns`` re-read from Latin-1 bytes as UTF-8."""
    return df.withColumns({c: reinterpret_latin1_as_utf8(c) for c in columns})


def repair_encoding(df: DataFrame, columns) -> DataFrame:
    """Repair values classed as mojibake in ``columns``; leave everything else untouched."""
    return df.withColumns({c: repair_mojibake(c) for c in columns})


def audit_encoding(df: DataFrame, column: str, by=()) -> DataFrame:
    """Values per group and encoding class, and how many the blind fix would change."""
    value = F.col(column)
    changed = F.coalesce(reinterpret_latin1_as_utf8(value) != value, F.lit(False))
    return df.groupBy(*by, encoding_class(value).alias("encoding_class")).agg(
        F.count(F.lit(1)).alias("values"), F.count_if(changed).alias("would_change")
    )


def text_columns(df: DataFrame, exclude=ID_COLUMNS) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def audit_table_columns(df: DataFrame, table_name: str, exclude=ID_COLUMNS) -> DataFrame:
    """Values per (column, encoding class) for every text column, from one scan of the table."""
    columns = text_columns(df, exclude)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), encoding_class(c).alias("encoding_class")) for c in columns])
    )
    return (
        df.select(pairs.alias("p"))
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.encoding_class").alias("encoding_class"))
        .agg(F.count(F.lit(1)).alias("values"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "encoding_class", "values")
    )


