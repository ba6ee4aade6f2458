"""CSV and Parquet sources and sinks for the orders log and its results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reader and writer settings that keep strings exactly as they are: no trimming
# and quotes escaped by doubling. Values containing line breaks are written
# quoted; reading them back needs ``multiline``, which makes every file one
# task, so it is only switched on where such values are expected.
LOSSLESS_CSV = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


class MissingColumnsError(ValueError):
    """A source lacks columns that a job requires."""


def require_columns(df: DataFrame, required: Sequence[str], source: str = "input") -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{source} lacks required column(s): {', '.join(missing)}")


def select_by_name(df: DataFrame, required: Sequence[str], source: str = "input") -> DataFrame:
    """Keep ``required`` columns in that order, matched by header name; fail if any is missing."""
    require_columns(df, required, source)
    return df.select(*[F.col(f"`{c}`") for c in required])


def csv_scan(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    lossless: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header as all-string columns, bound by header name.

    No type inference: every column is a nullable string. Columns are matched
    by name, never position, so reordered or extra columns are accepted; a
    missing required column is an error. ``lossless`` keeps surrounding spaces.
    Files are split across tasks unless ``multiline`` (quoted line breaks) is on.
    """
    reader = spark.read.option("header", "true").option("inferSchema", "false").option("multiLine", str(multiline).lower())
    if lossless:
        reader = reader.options(**LOSSLESS_CSV)
    df = reader.csv(path)
    if required:
        return select_by_name(df, required, source=path)
    return df


def csv_export(
    df: DataFrame, path: str, single_file: bool = False, lossless: bool = False, mode: str = "errorifexists"
) -> None:
    """Write ``df`` to ``path`` as CSV files that carry a header line.

    An existing folder is only replaced when asked for with ``mode="overwrite"``.
    Writing is parallel; ``single_file`` gathers the rows into one part file,
    which funnels the write through one task and suits small results only.
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.mode(mode).option("header", "true")
    if lossless:
        writer = writer.options(**LOSSLESS_CSV)
    writer.csv(path)


def parquet_export(df: DataFrame, path: str, compression: str = "gzip", mode: str = "errorifexists") -> None:
    """Write ``df`` to ``path`` as Parquet in the given compression (``mode="overwrite"`` replaces it)."""
    df.write.mode(mode).option("compression", compression).parquet(path)


def sql_over_view(df: DataFrame, query: str, args: dict | None = None) -> DataFrame:
    """Run SQL over an intermediate result, referenced as ``{t}`` in the query.

    Values are bound as parameter markers (``:name``), never spliced into the text.
    """
    return df.sparkSession.sql(query, args=args, t=df)
