"""Dropping repeated lines with levelled runs of line hashes.

Documents arrive in batches. A run is a sorted table of line keys with the
document that first held each; no key is in two runs. A new batch anti-joins
its keys against the runs, and the keys not seen before become a run of their
own. When a level has collected several runs, they are merged into one run of
the next level, so the number of runs stays logarithmic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import cut_lineage
from orderlens.sources import read_table

MIN_CHARS = 10
BATCHES = 4
RUNS_PER_LEVEL = 3
SPACES = " \t\n\v\f\r"
# Stands for a null identifier: such rows count as one document after all others.
LAST_ID = 2**63 - 1


def line_key(line: str, min_chars: int = MIN_CHARS) -> bytes | None:
    """128-bit hash of the line without outer white space and with A-Z in lower case; None for short lines."""
    stripped = line.strip(SPACES)
    return xxhash.xxh3_128_digest(stripped.encode().lower()) if len(stripped) >= min_chars else None


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The distinct line keys of each row of ``docs`` (doc_id, text): doc_id and key."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [list({line_key(x, min_chars) for x in text.split("\n")} - {None}) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "keys": found})

    held = docs.mapInPandas(keys, "doc_id long, keys array<binary>")
    return held.select("doc_id", F.explode("keys").alias("key"))


class LineRuns:
    """The runs, by level; each is a Parquet table (key, first_id) sorted by key within its files."""

    def __init__(self, runs_per_level: int = RUNS_PER_LEVEL) -> None:
        self.levels: list[list[DataFrame]] = []
        self.runs_per_level = runs_per_level

    def all_runs(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.runs_per_level:
            merged = reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            self._put(self._written(merged), level + 1)

    def _written(self, run: DataFrame) -> DataFrame:
        return cut_lineage(run.repartition("key").sortWithinPartitions("key"), "line-run")

    def add(self, keys: DataFrame) -> DataFrame:
        """Take in a batch of (doc_id, key); return its pairs whose key an earlier document holds.

        Batches come in ascending order of doc_id; within a batch order does not matter.
        """
        own = keys.groupBy("key").agg(F.min("doc_id").alias("first_id"))
        runs = self.all_runs()
        unseen = own if runs is None else own.join(runs, "key", "left_anti")
        self._put(self._written(unseen), 0)
        return keys.join(self.all_runs(), "key").where("first_id < doc_id").select("doc_id", "key")


def _without_lines(batches: Iterator[pd.DataFrame], min_chars: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept, lines_before, lines_dropped = [], [], []
        for text, drop in zip(batch["text"], batch["drop"], strict=True):
            lines, repeated = text.split("\n"), set() if drop is None else set(drop)
            stay = [x for x in lines if line_key(x, min_chars) not in repeated] if repeated else lines
            kept.append("\n".join(stay))
            lines_before.append(len(lines))
            lines_dropped.append(len(lines) - len(stay))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_lines": lines_before, "n_dropped": lines_dropped, "text": kept})


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, batches: int = BATCHES
) -> DataFrame:
    """Per input row: doc_id, n_lines, n_dropped and text without the lines that an earlier document holds.

    Texts are split at line feeds. Lines are equal when they are so without
    outer white space and with A-Z in lower case. A line of at least
    ``min_chars`` characters found in several documents stays only in the one
    with the smallest identifier, there as often as it occurs.

    Null and empty texts are one empty line. Rows that share an identifier
    count as one document, and so do all rows with a null one, which come last.
    An empty table gives an empty result; other columns are not read.
    """
    order = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(LAST_ID))
    texts = docs.select(order.alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    cuts = texts.select("doc_id").approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    number = reduce(lambda a, b: a + b, [(F.col("doc_id") > c).cast("int") for c in cuts], F.lit(0))
    keys = cut_lineage(line_keys(texts, min_chars).withColumn("batch", number), "line-keys")
    runs, repeated = LineRuns(), []
    for i in range(batches):
        repeated.append(runs.add(keys.where(F.col("batch") == i).drop("batch")))
    drops = reduce(DataFrame.unionByName, repeated).groupBy("doc_id").agg(F.collect_set("key").alias("drop"))
    cleaned = texts.join(drops, "doc_id", "left").mapInPandas(
        lambda parts: _without_lines(parts, min_chars), "doc_id long, n_lines long, n_dropped long, text string"
    )
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") != LAST_ID, F.col("doc_id")))


def repeated_lines_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because an earlier one holds them, and what is left."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
