"""From raw documents to a tokenized training mix.

Each stage takes (spark, docs, data_dir), where ``docs`` is what the stage
before it kept, and returns a DataFrame. All but the last return the columns
of ``docs``. Null, empty and repeated rows are treated as the operators'
docstrings say; an empty table passes through all stages.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import byte_bpe, exact_copies, languages, mixing, near_copies
from orderlens.session import cut_lineage
from orderlens.sources import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in some language; null, empty and letterless texts go."""
    return languages.drop_unidentified(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return near_copies.drop_near_copies(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, the token ids of the text and the bytes they decode to, for every row of the mix."""
    return byte_bpe.tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


STAGES: list[tuple[str, Stage]] = [
    ("language", in_a_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_by_source),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written out before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
