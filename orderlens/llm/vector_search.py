"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into blocks. In a block every dimension has a list of its
vectors sorted by component. The lists are read from both ends, in step and for
many queries at once, and each vector is scored when first seen. No unseen
vector can score more than the sum of the best components left between the
reading positions, so reading stops for a query when that bound falls below its
k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.sources import read_table

TOP = 10
BLOCK_ROWS = 8192
SCALE = 1024
# Rows and queries scored by one matrix product, which bounds the memory for their scores.
READ_ROWS = 1024
READ_QUERIES = 64
# The score of two vectors of which one has a null component: below all others, and a whole number in 64 bits.
NO_SCORE = -(2.0**63)


def reading_depths(vectors: np.ndarray) -> np.ndarray:
    """How far the sorted lists of all dimensions must be read, from both ends, until each row is seen."""
    rows = len(vectors)
    from_end = np.minimum(np.arange(rows), np.arange(rows)[::-1])
    depths = np.full(rows, rows - 1)
    for component in vectors.T:
        order = np.argsort(component, kind="stable")
        depths[order] = np.minimum(depths[order], from_end)
    return depths


def best_of_each(scores: np.ndarray, rows: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest of each line of ``scores`` and their ``rows``, ties to the smaller of ``ids``."""
    least = np.partition(scores, -top, axis=1)[:, -top]
    line, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((ids[rows[line, column]], -scores[line, column], line))
    place = np.arange(len(line)) - np.searchsorted(line, line)
    line, column = (x[order][place < top].reshape(-1, top) for x in (line, column))
    return scores[line, column], rows[line, column]


def top_in_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own_ids: np.ndarray, top: int):
    """Query position, vec_id and score of the ``top`` rows of ``vectors`` for each query, ties to the smaller id."""
    depths = reading_depths(vectors)
    order = np.argsort(depths, kind="stable")
    lists, vectors, ids, depths = np.sort(vectors, axis=0), vectors[order], ids[order], depths[order]
    best = np.full((len(queries), top), -np.inf)
    best_rows = np.zeros((len(queries), top), dtype=np.int64)
    for start in range(0, len(queries), READ_QUERIES):
        reading = np.arange(start, min(start + READ_QUERIES, len(queries)))
        for at in range(0, len(vectors), READ_ROWS):
            upto = min(at + READ_ROWS, len(vectors))
            query = queries[reading]
            scores = np.nan_to_num(query @ vectors[at:upto].T, nan=NO_SCORE)
            scores[own_ids[reading, None] == ids[at:upto]] = -np.inf
            rows = np.broadcast_to(np.arange(at, upto), scores.shape)
            best[reading], best_rows[reading] = best_of_each(
                np.hstack([best[reading], scores]), np.hstack([best_rows[reading], rows]), ids, top
            )
            if upto == len(vectors):
                break
            low, high = lists[depths[upto]], lists[-1 - depths[upto]]
            bound = np.maximum(query, 0) @ high + np.minimum(query, 0) @ low
            reading = reading[~(bound < best[reading, -1])]
            if not len(reading):
                break
    query, place = np.nonzero(best > -np.inf)
    return query, ids[best_rows[query, place]], best[query, place]


def exact_top(vectors: DataFrame, queries: DataFrame, top: int = TOP, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``top`` rows of ``vectors`` with the highest inner product for each of ``queries``, other than itself.

    Both have vec_id and components, an array of whole numbers. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    Only vectors of the query's length are compared with it. Null arrays and
    identifiers take no part. Each row of ``vectors`` counts, also if it repeats
    another; a query is asked once, by its smallest components.
    Scores are exact as long as they stay below 2**53.

    Every block of vectors meets the queries in blocks of the same number of
    rows; what a task holds is bounded by the block size.
    """
    usable = "vec_id IS NOT NULL AND components IS NOT NULL"
    blocks = max(1, -(-vectors.count() // block_rows))
    query_blocks = max(1, -(-queries.count() // block_rows))
    spread = F.xxhash64("vec_id", "components")
    dealt = vectors.where(usable).select(
        F.size("components").alias("dims"),
        F.pmod(spread, F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
        "vec_id",
        "components",
    )
    asked = queries.where(usable).groupBy("vec_id").agg(F.min("components").alias("components")).select(
        F.size("components").alias("dims"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(spread, F.lit(query_blocks)).cast("int").alias("query_block"),
        "vec_id",
        "components",
    )

    def search(stored: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        vectors, asked_for = (np.stack(x["components"].to_numpy()).astype(np.float64) for x in (stored, wanted))
        own_ids = wanted["vec_id"].to_numpy()
        query, ids, scores = top_in_block(vectors, stored["vec_id"].to_numpy(), asked_for, own_ids, top)
        return pd.DataFrame({"query_id": own_ids[query], "vec_id": ids, "score": scores.astype(np.int64)})

    keys = ["dims", "block", "query_block"]
    found = dealt.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def whole_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """vec_id and components floor(1024 * x); vectors that are null or hold a null or non-finite component are left out."""
    values = F.col(f"`{vector_col}`")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(values.isNotNull() & finite).select(
        F.col(f"`{id_col}`").alias("vec_id"),
        F.transform(values, lambda x: F.floor(x.cast("double") * SCALE)).alias("components"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding, by exact inner product."""
    vectors = whole_components(read_table(spark, data_dir, "embeddings"))
    return exact_top(vectors, vectors.where("vec_id % 100 = 0"))
