"""Text quality learned from heuristics alone.

Several cheap heuristics vote on every text: fine, poor, or no opinion. They
overlap and err, so expectation-maximisation estimates how accurate each one
is from how they agree, without any labels. The resulting probability that a
text is fine becomes the training label of a linear scorer over hashed words
and signs, which also judges texts on which the heuristics have no opinion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources import read_table

TRAINING_ROWS = 8000
SLOTS = 2**12
EPOCHS = 300
KEEP_FROM = 0.5
# Length of the vector of word-shape counts from which a text counts in full.
CLEAR_LENGTH = 8.0


def text_words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def text_measures(text: Column, words: Column) -> dict[str, Column]:
    """Shares between 0 and 1 that heuristics judge a text by, given its words too."""
    # Per word the characters that it takes if it repeats the one before, with a space.
    same = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.when(a == b, F.length(b) + 1))
    repeated = F.transform(same, lambda length: F.when(length > 2, length).otherwise(0))
    chars = F.greatest(F.length(text), F.lit(1))
    letters = F.greatest(F.length(F.regexp_replace(text, r"\P{L}+", "")), F.lit(1))
    return {
        "distinct": F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)) * F.least(F.size(words) / 40, F.lit(1.0)),
        "few_words": F.when(F.size(words) < 40, F.lit(1.0)).otherwise(0.0),
        "letters": letters / chars,
        "capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")) / letters,
        "signs": F.length(F.regexp_replace(text, r"[\p{L}\p{N}\p{Z}\s.,;:'\"()?-]+", "")) / chars,
        "repeats": 1 - F.aggregate(repeated, F.lit(0), lambda total, length: total + length) / chars,
    }


def votes() -> list[Column]:
    """One vote per heuristic on the columns that :func:`text_measures` names: 1 for fine, -1 for poor, 0 for no opinion."""

    def vote(fine: Column, poor: Column) -> Column:
        return F.when(poor, F.lit(-1)).when(fine, F.lit(1)).otherwise(F.lit(0))

    m = {name: F.col(name) for name in ("distinct", "few_words", "letters", "capitals", "signs", "repeats")}
    return [
        vote(m["letters"] > 0.75, m["letters"] < 0.6),
        vote(m["capitals"] < 0.15, m["capitals"] > 0.4),
        vote(m["signs"] < 0.005, m["signs"] > 0.03),
        vote(m["repeats"] > 0.95, m["repeats"] < 0.8),
        vote((m["distinct"] > 0.35) & (m["few_words"] == 0), (m["distinct"] < 0.15) & (m["few_words"] == 0)),
        vote((m["signs"] + m["capitals"] < 0.1) & (m["repeats"] > 0.9), (m["signs"] + m["capitals"] > 0.3) | (m["repeats"] < 0.6)),
    ]


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that a text with each pattern of votes is fine, by expectation-maximisation.

    Each heuristic has two accuracies, one for fine and one for poor texts; where
    it has no opinion it says nothing. The estimate starts from the majority vote, and one imagined text per
    vote keeps the estimates away from 0 and 1.
    """
    fine = 1 / (1 + np.exp(-patterns.sum(axis=1).astype(float)))
    cast = np.stack([patterns == v for v in (-1, 1)], axis=2).astype(float)
    for _ in range(rounds):
        both = np.stack([fine, 1 - fine]) * counts
        share = (both.sum(axis=1) + 1) / (counts.sum() + 2)
        table = np.einsum("cp,phv->chv", both, cast) + 1
        table /= table.sum(axis=2, keepdims=True)
        scores = np.log(share)[:, None] + np.einsum("phv,chv->cp", cast, np.log(table))
        fine = 1 / (1 + np.exp(np.clip(scores[1] - scores[0], -500, 500)))
    return fine


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shapes of the words of ``text`` and their weights, with length 1 in all, or less for short texts.

    A shape keeps how a word is written and not which word it is: letters by
    case, other signs as they are, and whether it repeats the word before. A
    text of a few words says little about itself, so its weights stay small.
    """
    seen: dict[str, int] = {}
    previous = None
    for word in text.split():
        shape = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word[:3] + word[-3:])
        shape = shape + "=" if word == previous else shape
        seen[shape] = seen.get(shape, 0) + 1
        previous = word
    slots = np.array([crc32(s.encode("utf-8", "replace")) % SLOTS for s in seen], dtype=np.int64)
    weights = np.array(list(seen.values()), dtype=float)
    return slots, weights / max(np.sqrt(weights @ weights), CLEAR_LENGTH)


@dataclass(frozen=True)
class QualityModel:
    """A logistic scorer over hashed features."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """The probability that ``text`` is fine."""
        slots, values = features(text or "")
        return float(1 / (1 + np.exp(-np.clip(self.weights[slots] @ values + self.bias, -500, 500))))


def train_quality(docs: DataFrame, training_rows: int = TRAINING_ROWS, seed: int = 5) -> QualityModel:
    """Fit the scorer on ``docs`` (text). Votes are counted over all rows, the scorer on about ``training_rows``.

    The sample is chosen by a hash of the text. Empty texts take no part; a
    table without any gives a scorer that finds every text fine.
    """
    names = [f"vote{i}" for i in range(6)]
    texts = docs.where(F.length("text") > 0).select("text")
    texts = texts.withColumn("words", text_words(F.col("text")))
    measured = texts.select("text", *[column.alias(name) for name, column in text_measures(F.col("text"), F.col("words")).items()])
    voted = measured.select("text", *[v.alias(n) for v, n in zip(votes(), names, strict=True)])
    # At most 3**6 patterns, however many texts.
    counted = voted.groupBy(names).count().collect()
    if not counted:
        return QualityModel(np.zeros(SLOTS), 5.0)
    patterns, counts = np.array([r[:-1] for r in counted]), np.array([r[-1] for r in counted], dtype=float)
    fine = dict(zip(map(tuple, patterns.tolist()), fit_votes(patterns, counts), strict=True))

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [features(text) for text in batch["text"]]
            labels = [fine[tuple(v)] for v in batch[names].to_numpy().tolist()]
            yield pd.DataFrame({"slots": [p[0] for p in pairs], "values": [p[1] for p in pairs], "fine": labels, "n": batch["n"]})

    share = min(1.0, training_rows / counts.sum())
    chosen = voted.where(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(2**20)) < share * 2**20)
    # However often a chosen text is repeated, it is one row of the sample, with its number as weight.
    distinct = chosen.groupBy("text", *names).agg(F.count(F.lit(1)).alias("n"))
    rows = distinct.mapInPandas(sampled, "slots array<long>, values array<double>, fine double, n long").toPandas()
    weights, bias = np.zeros(SLOTS), 0.0
    if len(rows):
        rows = rows.sort_values("fine", kind="stable")
        slots, values = np.concatenate(rows["slots"].to_list()).astype(np.int64), np.concatenate(rows["values"].to_list())
        owner, labels = np.repeat(np.arange(len(rows)), rows["slots"].map(len)), rows["fine"].to_numpy()
        weight = rows["n"].to_numpy() / rows["n"].sum()
        for _ in range(EPOCHS):
            margin = np.bincount(owner, values * weights[slots], len(rows)) + bias
            error = (labels - 1 / (1 + np.exp(-margin))) * weight
            weights += 40 * np.bincount(slots, values * error[owner], SLOTS) - 1e-4 * weights
            bias += 4 * error.sum()
    return QualityModel(weights, bias)


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: doc_id, quality (the probability that the text is fine) and keep.

    Null and empty texts have quality 0 and are not kept. Repeated rows score
    alike; an empty table gives an empty result; other columns are not read.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    model = train_quality(texts)

    def score(batch: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) if text else 0.0 for text in batch], dtype=float)

    score.__annotations__ = {"batch": pd.Series, "return": pd.Series}
    scored = texts.select("doc_id", F.pandas_udf(score, "double")("text").alias("quality"))
    return scored.withColumn("keep", F.col("quality") >= KEEP_FROM)


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well written each document is, judged by heuristics that check each other."""
    return score_quality(read_table(spark, data_dir, "documents"))
