"""Language identification with error-correcting output codes.

Every language gets a codeword of bits, far from all others. One binary n-gram
classifier per bit tells the languages whose bit is 1 from the rest. A text's
margins are decoded by loss: the language whose codeword costs least wins, so
a few wrong bits do no harm, and a small lead over the runner-up marks the
text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import free_name
from orderlens.sources import read_table

UNKNOWN = "und"
ROWS_PER_LANGUAGE = 2000
SLOTS = 2**14
LONGEST_GRAM = 3
AMBIGUOUS_LEAD = 0.1
BLOCK_CHARS = 2**19
FOLDS = 5
# A text is in no language if it has this many n-grams and fits its language this much worse than nearly all held-out ones.
FIT_GRAMS = 100
FIT_SHARE = 0.001
FIT_SLACK = 0.75


def codewords(languages: int, bits: int = 15, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 per language: all ways to part up to five languages in two, else the best random code."""
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 5:
        columns = np.arange(1, 2 ** (languages - 1))
        return np.where(columns >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(seed)
    bits = max(bits, 4 * int(np.ceil(np.log2(languages))))
    codes = (rng.choice([-1.0, 1.0], (languages, bits)) for _ in range(200))
    return max(codes, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(languages)))


def gram_slots(text: str, is_letter: np.ndarray) -> Iterator[np.ndarray]:
    """Hashed n-grams of the letters of ``text``, in blocks; everything but letters counts as one gap."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = is_letter[np.minimum(codes, len(is_letter) - 1)]
    codes = np.where(letters, codes, 32).astype(np.uint32)
    codes = codes[letters | np.append(True, letters[:-1])] if len(codes) else codes
    if not letters.any():
        return
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    for start in range(0, len(codes), BLOCK_CHARS):
        block = codes[start : start + BLOCK_CHARS + LONGEST_GRAM - 1]
        mixed = np.zeros(len(block), dtype=np.uint32)
        for n in range(LONGEST_GRAM):
            usable = len(block) - n
            if usable > 0:
                mixed = (mixed[:usable] + block[n:] + np.uint32(n)) * np.uint32(2654435761)
                yield (mixed[:BLOCK_CHARS] >> np.uint32(18)) % np.uint32(SLOTS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, the bits' weights per n-gram slot, and how much each bit's loss counts."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    is_letter: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float, bool, float | None]:
        """The language, its score from 0 to 1, whether the runner-up is about as likely, and the fit.

        The fit is how much the n-grams speak for the language's bits on average,
        which tells text from letters in no language; short texts have none.
        """
        total, grams = np.zeros(self.weights.shape[1]), 0
        for slots in gram_slots(text or "", self.is_letter):
            total += np.bincount(slots, minlength=SLOTS) @ self.weights if len(slots) > SLOTS else self.weights[slots].sum(axis=0)
            grams += len(slots)
        if not grams or not self.languages:
            return UNKNOWN, 0.0, False, None
        margins = total / np.sqrt(grams)
        losses = np.logaddexp(0, -self.code * margins) @ self.trust
        likely = np.exp(losses.min() - losses)
        likely /= likely.sum()
        first = int(np.argmax(likely))
        rivals = np.delete(likely, first)
        ambiguous = bool(len(rivals) and likely[first] - rivals.max() < AMBIGUOUS_LEAD)
        fit = None
        if grams >= FIT_GRAMS and len(self.trust):
            fit = float((self.code[first] * total) @ self.trust / self.trust.sum() / grams)
        return self.languages[first], float(likely[first]), ambiguous, fit


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x32400)] + [False])


def train_languages(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, seed: int = 3) -> LanguageModel:
    """Fit the bit classifiers on ``labelled`` (text, lang); null texts and languages are left out.

    About ``rows_per_language`` rows of each language are used, chosen by a
    hash of the text; all rows of a language that has fewer. A slot's weight
    for a bit is the log ratio of its share in the languages on either side,
    each language counting the same.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    shares = {r["lang"]: min(1.0, rows_per_language / r["count"]) for r in usable.groupBy("lang").count().collect()}
    languages, is_letter = sorted(shares), letter_table()
    share = F.coalesce(*[F.when(F.col("lang") == x, F.lit(s)) for x, s in shares.items()], F.lit(0.0))
    sample = usable.where(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(2**20)) < share * 2**20)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                total = counts.setdefault(lang, np.zeros(SLOTS, dtype=np.int64))
                for slots in gram_slots(text, is_letter):
                    total += np.bincount(slots, minlength=SLOTS)
        for lang, total in counts.items():
            slots = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "slot": slots, "n": total[slots]})

    counted = sample.mapInPandas(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    grams = np.full((len(languages), SLOTS), 0.5)
    for row in counted.toLocalIterator():
        grams[languages.index(row["lang"]), row["slot"]] += row["n"]
    code = codewords(len(languages))
    shares_of_slots = grams / grams.sum(axis=1, keepdims=True)
    weights = np.empty((SLOTS, code.shape[1]))
    trust = np.empty(code.shape[1])
    for bit, side in enumerate(code.T):
        ones, rest = shares_of_slots[side > 0].mean(axis=0), shares_of_slots[side < 0].mean(axis=0)
        weights[:, bit] = np.log(ones / rest)
        trust[bit] = (ones - rest) @ weights[:, bit]
    return LanguageModel(languages, code, weights, trust / trust.mean() if len(trust) else trust, is_letter)


def language_of(text: Column, model: LanguageModel) -> Column:
    """lang, score, ambiguous and fit of ``text``; null and letterless texts are ``und`` with score 0."""

    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.identify(x) for x in texts], columns=["lang", "score", "ambiguous", "fit"])

    identify.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(identify, "lang string, score double, ambiguous boolean, fit double")(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, lang_pred, score and ambiguous.

    The model learns from rows with a language that are not held out. A text
    without letters is ``und``, and so is every text when nothing could be
    learned. Null identifiers are not held out. Repeated rows are answered
    alike; an empty table gives an empty result.
    """
    model = train_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), "found.ambiguous"
    )


def has_letters(text: Column, is_letter: np.ndarray) -> Column:
    """Whether ``text`` has a letter; null has none."""

    def lettered(texts: pd.Series) -> pd.Series:
        return pd.Series([any(len(slots) for slots in gram_slots(x or "", is_letter)) for x in texts], dtype=bool)

    lettered.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(lettered, "boolean")(text)


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that are in no language: null, empty and letterless ones, and strings of letters.

    How well a text must fit its language is set by the labelled documents that
    the model did not learn from. Short texts with a letter stay, and so do all
    texts with a letter where no language could be learned.
    """
    model = train_languages(docs.where(~held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.where(has_letters(F.col("text"), model.is_letter))
    labelled = docs.where(held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    fits = labelled.select(language_of(F.col("text"), model)["fit"].alias("fit"))
    usual = fits.agg(F.percentile_approx("fit", F.lit(FIT_SHARE), F.lit(10000))).first()[0]
    name = free_name(docs, "found")
    found = docs.withColumn(name, language_of(F.col("text"), model))
    fitting = F.lit(True) if usual is None else F.coalesce(F.col(f"{name}.fit") >= FIT_SLACK * usual, F.lit(True))
    return found.where((F.col(f"{name}.lang") != UNKNOWN) & fitting).drop(name)


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    return identify_languages(read_table(spark, data_dir, "documents"))
