"""Removing byte strings that occur earlier in the corpus.

Every window of 100 bytes is looked for, but neither all windows nor all
suffixes are moved. A window belongs to the bucket of the smallest hash among
its 32-byte strings, so equal windows share a bucket wherever they lie, and
neighbouring windows mostly do too: they form a stretch. Buckets that occur
once are done. In the others equal stretches are matched as a whole. Different stretches
of a bucket can only share a window if they also agree in the bytes just left or
just right of the bucket's sample, and only the windows that hold such bytes are
told apart one by one. What a task holds is bounded by a document's length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.near_copies import LAST_ID, ODD, scrambled
from orderlens.session import cut_lineage
from orderlens.sources import read_table

WINDOW = 100
SAMPLE_BYTES = 32
PER_WINDOW = WINDOW - SAMPLE_BYTES + 1
BLOCK_BYTES = 2**20
# The filter that tells most buckets that occur once has eight bits or more for each other one, up to 32 MB in all.
FILTER_BITS = 2**28
FILTER_PARTS = 64

# A stretch of bytes of one text: the text's row in its batch, where it starts there, and the bytes.
Piece = tuple[int, int, np.ndarray]


def sample_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the ``SAMPLE_BYTES`` bytes from every position on, built from strings of half the length and so on."""
    part, length = scrambled(raw.astype(np.uint64) + ODD), 1
    while length < SAMPLE_BYTES:
        part = (part[:-length] * np.uint64(0xD6E8FEB86659FD93)) ^ (part[length:] + (part[:-length] >> np.uint64(31)))
        length *= 2
    return scrambled(part)


def window_hashes(samples: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the windows that start at ``at``, from samples that cover all of their bytes."""
    mixed = np.zeros(len(at), dtype=np.uint64)
    for i in (*range(0, PER_WINDOW - 1, SAMPLE_BYTES), PER_WINDOW - 1):
        mixed = (mixed ^ samples[at + i]) * ODD
        mixed ^= mixed >> np.uint64(32)
    return mixed


@dataclass
class Block:
    """Pieces laid end to end, to be worked on at once; windows never cross from one piece to the next."""

    raw: np.ndarray
    begins: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    def piece_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins, at, side="right") - 1

    def window_ends(self) -> np.ndarray:
        """Per piece, the position after its last window."""
        return np.append(self.begins[1:], len(self.raw)) - WINDOW + 1

    def in_text(self, at: np.ndarray) -> np.ndarray:
        """Positions in the block as positions in their texts."""
        piece = self.piece_of(at)
        return at - self.begins[piece] + self.offsets[piece]


def blocks(pieces: Iterable[Piece]) -> Iterator[Block]:
    """``pieces`` in blocks of about ``BLOCK_BYTES``; long ones are cut, with an overlap of a window less one byte."""
    held: list[Piece] = []
    size = 0

    def block() -> Block:
        lengths = np.array([len(raw) for _, _, raw in held])
        rows, offsets = np.array([row for row, _, _ in held]), np.array([offset for _, offset, _ in held])
        return Block(np.concatenate([raw for _, _, raw in held]), np.cumsum(lengths) - lengths, rows, offsets)

    for row, offset, raw in pieces:
        for start in range(0, len(raw) - WINDOW + 1, BLOCK_BYTES):
            held.append((row, offset + start, raw[start : start + BLOCK_BYTES + WINDOW - 1]))
            size += len(held[-1][2])
            if size >= BLOCK_BYTES:
                yield block()
                held, size = [], 0
    if held:
        yield block()


def utf8(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)


def stretches(block: Block) -> tuple[np.ndarray, ...]:
    """Runs of windows with one bucket: sample hashes of the block, then bucket, first and last window per run."""
    samples = sample_hashes(block.raw)
    least, span = samples, 1
    while span * 2 <= PER_WINDOW:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (PER_WINDOW - span)], least[PER_WINDOW - span :])
    ends = block.window_ends()
    change = np.append(True, least[1:] != least[:-1])
    change[block.begins] = True
    first = np.flatnonzero(change)
    first = first[first < ends[block.piece_of(first)]]
    last = np.minimum(np.append(first[1:], len(block.raw)), ends[block.piece_of(first)]) - 1
    return samples, least[first], first, last


def flanks(samples: np.ndarray, place: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Short hashes of the bytes left and right of each stretch's sample at ``place``; 0 where no window holds them.

    A window that starts at least ``SAMPLE_BYTES`` before the sample holds the
    left bytes, any other the right ones. Left hashes are even, right ones odd.
    """
    held = (first <= place - SAMPLE_BYTES, last > place - SAMPLE_BYTES)
    sides = []
    for side, at in enumerate((place - SAMPLE_BYTES, place + SAMPLE_BYTES)):
        short = (samples[np.where(held[side], at, 0)] >> np.uint64(35)).astype(np.int32) * 4 + 2 + side
        sides.append(np.where(held[side], short, 0).astype(np.int32))
    return sides[0], sides[1]


def _buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block in blocks((row, 0, utf8(text)) for row, text in enumerate(batch["text"])):
            yield pd.DataFrame({"bucket": stretches(block)[1].view(np.int64)})


def bucket_filter(repeated: DataFrame) -> np.ndarray:
    """A bit for the last digits of every bucket in ``repeated``.

    Spark puts the bits together to words and those to ``FILTER_PARTS`` arrays,
    whose size is bounded however many buckets there are. A filter at its bound
    lets more buckets through, which changes no result.
    """
    bits = min(FILTER_BITS, max(2**16, 2 ** (8 * repeated.count()).bit_length()))
    place = F.col("bucket").bitwiseAND(F.lit(bits - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    words = repeated.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    size = bits // 64 // FILTER_PARTS

    def joined(part: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(size, dtype=np.int64)
        found[part["word"].to_numpy(np.int64) % size] = part["bits"]
        return pd.DataFrame({"part": [part["word"].iloc[0] // size], "bits": [found.tobytes()]})

    known = np.zeros((FILTER_PARTS, size), dtype=np.uint64)
    for row in words.groupBy(F.floor(F.col("word") / size)).applyInPandas(joined, "part int, bits binary").collect():
        known[row["part"]] = np.frombuffer(row["bits"], np.uint64)
    return known.ravel()


def passes(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` the filter ``known`` lets through: all that it was made of, and few others."""
    digits = keys & np.uint64(64 * len(known) - 1)
    return (known[digits >> np.uint64(6)] >> (digits & np.uint64(63)) & np.uint64(1)).astype(bool)


def may_be_in(listed: DataFrame) -> Column:
    """Whether a row's doc_id and text_key are in ``listed``, or one of few others, told without moving its text."""
    key = F.xxhash64("doc_id", "text_key")
    known = listed.sparkSession.sparkContext.broadcast(bucket_filter(listed.select(key.alias("bucket"))))

    @F.pandas_udf("boolean")
    def passing(keys: pd.Series) -> pd.Series:
        return pd.Series(passes(known.value, keys.to_numpy().view(np.uint64)))

    return passing(key)


def _stretches(batches: Iterator[pd.DataFrame], known: np.ndarray) -> Iterator[pd.DataFrame]:
    """Each stretch with a hash of its bytes; ``again`` if it may hold a window twice.

    Most others whose bucket occurs once are left out by the filter ``known``.
    """
    for batch in batches:
        ids, texts = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
        for block in blocks((row, 0, utf8(text)) for row, text in enumerate(batch["text"])):
            samples, bucket, first, last = stretches(block)
            # A window can only come twice if the bucket's sample leaves the windows of the stretch and returns.
            place = first + np.argmax(samples[first[:, None] + np.arange(PER_WINDOW)] == bucket[:, None], axis=1)
            kept = (place < last) | passes(known, bucket)
            bucket, first, last, place = bucket[kept], first[kept], last[kept], place[kept]
            # The first and the last window cover a stretch, and long ones are hashed every window between too.
            content = window_hashes(samples, first) + (last - first).astype(np.uint64) * ODD
            content = scrambled(content) * ODD + window_hashes(samples, last)
            for i in np.flatnonzero(last - first > WINDOW):
                between = window_hashes(samples, np.arange(first[i], last[i], WINDOW))
                content[i] += (scrambled(between + np.arange(len(between), dtype=np.uint64) * ODD)).sum()
            left, right = flanks(samples, place, first, last)
            yield pd.DataFrame(
                {
                    "bucket": bucket.view(np.int64),
                    "content": content.view(np.int64),
                    "doc_id": ids[block.rows[block.piece_of(first)]],
                    "text_key": texts[block.rows[block.piece_of(first)]],
                    "first": block.in_text(first),
                    "last": block.in_text(last),
                    "again": place < last,
                    "sample": place - first,
                    "left": left,
                    "right": right,
                }
            )


def _listed(batch: pd.DataFrame) -> Iterator[Piece]:
    """The bytes of the listed windows; ranges that overlap or follow each other come as one piece."""
    for row, (text, firsts, lasts) in enumerate(zip(batch["text"], batch["firsts"], batch["lasts"], strict=True)):
        raw, order = utf8(text), np.argsort(firsts)
        firsts, lasts = firsts[order], np.maximum.accumulate(lasts[order])
        cuts = np.flatnonzero(firsts[1:] > lasts[:-1] + 1) + 1
        for first, last in zip(firsts[np.append(0, cuts)], lasts[np.append(cuts - 1, len(lasts) - 1)], strict=True):
            yield row, int(first), raw[first : last + WINDOW]


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct windows of the listed stretches, and as spans those that a document repeats itself."""
    for batch in batches:
        parts = []
        for block in blocks(_listed(batch)):
            at = np.arange(len(block.raw) - WINDOW + 1)
            at = at[at < block.window_ends()[block.piece_of(at)]]
            values = window_hashes(sample_hashes(block.raw), at)
            parts.append((block.rows[block.piece_of(at)], values, block.in_text(at)))
        if not parts:
            continue
        rows, values, at = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((at, values, rows))
        rows, values, at = rows[order], values[order], at[order]
        ids, texts = batch["doc_id"].to_numpy()[rows], batch["text_key"].to_numpy()[rows]
        new = np.append(True, (rows[1:] != rows[:-1]) | (values[1:] != values[:-1]))
        found = {"window": values[new].view(np.int64), "first": at[new], "span": False}
        yield pd.DataFrame({"doc_id": ids[new], "text_key": texts[new], **found})
        ids, texts, rows, at = ids[~new], texts[~new], rows[~new], at[~new]
        order = np.lexsort((at, rows))
        ids, texts, rows, at = ids[order], texts[order], rows[order], at[order]
        start = np.append(True, (rows[1:] != rows[:-1]) | (at[1:] > at[:-1] + 1))[: len(at)]
        last = at[np.append(start[1:], True)[: len(at)]]
        found = {"window": last, "first": at[start], "span": True}
        yield pd.DataFrame({"doc_id": ids[start], "text_key": texts[start], **found})


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, firsts, lasts in zip(batch["text"], batch["firsts"], batch["lasts"], strict=True):
            raw = utf8(text)
            gone = np.zeros(len(raw) + 1, dtype=np.int64)
            if firsts is not None:
                np.add.at(gone, np.minimum(firsts, len(raw)), 1)
                np.add.at(gone, np.minimum(lasts + WINDOW, len(raw)), -1)
            gone = np.cumsum(gone[:-1]) > 0
            runs = int(np.count_nonzero(gone & ~np.append(False, gone[:-1]))) if len(gone) else 0
            rows.append((len(raw), int(gone.sum()), runs, raw[~gone].tobytes()))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        yield out.assign(doc_id=batch["doc_id"].to_numpy())


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: doc_id, n_bytes, n_removed, n_spans and kept, the UTF-8 bytes that stay.

    A byte goes when a string of 100 bytes covers it that also starts earlier,
    in a document with a smaller identifier or further up in the same one.
    Strings are judged on the input, may overlap, and never cross documents.

    Null and empty texts, and those under 100 bytes, stay as they are.
    Rows that share an identifier, or have none, are documents of their own if
    their texts differ, in an order of their own; null identifiers come last.
    Rows that repeat both identifier and text lose the same bytes. An empty
    table gives an empty result.
    """
    order = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(LAST_ID))
    texts = docs.select(order.alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    # The key tells rows of one identifier apart; where identifiers are unique it is 0, which takes next to no space.
    shared = not texts.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()
    texts = texts.withColumn("text_key", F.xxhash64("text") if shared else F.lit(0).cast("long"))
    counted = texts.mapInPandas(_buckets, "bucket long").groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    repeated = cut_lineage(counted.where("n > 1").select("bucket", F.lit(True).alias("repeated")), "repeated-buckets")

    schema = "bucket long, content long, doc_id long, text_key long, first long, last long, again boolean"
    schema += ", sample long, left int, right int"
    known = texts.sparkSession.sparkContext.broadcast(bucket_filter(repeated))
    runs = texts.mapInPandas(lambda batches: _stretches(batches, known.value), schema).join(repeated, "bucket", "left").where("repeated OR again")
    runs = cut_lineage(runs.drop("repeated"), "repeated-stretches")
    place = F.struct("doc_id", "text_key", "first")
    earliest = runs.groupBy("bucket", "content").agg(
        F.min(place).alias("earliest"),
        F.min_by("last", place).alias("last"),
        *(F.max(c).alias(c) for c in ("again", "sample", "left", "right")),
    )
    earliest = cut_lineage(earliest, "earliest-stretches")
    later = runs.join(earliest.select("bucket", "content", "earliest"), ["bucket", "content"]).where(place > F.col("earliest"))
    spans = [later.select("doc_id", "text_key", "first", "last")]

    # Flank 0 stands for the whole bucket, which counts where a stretch holds the sample in several places.
    left_of = F.col("earliest.first") + F.col("sample") - SAMPLE_BYTES
    begin = F.col("earliest.first")
    ranges = F.array(
        *(
            F.struct(flank.alias("flank"), first.alias("first"), last.alias("last"))
            for flank, first, last in (
                (F.lit(0), begin, F.col("last")),
                (F.col("left"), begin, F.least("last", left_of)),
                (F.col("right"), F.greatest(begin, left_of + 1), F.col("last")),
            )
        )
    )
    flanked = earliest.select("bucket", "earliest.doc_id", "earliest.text_key", "again", F.inline(ranges))
    shared = flanked.groupBy("bucket", "flank").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again"))
    shared = cut_lineage(shared.where("IF(flank = 0, again, n > 1)").select("bucket", "flank"), "shared-flanks")
    unsure = flanked.join(shared, ["bucket", "flank"], "left_semi").select("doc_id", "text_key", "first", "last")
    unsure = unsure.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("pairs"))
    unsure = unsure.select("doc_id", "text_key", F.col("pairs.first").alias("firsts"), F.col("pairs.last").alias("lasts"))
    unsure = cut_lineage(unsure, "unsure-windows")
    schema = "doc_id long, text_key long, window long, first long, span boolean"
    windows = texts.where(may_be_in(unsure)).join(unsure, ["doc_id", "text_key"]).mapInPandas(_windows, schema)
    windows = cut_lineage(windows, "windows")
    spans.append(windows.where("span").select("doc_id", "text_key", "first", F.col("window").alias("last")))
    single = windows.where("NOT span").select("doc_id", "text_key", "window", "first")
    earliest = single.groupBy("window").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    earliest = cut_lineage(earliest.drop("n"), "repeated-windows")
    later = single.join(earliest, "window").where(place > F.col("earliest"))
    spans.append(later.select("doc_id", "text_key", "first", F.col("first").alias("last")))

    gone = reduce(DataFrame.unionByName, spans).groupBy("doc_id", "text_key")
    gone = gone.agg(F.collect_list(F.struct("first", "last")).alias("pairs"))
    gone = gone.select("doc_id", "text_key", F.col("pairs.first").alias("firsts"), F.col("pairs.last").alias("lasts"))
    gone = cut_lineage(gone, "repeated-spans")
    # Texts that lose nothing stay where they are.
    listed = may_be_in(gone)
    whole = texts.where(~listed).select("*", *(F.lit(None).cast("array<long>").alias(c) for c in ("firsts", "lasts")))
    cleaned = texts.where(listed).join(gone, ["doc_id", "text_key"], "left").unionByName(whole).mapInPandas(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") != LAST_ID, F.col("doc_id")))


def repeated_passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text of at least 100 bytes, and what is left."""
    cleaned = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
