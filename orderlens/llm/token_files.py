"""Token ids of a corpus in packed files, in the order of the documents.

Ids are packed into 64-bit words: four bits select how many ids a word holds,
and the other 60 hold them side by side, from 60 ids of one bit to two of 30.
An id that does not fit into 30 bits leaves a field of ones there and stands in
full in a list of its own. Every ``BLOCK`` ids of a document a new word begins,
and the words' numbers at these places are kept, so that all blocks are read at
once and any part of a document by itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.byte_tokens import ByteTokenizer
from orderlens.llm.pieces import blocks
from orderlens.session import fresh_dir
from orderlens.sources import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK = 256
# Texts encoded at once: the more, the fewer words are met again.
ENCODED_BYTES = 2**24
# Ids per word, by selector; each has 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2], dtype=np.int64)
BITS = 60 // COUNTS
WIDE = 2**30 - 1
PACKED = "words binary, block_starts binary, wide binary"


def block_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many blocks each document has, and how many ids each block."""
    per_document = -(-lengths // BLOCK)
    sizes = np.full(per_document.sum(), BLOCK, dtype=np.int64)
    filled = lengths > 0
    sizes[np.cumsum(per_document)[filled] - 1] = (lengths[filled] - 1) % BLOCK + 1
    return per_document, sizes


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold ``ids`` (those of several documents in a row), and per block the number of its first word."""
    sizes = block_lengths(lengths)[1]
    if not len(sizes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    # Between blocks lie zeros, with which a block's last word is filled up.
    starts = np.arange(len(sizes)) * COUNTS[0] + np.cumsum(sizes) - sizes
    spread = np.zeros(starts[-1] + sizes[-1] + COUNTS[0], dtype=np.uint64)
    spread[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(ids))] = np.minimum(ids, WIDE)
    width = np.frexp(spread.astype(np.float64))[1].astype(np.uint8)
    selector = np.full(len(spread), len(COUNTS) - 1, dtype=np.uint8)
    widest, reach = width.copy(), 1
    for choice in range(len(COUNTS) - 2, -1, -1):
        while reach < COUNTS[choice]:
            widest[:-reach] = np.maximum(widest[:-reach], width[reach:])
            reach += 1
        selector[widest <= BITS[choice]] = choice
    at, ends, first_at = starts, starts + sizes, []
    while len(at):
        first_at.append(at)
        at = at + COUNTS[selector[at]]
        at, ends = at[at < ends], ends[at < ends]
    at = np.sort(np.concatenate(first_at))
    chosen = selector[at]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for choice, (count, bits) in enumerate(zip(COUNTS, BITS, strict=True)):
        here = np.flatnonzero(chosen == choice)
        for i in range(count):
            words[here] |= spread[at[here] + i] << np.uint64(i * bits)
    return words, np.searchsorted(at, starts)


def unpack(words: np.ndarray, block_starts: np.ndarray, lengths: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """The ids that :func:`pack` put into ``words``, those of several documents in a row."""
    sizes = block_lengths(lengths)[1]
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.append(0, np.cumsum(COUNTS[selector]))
    block = np.repeat(np.arange(len(sizes)), np.diff(np.append(block_starts, len(words))))
    place = before[:-1] - before[block_starts][block]
    first = (np.cumsum(sizes) - sizes)[block] + place
    left = sizes[block] - place
    ids = np.empty(lengths.sum(), dtype=np.uint64)
    for choice, (count, bits) in enumerate(zip(COUNTS, BITS, strict=True)):
        here = np.flatnonzero(selector == choice)
        for i in range(count):
            held = here[left[here] > i]
            ids[first[held] + i] = words[held] >> np.uint64(i * bits) & np.uint64((1 << int(bits)) - 1)
    ids[ids == WIDE] = wide
    return ids


def _slices(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """``values`` cut into one binary value per document."""
    offsets = np.append(0, np.cumsum(lengths)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])


def packed_columns(ids: np.ndarray, lengths: np.ndarray) -> list[pa.Array]:
    """Per document its words, the numbers of its blocks' first words, and its ids of more than 30 bits."""
    words, block_starts = pack(ids, lengths)
    per_document = block_lengths(lengths)[0]
    first_block = np.cumsum(per_document) - per_document
    first_word = np.append(block_starts, len(words))[first_block]
    owner = np.repeat(np.arange(len(lengths)), per_document)
    is_wide = ids >= WIDE
    wide_counts = np.bincount(np.repeat(np.arange(len(lengths)), lengths)[is_wide], minlength=len(lengths))
    return [
        _slices(words, np.diff(np.append(first_word, len(words)))),
        _slices((block_starts - first_word[owner]).astype("<u4"), per_document),
        _slices(ids[is_wide].astype("<u8"), wide_counts),
    ]


def unpacked(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows of packed files in a row, and how many each row has."""
    lengths = block.column("n_tokens").to_numpy(zero_copy_only=False).astype(np.int64)
    raw = {name: block.column(name).to_pylist() for name in ("words", "block_starts", "wide")}
    words, starts, wide = (np.frombuffer(b"".join(raw[n]), t) for n, t in zip(raw, ("<u8", "<u4", "<u8"), strict=True))
    n_words = np.array([len(w) // 8 for w in raw["words"]], dtype=np.int64)
    shift = np.repeat(np.cumsum(n_words) - n_words, block_lengths(lengths)[0])
    return unpack(words, starts.astype(np.int64) + shift, lengths, wide), lengths


def write_token_files(
    docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode ``docs`` and write the ids, with ``end_id`` after each document, to the new folder ``path``.

    The files are Parquet tables with a row per document, sorted by doc_id from
    file to file: doc_id, part, part_start (ids before it in its part), n_tokens
    and the packed ids. Null and empty texts have the end id only. Rows without
    doc_id come first; rows that share one are ordered by a hash of their texts,
    and repeated rows are each written. An empty table gives an empty folder.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_json)
        part, ids_before = TaskContext.get().partitionId(), 0
        for block in blocks(batches, size=ENCODED_BYTES):
            found, lengths = tokenizer.encode_texts(block.column("text").fill_null(""))
            ids = np.full(len(found) + len(lengths), end_id, dtype=np.uint32)
            ids[np.arange(len(found)) + np.repeat(np.arange(len(lengths)), lengths)] = found
            lengths += 1
            starts = ids_before + np.cumsum(lengths) - lengths
            ids_before += int(lengths.sum())
            places = [pa.array(np.full(len(lengths), part, np.int32)), pa.array(starts), pa.array(lengths)]
            columns = [block.column("doc_id"), *places, *packed_columns(ids, lengths)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "part_start", "n_tokens", "words", "block_starts", "wide"])

    # Many rows may share an identifier, or have none, so a hash and the row's number also divide them.
    keyed = texts.withColumns({"key0": F.xxhash64("text"), "key1": F.monotonically_increasing_id()})
    placed = keyed.repartitionByRange("doc_id", "key0", "key1").sortWithinPartitions("doc_id", "key0", "key1")
    files = placed.select("doc_id", "text").mapInArrow(encode, f"doc_id long, part int, part_start long, n_tokens long, {PACKED}")
    files.write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of :func:`write_token_files` with ``start``, the number of ids of all documents before."""
    files = spark.read.parquet(path)
    # One row per part, of which there are no more than shuffle partitions.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = totals.select("part", before.alias("before"))
    joined = files.join(F.broadcast(parts), "part")
    return joined.select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", *PACKED.replace(" binary", "").split(", "))


def token_checksums(files: DataFrame) -> DataFrame:
    """Per document of token files: doc_id, start, n_tokens and the CRC-32 of its ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "words"):
            ids, lengths = unpacked(block)
            raw, ends = memoryview(ids.astype("<u4").tobytes()), (np.cumsum(lengths) * 4).tolist()
            sums = pa.array([crc32(raw[a:b]) for a, b in zip([0, *ends], ends, strict=False)], pa.int64())
            columns = [block.column(name) for name in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's token files, read back from them."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), path)
    return token_checksums(read_token_files(spark, path))
