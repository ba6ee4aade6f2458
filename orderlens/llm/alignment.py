"""How the tokens of two tokenizers correspond, document by document and over the corpus.

Tokens of both that cover a common byte are linked. The distinct pairs of
linked tokens get numbers from a minimal perfect hash, so that each task can
count its documents in a dense vector, and the vectors are summed as a tree.
Each text is encoded once: its linked pairs are written down, and their counts
are looked up from there. The distinct pairs are kept in the order of their
numbers to tell foreign ones apart.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.llm.byte_tokens import ByteTokenizer, cut_texts, string_bytes, strings, sums, token_bytes
from orderlens.llm.near_copies import scrambled
from orderlens.llm.pieces import blocks
from orderlens.session import cut_lineage
from orderlens.sources import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPACE_SIGN = "▁"
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
# Pairs numbered by one hash. With 16 bytes a pair, a table of them takes 64 MB in a worker.
TABLE_PAIRS = 2**22
TASK_PAIRS = 2**20
# Texts encoded at once: the more, the fewer pieces are met again.
ENCODED_BYTES = 2**23


class PerfectHash:
    """Numbers distinct keys from 0 on without gaps. Keys that meet others on one level go on to the next."""

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = len(keys)
        numbered = 0
        while len(keys):
            places = self._places(keys, len(self.levels), 64 * (len(keys) // 42 + 1))
            alone = np.bincount(places, minlength=64 * (len(keys) // 42 + 1)) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            ones = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self.levels.append((bits, numbered + np.append(0, ones[:-1])))
            numbered += int(ones[-1])
            keys = keys[~alone[places]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (scrambled(keys.astype(np.uint64) + np.uint64(level << 48)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a foreign key gets any number, or -1."""
        found, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            places = self._places(keys[rest], level, 64 * len(bits))
            word, bit = bits[places >> 6], (places & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[rest[here]] = before[places[here] >> 6] + below[here]
            rest = rest[~here]
        return found


@dataclass
class PairCounts:
    """In how many documents each pair is linked, for the pairs of some tokens of the first tokenizer."""

    hash: PerfectHash
    pairs: np.ndarray
    documents: np.ndarray
    highest: np.ndarray

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The counts of ``pairs``; 0 for a pair that this table does not hold."""
        if not self.hash.size:
            return np.zeros(len(pairs), dtype=np.int64)
        numbers = self.hash.numbers(pairs)
        return np.where((numbers >= 0) & (self.pairs[numbers] == pairs), self.documents[numbers], 0)


@dataclass
class Links:
    """How the tokens of many pieces meet. Pieces that are not valid have no tokens.

    ``numbers`` has four rows, with a value per piece: tokens of both tokenizers,
    groups and links. ``pairs`` holds each piece's linked pairs, ``groups`` the ids of its groups as text.
    """

    valid: np.ndarray
    numbers: np.ndarray
    pairs: pa.Array
    groups: pa.Array


def cut_values(raw: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """``raw`` as binary values that begin and end at these bytes."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)])


def put_together(values: pa.Array, index: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The values that ``index`` names, with as many of them in a row made one as ``counts`` says."""
    raw, offsets = string_bytes(values.take(pa.array(index)))
    return cut_values(raw, offsets[np.append(0, np.cumsum(counts))])


def pair_type(first_ids: int, second_ids: int) -> np.dtype:
    """The smallest type for pairs of so many ids."""
    return np.min_scalar_type(first_ids * second_ids)


class Aligner:
    """Aligns texts behind a space. Pairs are numbers: first id times ``second_ids`` plus second id."""

    def __init__(self, byte_json: str, piece_model: bytes) -> None:
        self.first = ByteTokenizer(byte_json)
        self.first_bytes = pa.array(token_bytes(byte_json), pa.binary())
        self.second = SentencePieceProcessor(model_proto=piece_model)
        self.second_ids = self.second.get_piece_size()
        second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(SPACE_SIGN, " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second_ids)))
        ]
        self.second_bytes = pa.array(second_bytes, pa.binary())
        self.pair_type = pair_type(len(self.first_bytes), self.second_ids)
        self.space = [self.second.piece_to_id(SPACE_SIGN)]
        # Each id as text, with the sign behind it inside a group and at its end.
        sizes = ((len(self.first_bytes), "|"), (self.second_ids, ";"))
        self.spelled = pa.array([f"{i}{sign}" for n, last in sizes for sign in (",", last) for i in range(n)])

    def links(self, pieces: pa.Array) -> Links:
        """How the tokens of both tokenizers meet; a piece is not valid if tokens of one spell other bytes."""
        first, n_first = self.first.encode_texts(pieces)
        # The second tokenizer puts a space before what it reads, except before nothing.
        second = [ids or self.space for ids in self.second.encode([p[1:] for p in strings(pieces)], num_threads=1)]
        n_second = np.array(list(map(len, second)), dtype=np.int64)
        second = np.array(list(chain.from_iterable(second)), dtype=np.int64)
        valid = np.ones(len(pieces), dtype=bool)
        for ids, counts, table in ((first, n_first, self.first_bytes), (second, n_second, self.second_bytes)):
            valid &= pc.equal(put_together(table, ids, counts), pieces.cast(pa.binary())).to_numpy(zero_copy_only=False)
        first, second = first[np.repeat(valid, n_first)].astype(np.int64), second[np.repeat(valid, n_second)]
        n_first, n_second = n_first * valid, n_second * valid
        a_ends, b_ends = (
            np.cumsum(pc.binary_length(table).to_numpy()[ids], dtype=np.int64)
            for ids, table in ((first, self.first_bytes), (second, self.second_bytes))
        )
        piece_ends = np.append(0, np.cumsum(np.diff(string_bytes(pieces)[1]) * valid, dtype=np.int64))
        in_a, in_b = np.zeros((2, piece_ends[-1] + 1), dtype=bool)
        in_a[a_ends] = in_b[b_ends] = True
        # A link ends where a token of either ends, a group where tokens of both end.
        ends = np.flatnonzero(in_a | in_b)
        in_a, in_b = in_a[ends], in_b[ends]
        both = in_a & in_b
        pairs = (first[np.cumsum(in_a) - in_a] * self.second_ids + second[np.cumsum(in_b) - in_b]).astype(self.pair_type)
        n_links, n_groups = (np.diff(np.searchsorted(e, piece_ends, side="right")) for e in (ends, ends[both]))
        # Group by group, the first tokenizer's ids and then the second's.
        group, n_ids = np.cumsum(both) - both, len(self.first_bytes)
        signs = np.concatenate([first + both[in_a] * n_ids, second + 2 * n_ids + both[in_b] * self.second_ids])
        order = np.argsort(np.concatenate([2 * group[in_a], 2 * group[in_b] + 1]), kind="stable")
        return Links(
            valid,
            np.stack([n_first, n_second, n_groups, n_links]),
            cut_values(pairs, np.append(0, np.cumsum(n_links)) * pairs.itemsize),
            put_together(self.spelled, signs[order], n_first + n_second),
        )

    def aligned(self, texts: pa.Array) -> tuple[np.ndarray, list[str], pa.Array]:
        """Per text the numbers of :class:`Links`, a digest of its groups, and its linked pairs.

        Empty texts and those with a piece that is not valid have zeros and nothing.
        """
        empty = pc.equal(pc.binary_length(texts), 0)
        pieces, n_pieces = cut_texts(pc.if_else(empty, texts, pc.binary_join_element_wise(" ", texts, "")))
        pieces = pieces.dictionary_encode()
        found, index = self.links(pieces.dictionary), pieces.indices.to_numpy()
        whole = sums(~found.valid[index], n_pieces) == 0
        index, n_pieces = index[np.repeat(whole, n_pieces)], n_pieces * whole
        numbers = np.stack([sums(row[index], n_pieces) for row in found.numbers])
        raw, offsets = string_bytes(put_together(found.groups, index, n_pieces))
        raw, ends = memoryview(raw), offsets.tolist()
        digests = [sha256(raw[a : b - 1]).hexdigest() if a < b else "" for a, b in zip(ends, ends[1:], strict=False)]
        return numbers, digests, put_together(found.pairs, index, n_pieces)


def align_texts(texts: DataFrame, byte_json: str, piece_model: bytes) -> DataFrame:
    """Per text what does not depend on other texts, and its linked pairs: row, doc_id, NUMBERS, groups_sha256, pairs."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_json, piece_model)
        for block in blocks(batches, size=ENCODED_BYTES):
            numbers, digests, pairs = aligner.aligned(block.column("text").fill_null(""))
            columns = [block.column("row"), block.column("doc_id"), *map(pa.array, numbers), pa.array(digests, pa.string()), pairs]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", *NUMBERS, "groups_sha256", "pairs"])

    doc_id = texts.schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{n} long" for n in NUMBERS)
    return texts.mapInArrow(align, f"row long, doc_id {doc_id}, {numbers}, groups_sha256 string, pairs binary")


def pair_documents(aligned: DataFrame, stored: np.dtype) -> DataFrame:
    """Linked pairs with numbers of documents, each pair once or more per task: pair, documents."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, place = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
        return pairs, np.bincount(place, np.concatenate([n for _, n in parts]), len(pairs)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for block in blocks(batches, "pairs"):
            for value in block.column("pairs").to_pylist():
                pairs = np.unique(np.frombuffer(value, stored)).astype(np.int64)
                held.append((pairs, np.ones(len(pairs), np.int64)))
            held = [merged(held)]
            if len(held[0][0]) > TASK_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], ["pair", "documents"])
                held = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], ["pair", "documents"])

    return aligned.select("pairs").mapInArrow(count, "pair long, documents long")


def id_ranges(found: DataFrame, second_ids: int, table_pairs: int) -> list[tuple[int, int]]:
    """Ranges of first ids, end exclusive, with at most ``table_pairs`` distinct pairs each, or a single id."""
    first = F.floor(F.col("pair") / second_ids).alias("first")
    # At most one row per id of the first tokenizer.
    sizes = found.groupBy(first).agg(F.count_distinct("pair").alias("n")).orderBy("first").collect()
    ranges, held = [(0, 0)], 0
    for row in sizes:
        if held and held + row["n"] > table_pairs:
            ranges.append((ranges[-1][1], 0))
            held = 0
        held += row["n"]
        ranges[-1] = (ranges[-1][0], row["first"] + 1)
    return ranges


def count_pairs(found: DataFrame, second_ids: int) -> PairCounts:
    """The documents of each pair in ``found``, counted by every task in a vector and summed as a tree."""
    pairs = np.sort(found.select("pair").distinct().toPandas()["pair"].to_numpy(np.int64))
    numbering = PerfectHash(pairs)
    by_number = np.empty_like(pairs)
    by_number[numbering.numbers(pairs)] = pairs

    def dense(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(numbering.size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(numbering.numbers(batch["pair"].to_numpy()), batch["documents"], len(total)).astype(np.int64)
        yield pd.DataFrame({"counts": [total.tobytes()]})

    vectors = found.mapInPandas(dense, "counts binary").rdd.map(lambda row: np.frombuffer(row["counts"], np.int64))
    documents = vectors.treeReduce(np.add) if len(pairs) else np.empty(0, np.int64)
    first = by_number // second_ids
    highest = np.zeros(int(first.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, first, documents)
    return PairCounts(numbering, by_number, documents, highest)


def align_tokenizers(
    docs: DataFrame, byte_path: str, piece_path: str, table_pairs: int = TABLE_PAIRS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per input row how the tokens of two tokenizers correspond over a space and the text.

    Columns: doc_id, n_a and n_b (tokens), n_groups (stretches between bytes
    where tokens of both end), n_links (pairs of tokens with a common byte),
    n_best (links whose pair is linked in more documents than any other pair of
    its first token, or as many), count_sum (documents of each link's pair, summed)
    and groups_sha256, a digest of the groups' ids.

    Null and empty texts, and those that a tokenizer spells differently, have
    zeros and an empty digest. Repeated rows count as documents of their own;
    other columns are not read; an empty table gives an empty result. If there
    are more than ``table_pairs`` distinct pairs, the counts are looked up in
    several passes over the linked pairs, each for some ids of the first tokenizer.
    """
    with open(byte_path, encoding="utf-8") as file:
        byte_json = file.read()
    with open(piece_path, "rb") as file:
        piece_model = file.read()
    second_ids = SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    stored = pair_type(len(token_bytes(byte_json)), second_ids)
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    aligned = cut_lineage(align_texts(texts, byte_json, piece_model), "aligned-texts")
    found = cut_lineage(pair_documents(aligned, stored), "linked-pairs")
    names = ["row", "doc_id", *NUMBERS, "n_best", "count_sum", "groups_sha256"]
    schema = aligned.drop("pairs").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).select(names).schema

    def looked_up(low: int, high: int) -> DataFrame:
        table = count_pairs(found.where(F.col("pair").between(low * second_ids, high * second_ids - 1)), second_ids)
        shared = aligned.sparkSession.sparkContext.broadcast(table)

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = shared.value
            for block in blocks(batches, "pairs"):
                raw, offsets = string_bytes(block.column("pairs"))
                pairs = raw[offsets[0] : offsets[-1]].view(stored).astype(np.int64)
                held, n_links = counts.of(pairs), block.column("n_links").to_numpy()
                best = (held == counts.highest[np.minimum(pairs // second_ids, len(counts.highest) - 1)]) & (held > 0)
                summed = {"n_best": pa.array(sums(best, n_links)), "count_sum": pa.array(sums(held, n_links))}
                yield pa.RecordBatch.from_arrays([summed[n] if n in summed else block.column(n) for n in names], names)

        return aligned.mapInArrow(look_up, schema)

    parts = [looked_up(*ids) for ids in id_ranges(found, second_ids, table_pairs)]
    if len(parts) == 1:
        return parts[0].drop("row")
    same = [F.first(c).alias(c) for c in ("doc_id", *NUMBERS)]
    summed = [F.sum(c).alias(c) for c in ("n_best", "count_sum")]
    rows = reduce(DataFrame.unionByName, parts).groupBy("row").agg(*same, *summed, F.first("groups_sha256").alias("groups_sha256"))
    return rows.drop("row")


def alignment_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer divide every document; both files lie in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents")
    return align_tokenizers(docs, os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
