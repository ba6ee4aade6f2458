"""Byte-level BPE encoding by merge replay over the vocabulary of a stretch of the corpus.

Texts are cut into words, and each distinct word is encoded once and then
remembered. An inverted index maps the pairs of neighbouring tokens that can
merge, in bands of ranks, to their positions in all new words. Merges are
applied in rank order, to the positions of all words at once, and only the
pairs next to a merged one are looked up anew.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.pieces import PieceCoder, blocks
from orderlens.sources import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Contractions, words, numbers and other signs with the space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""".replace(
    r"\s", r"\p{White_Space}"
).replace(r"\S", r"\P{White_Space}")
FIND = regex.compile(SPLIT).findall
MARKS = frozenset(".,;:!?")
NO_MERGE = 2**31 - 1
# Positions are listed by bands of this many ranks.
BAND = 512


class Merges:
    """A vocabulary of byte strings by rank, and which neighbouring tokens merge into which."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.whole = {}
        for token, rank in ranks.items():
            with suppress(UnicodeDecodeError):
                self.whole[token.decode()] = rank.to_bytes(4, "little")
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int64)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token each pair merges into, or NO_MERGE; negative tokens stand for a word's end."""
        if not len(self.pairs):
            return np.full(len(left), NO_MERGE)
        pair = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_MERGE)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all ``words`` in a row, and how many each word has. Words must not be empty."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        token = np.append(self.byte_tokens[np.frombuffer(b"".join(words), dtype=np.uint8)], -1)
        end = len(token) - 1
        starts = np.cumsum(lengths) - lengths
        word = np.repeat(np.arange(len(words)), lengths)
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        after[starts + lengths - 1], before[starts] = end, end
        alive = np.ones(end + 1, dtype=bool)
        merge = np.full(end + 1, NO_MERGE)
        merge[:end] = self.merge_of(token[:end], token[after[:end]])

        index: dict[int, list[np.ndarray]] = {}

        def note(positions: np.ndarray) -> None:
            positions = positions[merge[positions] < NO_MERGE]
            band = merge[positions] // BAND
            order = np.argsort(band, kind="stable")
            positions, band = positions[order], band[order]
            cuts = np.flatnonzero(np.diff(band)) + 1
            firsts = band[np.append(0, cuts)].tolist() if len(band) else []
            for key, group in zip(firsts, np.split(positions, cuts), strict=False):
                index.setdefault(key, []).append(group)

        note(np.arange(end))
        while index:
            band = min(index)
            at = np.concatenate(index.pop(band))
            at = np.sort(at[merge[at] // BAND == band])
            if not len(at):
                continue
            at = at[np.append(True, at[1:] != at[:-1])]
            # Words do not touch each other, so each one may go on with its own lowest rank.
            first = np.flatnonzero(np.append(True, word[at[1:]] != word[at[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(merge[at], first), np.diff(np.append(first, len(at))))
            later = [at[merge[at] > lowest]]
            at = at[merge[at] == lowest]
            # Of overlapping pairs, as in a run of one letter, every other one merges, from the left.
            overlaps = np.append(False, after[at[:-1]] == at[1:])
            if overlaps.any():
                turn = np.arange(len(at))
                at = at[(turn - np.maximum.accumulate(np.where(overlaps, 0, turn))) % 2 == 0]
            # A merge may open one of lower rank with the next pair's first token, which then comes first.
            touching = np.append(False, after[after[at[:-1]]] == at[1:])
            if touching.any():
                next_to = at[touching]
                if (self.merge_of(merge[next_to], token[next_to]) < merge[next_to]).any():
                    later.append(next_to)
                    at = at[~touching]
            if sum(map(len, later)):
                index[band] = later
            gone = after[at]
            token[at], alive[gone], merge[gone] = merge[at], False, NO_MERGE
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            left = left[left != end]
            merge[at] = self.merge_of(token[at], token[after[at]])
            merge[left] = self.merge_of(token[left], token[after[left]])
            note(np.concatenate([at, left]))
        return token[:end][alive[:end]], np.add.reduceat(alive[:end], starts, dtype=np.int64)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Each word's token ids as little-endian unsigned 32-bit integers."""
        found = [self.whole.get(w) for w in words]
        rest = [i for i, ids in enumerate(found) if ids is None]
        if rest:
            tokens, counts = self.replay([words[i].encode() for i in rest])
            raw, ends = tokens.astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
            for i, start, stop in zip(rest, [0, *ends], ends, strict=False):
                found[i] = raw[start:stop]
        return found

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The token ids of stretches of text, each cut into words first."""
        cut = [words_of(p) for p in pieces]
        words = list({w for words in cut for w in words})
        ids = dict(zip(words, self.encode_words(words), strict=True))
        return [b"".join([ids[w] for w in words]) for words in cut]


def words_of(piece: str) -> list[str]:
    """``piece`` cut by ``SPLIT``; a word of letters alone, or with one usual mark behind it, needs no search."""
    start = piece[:1] == " "
    if piece[start:].isalpha():
        return [piece]
    if piece[-1:] in MARKS and piece[start:-1].isalpha():
        return [piece[:-1], piece[-1]]
    return FIND(piece)


def read_merges(ranks_path: str) -> Merges:
    """The vocabulary of a rank file: a line per token, its bytes in Base64 and its rank."""
    with open(ranks_path, "rb") as lines:
        return Merges({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def tokenized(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: doc_id, its token ids (little-endian unsigned 32-bit) and the bytes they decode to.

    Null and empty texts have no tokens. Every row is encoded by itself, also
    when it repeats another; an empty table gives an empty result, and other
    columns are not read.
    """
    merges = read_merges(ranks_path)
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(merges.encode_pieces)
        spelled = {rank: token for token, rank in merges.ranks.items()}
        for block in blocks(batches):
            ids = [b"".join(values) for values in coder.values([t or "" for t in block.column("text").to_pylist()])]
            decoded = [b"".join(map(spelled.__getitem__, memoryview(x).cast("I").tolist())) for x in ids]
            columns = [block.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return texts.mapInArrow(tokens, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """How many tokens each row of ``docs`` has, and digests of its ids and of the bytes they decode to."""
    return tokenized(docs, ranks_path).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokens_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of every document, by the rank file in the folder that TOKENIZER_DIR names."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return token_digests(read_table(spark, data_dir, "documents"), ranks_path)
