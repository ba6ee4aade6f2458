"""Packed token files: exact round trips, and the ids of the tokenizers library."""

import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderlens.llm import token_files
from orderlens.llm.byte_tokens import ByteTokenizer
from orderlens.llm.pieces import PieceCoder

# Made-up texts with odd white space, signs of several scripts, marks and the name of a special token.
SIGNS = ["a", "b", "The", "aaaa", " ", "  ", " \n", "\t", "\n", "　", "'s", "'", "1", "22", ".", ",", "ß", "漢", "🙂", "<|endoftext|>"]


def odd_texts(n: int) -> list[str]:
    draw = random.Random(4)
    return ["".join(draw.choice(SIGNS) for _ in range(draw.randrange(60))) for _ in range(n)]


def test_ids_of_all_widths_survive_packing():
    draw = np.random.default_rng(3)
    lengths = np.array([0, 1, 255, 256, 257, 0, 5000, 3])
    for bits in (1, 2, 7, 15, 16, 31, 32):
        ids = draw.integers(0, 2**bits, lengths.sum(), dtype=np.uint64) >> draw.integers(0, bits, lengths.sum(), dtype=np.uint64)
        words, block_starts = token_files.pack(ids, lengths)
        assert (token_files.unpack(words, block_starts, lengths, ids[ids >= token_files.WIDE]) == ids).all()
        assert bits > 16 or len(words) <= len(ids) / 3 + 10


def test_pieces_of_a_text_join_to_the_whole():
    texts = odd_texts(3000)
    coder = PieceCoder(lambda pieces: pieces, kept=50)
    for i in range(0, len(texts), 300):
        assert ["".join(v) for v in coder.values(texts[i : i + 300])] == texts[i : i + 300]


def test_files_hold_the_ids_of_the_library_in_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    texts = [*odd_texts(2000), None, "", "word " * 50_000, "x" * 100_000]
    rows = [(i * 3, t, "z") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(5)
    token_files.write_token_files(docs, path, str(tmp_path / "tokens"))
    found = sorted(token_files.token_checksums(token_files.read_token_files(spark, str(tmp_path / "tokens"))).collect())
    start, want = 0, []
    for i, text in enumerate(texts):
        ids = np.array([*known.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i * 3, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == want


def test_many_texts_are_encoded_at_once_and_each_word_once(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        tokenizer = ByteTokenizer(file.read())
    given, encode_words = [], tokenizer.encode_words
    monkeypatch.setattr(tokenizer, "encode_words", lambda words: given.append(words.to_pylist()) or encode_words(words))
    # Made-up texts with contractions, zero bytes, and white space of one to three bytes before spaces.
    odd = ["don't o'search 's 'S x's", "a\0 b\0\0 c", "a\u00a0 b\u2003 c\u3000 d\u0085 e\x1c f\x0b g", "a’ b— c。 d", "e1 2e 3,4 -5", " ", ""]
    texts = [*odd, *odd_texts(2000), "again and again " * 500, *odd]
    for part in (pa.array(texts), pa.array(texts)[5:900], pa.array(["", ""]), pa.array([], pa.string())):
        ids, lengths = tokenizer.encode_texts(part)
        want = [known.encode(t, add_special_tokens=False).ids for t in part.to_pylist()]
        assert lengths.tolist() == [len(x) for x in want]
        assert ids.tolist() == [i for x in want for i in x]
        assert len(given[-1]) == len(set(given[-1]))


@pytest.mark.parametrize("rows", [[], [(None, "a b"), (None, "a b"), (None, None), (7, "c"), (7, "d")]])
def test_missing_and_repeated_identifiers(spark, tmp_path, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, str(tmp_path / "tokens"))
    found = token_files.token_checksums(token_files.read_token_files(spark, str(tmp_path / "tokens"))).collect()
    assert sorted(r.n_tokens for r in found) == ([1, 2, 2, 3, 3] if rows else [])
    assert sorted(r.start for r in found if r.doc_id == 7) == ([7, 9] if rows else [])
