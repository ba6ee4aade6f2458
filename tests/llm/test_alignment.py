"""Tokenizer alignment against a byte-by-byte version, on small made-up texts."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm import alignment
from orderlens.llm.byte_tokens import token_bytes
from tests.llm.test_token_files import odd_texts


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**40, 50_000))
    numbering = alignment.PerfectHash(keys)
    assert sorted(numbering.numbers(keys).tolist()) == list(range(len(keys)))


def brute_force(texts, byte_path, piece_path):
    """Per text the numbers and groups, by marking which tokens cover each byte."""
    first, second = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
    first.encode_special_tokens = True
    with open(byte_path, encoding="utf-8") as file:
        first_bytes = token_bytes(file.read())

    def second_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    linked, documents = [], defaultdict(int)
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_owner = [i for i, t in enumerate(a) for _ in first_bytes[t]]
        b_owner = [i for i, t in enumerate(b) for _ in second_bytes(t)]
        raw = (" " + (text or "")).encode()
        if not text or b"".join(first_bytes[t] for t in a) != raw or b"".join(map(second_bytes, b)) != raw:
            linked.append(None)
            continue
        links = sorted(set(zip(a_owner, b_owner, strict=True)))
        groups, start = [], (0, 0)
        for i in range(len(raw)):
            here = (a_owner[i] + 1, b_owner[i] + 1)
            if i + 1 == len(raw) or (a_owner[i + 1] == here[0] and b_owner[i + 1] == here[1]):
                groups.append(f"{','.join(map(str, a[start[0] : here[0]]))}|{','.join(map(str, b[start[1] : here[1]]))}")
                start = here
        linked.append((len(a), len(b), groups, [(a[i], b[j]) for i, j in links]))
        for pair in set(linked[-1][3]):
            documents[pair] += 1
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    for x in linked:
        if x is None:
            yield (0, 0, 0, 0, 0, 0, "")
            continue
        counts = [documents[p] for p in x[3]]
        best = sum(n == highest[a] for n, (a, _) in zip(counts, x[3], strict=True))
        yield (x[0], x[1], len(x[2]), len(x[3]), best, sum(counts), hashlib.sha256(";".join(x[2]).encode()).hexdigest())


@pytest.mark.parametrize("table_pairs", [alignment.TABLE_PAIRS, 200])
def test_alignment_equals_a_version_by_bytes(spark, table_pairs):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (alignment.BYTE_FILE, alignment.PIECE_FILE)]
    texts = [*odd_texts(1000), "", None, " ", "  two", "same text", "same text", "a ▁ sign", "word, " * 20_000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    found = alignment.align_tokenizers(docs, *paths, table_pairs=table_pairs).collect()
    want = dict(enumerate(brute_force(texts, *paths)))
    got = {r.doc_id: tuple(r)[1:] for r in found}
    assert {i: (texts[i], got[i], want[i]) for i in want if got[i] != want[i]} == {}
    assert len(found) == len(texts)


def test_each_text_is_read_and_encoded_once(spark, tmp_path):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (alignment.BYTE_FILE, alignment.PIECE_FILE)]

    def noted(batches):
        for batch in batches:
            for i in batch["doc_id"]:
                with open(tmp_path / str(i), "a") as file:
                    file.write("read ")
            yield batch

    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string").mapInPandas(noted, "doc_id long, text string")
    # With room for few pairs, their counts are looked up in several passes.
    assert len(alignment.align_tokenizers(docs, *paths, table_pairs=5).collect()) == 20
    assert [(tmp_path / str(i)).read_text() for i in range(20)] == ["read "] * 20


def test_no_documents_give_no_rows(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (alignment.BYTE_FILE, alignment.PIECE_FILE)]
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
