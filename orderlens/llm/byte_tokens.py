"""Ids of a byte-level tokenizer file of the tokenizers library, word by word.

Many texts are encoded at once: Arrow cuts them into pieces and words and finds
the distinct ones, the library gets each distinct word once, and the ids are put
together again by their positions.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderlens.llm.byte_bpe import words_of

# What a byte is within a word: a letter, a digit, another visible sign, or (0) none of them in ASCII.
KINDS = np.array([0 if not 0x21 <= b < 0x7F else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)], np.uint8)


def byte_signs() -> dict[int, str]:
    """The sign that stands for each byte in a byte-level vocabulary: printable Latin-1 signs for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes behind ``texts``, and where in them each text begins and the last one ends."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    return np.frombuffer(data or b"", np.uint8), offsets


def cut_at(texts: pa.Array, cuts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """``texts`` cut at these places in their bytes: all parts in a row, and how many each text has."""
    raw, offsets = string_bytes(texts)
    begins = np.zeros(len(raw) + 1, dtype=bool)
    begins[offsets] = begins[cuts] = True
    starts = np.flatnonzero(begins).astype(np.int32)
    parts = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(raw))
    return parts, np.diff(np.searchsorted(starts, offsets))


def cut_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all ``texts``, cut before spaces that follow a letter or sign, and how many each text has."""
    raw, offsets = string_bytes(texts)
    at = np.flatnonzero(raw[offsets[0] : offsets[-1]] == 0x20) + offsets[0]
    at = at[raw[at - 1] > 0x20]
    # Behind what may be white space of two or three bytes no cut is made, which changes no token.
    second, third = raw[at - 2], raw[at - 3]
    wide = (second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3) & np.isin(second, (0x80, 0x81, 0x9A)))
    return cut_at(texts, at[~wide])


def cut_pieces(pieces: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all ``pieces``, how many each piece has, and the places of the pieces in this order."""
    raw, offsets = string_bytes(pieces)
    kinds = KINDS[raw]
    # Contractions and anything but visible ASCII signs behind a first space need the search for words.
    hard = (kinds == 0) | (raw == 0x27)
    first = offsets[:-1][np.diff(offsets) > 0]
    hard[first[raw[first] == 0x20]] = False
    searched = np.diff(np.append(0, np.cumsum(hard))[offsets]) > 0
    plain = pieces.filter(pa.array(~searched))
    raw, offsets = string_bytes(plain)
    kinds = KINDS[raw]
    words, counts = cut_at(plain, np.flatnonzero((kinds[1:] != kinds[:-1]) & (kinds[:-1] > 0)) + 1)
    found = [words_of(p) for p in strings(pieces.filter(pa.array(searched)))]
    words = pa.concat_arrays([words, pa.array([w for cut in found for w in cut], pa.string())])
    place = np.where(searched, len(plain) + np.cumsum(searched), np.cumsum(~searched)) - 1
    return words, np.append(counts, np.array([len(cut) for cut in found], np.int64)), place


def strings(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()


def joined(values: np.ndarray, lengths: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that ``index`` names, in a row; ``lengths`` has the length of each stretch."""
    starts, taken = np.cumsum(lengths) - lengths, lengths[index]
    return values[np.repeat(starts[index] - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())]


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sums of as many of ``values`` in a row as ``counts`` says."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(counts))])


class ByteTokenizer:
    """Encodes stretches of text with a tokenizer given as its JSON text. Special tokens are ordinary text."""

    def __init__(self, tokenizer_json: str) -> None:
        self.words = Tokenizer(Tokenizer.from_str(tokenizer_json).model)
        signs = byte_signs()
        self.sign_codes = np.array([ord(signs[b]) for b in range(256)], dtype="<u4")
        vocabulary = self.words.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words in a row, and how many each word has."""
        raw, offsets = string_bytes(words)
        signs = self.sign_codes[raw].tobytes().decode("utf-32-le")
        ends = offsets.tolist()
        spelled = [signs[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        found = self.words.encode_batch_fast([spelled], is_pretokenized=True, add_special_tokens=False)[0].ids
        ids = np.array(found, dtype=np.uint32)
        return ids, np.diff(np.searchsorted(np.cumsum(self.n_bytes[ids]), offsets - offsets[0], side="right"))

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and how many each text has. The vocabulary must hold every byte."""
        pieces, n_pieces = cut_texts(texts)
        pieces = pieces.dictionary_encode()
        words, n_words, place = cut_pieces(pieces.dictionary)
        words = words.dictionary_encode()
        ids, lengths = self.encode_words(words.dictionary)
        index = words.indices.to_numpy()
        ids, lengths = joined(ids, lengths, index), sums(lengths[index], n_words)
        index = place[pieces.indices.to_numpy()]
        return joined(ids, lengths, index), sums(lengths[index], n_pieces)


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes that each token id of a byte-level tokenizer stands for."""
    byte_of = {sign: b for b, sign in byte_signs().items()}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    spelled = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if all(sign in byte_of for sign in token):
            spelled[i] = bytes(byte_of[sign] for sign in token)
    return spelled
