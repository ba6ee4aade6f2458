"""Cutting texts into pieces that a tokenizer treats alike wherever they occur, and keeping what it gave them.

No token reaches across a space that follows a letter or sign, so a text can be
cut before every such space, and each distinct piece needs to be encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2**21
KEPT_PIECES = 2**18
CUT = re.compile(r"(?<=\S) ")


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in stretches whose texts take about ``size`` bytes; a longer text is a stretch of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // size
        starts = np.append(0, np.flatnonzero(np.diff(block)) + 1).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


class PieceCoder:
    """Encodes texts piece by piece. ``encode`` gets distinct pieces and returns a value for each.

    A text's value is the list of its pieces' values. About ``kept`` of them are
    remembered from one call to the next, and those of the present call.
    """

    def __init__(self, encode: Callable[[list[str]], list], kept: int = KEPT_PIECES) -> None:
        self.encode = encode
        self.kept = kept
        self.known: dict[str, object] = {}

    def values(self, texts: list[str]) -> list[list]:
        """Per text, the values of its pieces. Every piece but a text's first begins with the space it was cut at."""
        known = self.known
        if len(known) > self.kept:
            known.clear()
        cut = [text.split(" ") for text in texts]
        firsts = [pieces.pop(0) for pieces in cut]
        new = set().union(*cut).difference(known)
        # White space before a space belongs to it, which the plain split does not see. No piece that ends so is kept.
        odd = {p for p in new if not p or p[-1].isspace()}
        for i, text in enumerate(texts):
            if not firsts[i] or firsts[i][-1].isspace() or (odd and not odd.isdisjoint(cut[i])):
                firsts[i], *cut[i] = CUT.split(text)
                new.update(p for p in cut[i] if p not in known)
        new = list(new.difference(odd).union(pieces[-1] for pieces in cut if pieces and pieces[-1] in odd))
        begun = list(set(firsts))
        found = self.encode([" " + p for p in new] + begun)
        known.update(zip(new, found, strict=False))
        start = dict(zip(begun, found[len(new) :], strict=True))
        values = [[start[first], *map(known.__getitem__, pieces)] for first, pieces in zip(firsts, cut, strict=True)]
        for piece in new:
            if piece[-1:].isspace():
                del known[piece]
        return values
