"""Context-triggered piecewise hashing: fingerprints that stay alike where texts are.

A hash of the last seven bytes rolls along the text.  Where it hits a value
that comes up once in a block size, a piece ends, and each piece adds one
character of signature.  An edit changes only the pieces that it touches.  A
fingerprint has the signatures for a block size and for its double, so texts
of somewhat different length still have a size in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksense.llm.words import PIECE, mix, power_tables

WINDOW, LEAST, LENGTH = 7, 3, 64
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


class _Sums:
    """Hashes of any range of a text, from running sums that restart in each stretch of PIECE bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self.parts = []
        self.powers, self.inverse = power_tables(min(len(data), PIECE) + WINDOW + 1)
        for at in range(0, max(1, len(data)), PIECE):
            part = data[at : at + PIECE].astype(np.uint64) + np.uint64(1)
            self.parts.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * self.powers[: len(part)], dtype=np.uint64)]))

    def rolling(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each stretch, the hashes of the WINDOW bytes up to each of its bytes."""
        for at in range(0, len(data), PIECE):
            head = min(at, WINDOW - 1)
            part = data[at - head : at + PIECE].astype(np.uint64) + np.uint64(1)
            sums = np.concatenate([np.zeros(WINDOW, np.uint64), np.cumsum(part * self.powers[: len(part)], dtype=np.uint64)])
            yield at, mix((sums[WINDOW:] - sums[:-WINDOW]) * self.inverse[: len(part)])[head:]

    def range(self, a: int, b: int) -> int:
        """Hash of the bytes from a to b."""
        total, over = 0, (1 << 64) - 1
        while a < b:
            k, low = divmod(a, PIECE)
            high = min(b - k * PIECE, PIECE)
            value = (int(self.parts[k][high]) - int(self.parts[k][low])) * int(self.inverse[low]) & over
            total = (total * 0x100000001B3 + value) & over
            a = k * PIECE + high
        return total


def fingerprint(data: np.ndarray) -> str:
    """``block size:signature:signature for the double size`` of a text's bytes."""
    sums, size = _Sums(data), LEAST
    while size * LENGTH < len(data):
        size *= 2

    def boundaries(smallest: int) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces of the smallest size and its multiples may end, with the hashes there."""
        ends, values = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for at, rolled in sums.rolling(data):
            hits = np.flatnonzero(rolled % np.uint64(smallest) == smallest - 1)
            ends.append(hits + at + 1)
            values.append(rolled[hits])
        return np.concatenate(ends), np.concatenate(values)

    def signature(size: int) -> str:
        stops = ends[values % np.uint64(size) == size - 1][: LENGTH - 1].tolist()
        if len(data) and (not stops or stops[-1] < len(data)):  # the last piece takes all that is left
            stops.append(len(data))
        found = np.array([sums.range(a, b) for a, b in zip([0, *stops[:-1]], stops)], np.uint64)
        return _LETTERS[mix(found) >> np.uint64(58)].tobytes().decode()

    smallest = max(LEAST, size // 8)
    ends, values = boundaries(smallest)
    while size > LEAST and np.count_nonzero(values % np.uint64(size) == size - 1) < LENGTH // 2:
        size //= 2
        if size < smallest:  # a text that repeats itself may have no boundary at larger sizes
            smallest = max(LEAST, size // 8)
            ends, values = boundaries(smallest)
    return f"{size}:{signature(size)}:{signature(2 * size)}"


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of column ``text`` as column ``name``; a null text counts as empty."""
    columns = [c for c in docs.columns if c != name]

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            found = [fingerprint(np.frombuffer((t.as_py() or "").encode("utf-8"), np.uint8)) for t in batch.column(text)]
            yield pa.record_batch([*[batch.column(c) for c in columns], pa.array(found, pa.string())], [*columns, name])

    return docs.mapInArrow(run, docs.select(columns).schema.add(name, "string"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: one minus the share of edits, at the best common block size."""
    one, two = F.split(a, ":"), F.split(b, ":")
    size = lambda parts: parts[0].cast("long")
    alike = lambda x, y: 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))
    return (
        F.when(a == b, 1.0)
        .when(size(one) == size(two), F.greatest(alike(one[1], two[1]), alike(one[2], two[2])))
        .when(size(one) == 2 * size(two), alike(one[1], two[2]))
        .when(2 * size(one) == size(two), alike(one[2], two[1]))
        .otherwise(0.0)
    )
