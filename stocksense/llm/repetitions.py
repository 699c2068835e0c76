"""Periodic runs: stretches of words that repeat over and over.

How far two places of a text agree is found without comparing words one by
one: suffixes are sorted at the places of a difference cover only.  Any two
places reach such places together within a few words, and a range minimum over
the sorted suffixes gives the rest.  A run of period q agrees with itself q
words on, and is long enough to contain a point of a grid whose spacing grows
with q, so these grids find all runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stocksense.llm.common import word_lists

#: Each difference between two places modulo CYCLE is one between two members of COVER.
CYCLE, COVER = 7, (0, 1, 3)
#: A run holds this many periods and words at least.
PERIODS, WORDS = 4, 6
#: Words of texts that are searched together, and pairs of places compared at a time.
TOGETHER, PAIRS = 1 << 19, 1 << 20

_SHIFT = np.array([[next(d for d in range(CYCLE) if (i + d) % CYCLE in COVER and (j + d) % CYCLE in COVER) for j in range(CYCLE)] for i in range(CYCLE)])


def _ranks(*columns: np.ndarray) -> np.ndarray:
    """Place of each row in the order of all, from 0 on; equal rows share theirs.  Columns hold numbers from 0 to 2**31."""
    left = list(columns)
    while True:
        key, width = left.pop().astype(np.int64), 0
        while left and (width := width + int(key.max()).bit_length()) + int(left[-1].max()).bit_length() < 64:
            key |= left.pop().astype(np.int64) << width
            width = 0
        left.append(np.unique(key, return_inverse=True)[1])
        if len(left) == 1:
            return left[0]


class Agreement:
    """How many words two places of a sequence have in common from there on.

    ``codes`` are numbers from 0 on; the last one occurs nowhere else.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = np.concatenate([codes + 1, np.zeros(2 * CYCLE, codes.dtype)])
        places = np.arange(len(codes))
        places = places[np.isin(places % CYCLE, COVER)]
        self.number = np.zeros(len(self.codes), np.int32)
        self.number[places] = np.arange(1, len(places) + 1)
        # Ranks by the first CYCLE words, then by twice as many until no two are equal; 0 is past the end.
        last, reach = len(self.codes) - 1, CYCLE
        levels = [np.append(0, _ranks(*(self.codes[places + k] for k in range(CYCLE))) + 1)]
        while levels[-1].max() < len(places):
            level = levels[-1]
            levels.append(np.append(0, _ranks(level[1:], level[self.number[np.minimum(places + reach, last)]]) + 1))
            reach *= 2
        self.rank = levels[-1]
        order = places[np.argsort(self.rank[1:])]
        # What neighbours in this order have in common: the longest steps first, then word by word.
        a, b, common = order[:-1], order[1:], np.zeros(len(order) - 1, np.int32)
        while levels:
            level = levels.pop()
            i, j = (self.number[np.minimum(x + common, last)] for x in (a, b))
            common += np.where((i > 0) & (level[i] == level[j]), reach, 0).astype(np.int32)
            reach //= 2
        self._compare(a, b, common, CYCLE)
        self.least = [common]
        while (step := 1 << len(self.least) - 1) * 2 <= len(common):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-step], last[step:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, common: np.ndarray, most: int | np.ndarray) -> np.ndarray:
        """Add to ``common`` up to ``most`` equal words that follow; where all are equal."""
        same = np.ones(len(a), bool)
        last = len(self.codes) - 1
        start = common.copy()
        for k in range(CYCLE):
            wanted = np.less(k, most)
            same &= np.logical_not(wanted) | (self.codes[np.minimum(a + start + k, last)] == self.codes[np.minimum(b + start + k, last)])
            common += same & wanted
        return same

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from places ``a`` and from other places ``b`` on."""
        common = np.zeros(len(a), np.int64)
        same = np.flatnonzero(self._compare(a, b, common, _SHIFT[a % CYCLE, b % CYCLE]))
        i, j = (self.rank[self.number[x[same] + common[same]]] - 1 for x in (a, b))
        low, high = np.minimum(i, j), np.maximum(i, j)
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        rest = np.zeros(len(same), np.int64)
        for k in np.unique(level):
            of = level == k
            rest[of] = np.minimum(self.least[k][low[of]], self.least[k][high[of] - (1 << k)])
        common[same] += rest
        return common


def _grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods such that each run has its period at a place within its part that is repeated."""
    periods = np.where(sizes >= WORDS, sizes // PERIODS, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    spacing = np.maximum(WORDS, PERIODS * period) - period
    points = -(-(sizes[text] - period) // spacing)
    ends = np.cumsum(points)
    at = 0
    while at < len(text):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS, "right")))
        part = slice(at, end)
        k = np.arange(points[part].sum()) - np.repeat(np.cumsum(points[part]) - points[part], points[part])
        yield np.repeat(starts[text[part]], points[part]) + k * np.repeat(spacing[part], points[part]), np.repeat(period[part], points[part])
        at = end


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs of several texts as rows of text, start, length and period, in this order.

    ``codes`` holds the words of all texts as numbers from 0 on.  A run has its
    smallest period, holds at least PERIODS of them and WORDS words, and goes
    on as far as it keeps its period.
    """
    # After each text comes a number of its own, so that nothing agrees beyond it.
    ends = np.cumsum(sizes) + np.arange(len(sizes))
    line = np.empty(len(codes) + len(sizes), np.int64)
    inside = np.ones(len(line), bool)
    inside[ends] = False
    line[inside] = codes
    line[ends] = (codes.max() + 1 if len(codes) else 0) + np.arange(len(sizes))
    found = []
    for place, period in _grid(ends - sizes, sizes):
        same = line[place] == line[place + period]
        found.append(np.stack([place[same], period[same]]))
    place, period = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    if not len(place):
        return np.zeros((0, 4), np.int64)
    after = Agreement(line)(place, place + period)
    # Read backwards, a text is followed by the number of the text before it.
    turned = np.append(line[-2::-1], line[-1])
    before = Agreement(turned)(len(line) - 2 - place, len(line) - 2 - place - period)
    start, length = place - before + 1, before + after - 1 + period
    long = length >= np.maximum(WORDS, PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    # Multiples of a run's period find the same stretch.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    text = np.searchsorted(ends, start)
    runs = np.stack([text, start - (ends - sizes)[text], length, period], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def repeated_words(runs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each word of all texts lies in a run beyond the run's first period."""
    depth = np.zeros(sizes.sum() + 1, np.int64)
    starts = (np.cumsum(sizes) - sizes)[runs[:, 0]] + runs[:, 1]
    np.add.at(depth, starts + runs[:, 3], 1)
    np.add.at(depth, starts + runs[:, 2], -1)
    return np.cumsum(depth)[:-1] > 0


def _together(stream: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, list[bytes]]]:
    """Ids of some texts, their words as numbers, their sizes, and the words that the numbers stand for."""
    for batch in stream:
        known, codes, sizes, total, at = {}, [], [], 0, 0
        for row, text in enumerate(batch.column("text"), 1):
            sizes.append(0)
            for words in word_lists((text.as_py() or "").encode()):
                codes.append(np.array([known.setdefault(w, len(known)) for w in words], np.int32))
                sizes[-1] += len(words)
            total += sizes[-1]
            if total >= TOGETHER or row == batch.num_rows:
                yield batch.column("doc_id")[at:row], np.concatenate([*codes, np.zeros(0, np.int32)]), np.array(sizes), list(known)
                known, codes, sizes, total, at = {}, [], [], 0, row


def _describe(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, codes, sizes, names in _together(stream):
        runs = find_runs(codes, sizes)
        structs = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T], ["start", "length", "period"])
        offsets = np.searchsorted(runs[:, 0], np.arange(len(sizes) + 1)).astype(np.int32)
        keep, ends = ~repeated_words(runs, sizes), np.cumsum(sizes)
        left = (codes[a:b][keep[a:b]].tolist() for a, b in zip(ends - sizes, ends))
        collapsed = pa.array([b" ".join(map(names.__getitem__, c)) for c in left], pa.binary()).cast(pa.string())
        yield pa.record_batch([ids, pa.array(sizes), pa.ListArray.from_arrays(offsets, structs), collapsed], ["doc_id", "n_words", "runs", "collapsed"])


def find_repetitions(docs: DataFrame) -> DataFrame:
    """The runs of each row's ``text``, and the text without their repetitions, as ``doc_id, n_words, runs, collapsed``.

    ``n_words`` counts the words between white space, ``runs`` lists all runs
    by start and then period, and ``collapsed`` keeps only the first period of
    each, with single spaces between words.  Null and empty texts have no
    words, no runs and an empty ``collapsed``.  Repeated rows give equal
    results and an empty table an empty one; other columns are left out.

    A task holds TOGETHER words or one longer text at a time.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    found = f"doc_id {doc_id}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(_describe, found)
