"""Benchmark passages in documents, found by SimHash of windows as long as each item.

A window that is alike enough shares a word shingle with the item, so only
windows around shared shingles are looked at.  Their fingerprints are compared
block by block: those within the radius are within its share on some block.
Whatever is within the radius is verified by the exact weighted similarity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksense.llm.words import ALPHANUMERIC, batches, hashed_tokens, mix, spaced_words, text_buffer

SHINGLE, SIMILARITY = 5, 0.8
#: Bits by which fingerprints may differ: at this similarity about 10 do, more than 24 in a millionth of cases.
RADIUS, BLOCKS = 24, 4
#: Items that are sent to the executors at once.
ITEMS = 50_000


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hashed_tokens(*text_buffer(pc.utf8_lower(spaced_words(column))), ALPHANUMERIC)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    total = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        total = mix(total + words[k : k + len(total)])
    return total


def fingerprints(hashes: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every window of ``width`` neighbouring shingles."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate([np.zeros((1, 64), np.int64), np.cumsum(bits, axis=0, dtype=np.int64)])
    ones = 2 * (sums[width:] - sums[:-width]) > width
    return np.packbits(ones, axis=1).view(">u8").ravel().astype(np.uint64)


def within_radius(windows: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Pairs (window, item) of fingerprints within RADIUS bits, looked for on blocks of 16 bits first."""
    different = windows[:, None] ^ items[None, :]
    near = np.zeros(different.shape, bool)
    for block in range(BLOCKS):
        near |= np.bitwise_count(different >> np.uint64(16 * block) & np.uint64(0xFFFF)) <= RADIUS // BLOCKS
    return np.argwhere(near & (np.bitwise_count(different) <= RADIUS))


def similarity(a: Counter, b: Counter) -> float:
    """Shared shingles by all shingles, repeats included."""
    both = sum((a & b).values())
    return both / max(1, a.total() + b.total() - both)


class Passages:
    """Benchmark items, indexed by their shingles."""

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        words, offsets = _words(pa.array(texts, pa.string()))
        self.ids, self.lengths = ids, np.diff(offsets)
        self.shingles: list[Counter] = []
        self.prints = np.zeros(len(ids), np.uint64)
        holders: dict[int, dict[int, list[int]]] = {}
        for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            width = min(SHINGLE, int(b - a))
            found = shingles(words[a:b], width) if width else words[:0]
            self.shingles.append(Counter(found.tolist()))
            if width:
                self.prints[k] = fingerprints(found, len(found))[0]
                for h in self.shingles[-1]:
                    holders.setdefault(width, {}).setdefault(h, []).append(k)
        self.indexes = {}
        for width, items in holders.items():
            keys = np.array(sorted(items), np.uint64)
            marks = np.zeros(1 << 22, bool)
            marks[keys >> np.uint64(42)] = True
            self.indexes[width] = keys, marks, items

    def search(self, column: pa.Array) -> list[tuple[int, int, float, int, int]]:
        """For each text and item that it holds: their places, the best similarity, and that window's first word and length."""
        words, offsets = _words(column)
        found = []
        for width, (keys, marks, items) in self.indexes.items():
            hashes = shingles(words, width)
            hits = np.flatnonzero(marks[hashes >> np.uint64(42)])
            hits = hits[keys[np.minimum(np.searchsorted(keys, hashes[hits]), len(keys) - 1)] == hashes[hits]]
            texts = np.searchsorted(offsets, hits, "right") - 1
            hits, texts = hits[hits + width <= offsets[texts + 1]], texts[hits + width <= offsets[texts + 1]]
            for text in np.unique(texts):
                a, b = int(offsets[text]), int(offsets[text + 1])
                places: dict[int, dict[int, list[int]]] = {}
                for at in hits[texts == text].tolist():
                    for item in items[int(hashes[at])]:
                        places.setdefault(min(int(self.lengths[item]), b - a), {}).setdefault(item, []).append(at)
                for size, anchors in places.items():
                    found += self._windows(int(text), hashes, a, b, size, width, anchors)
        return found

    def _windows(self, text: int, hashes: np.ndarray, a: int, b: int, size: int, width: int, anchors: dict[int, list[int]]) -> list[tuple]:
        """The best window of ``size`` words for each item, among those that hold one of its anchors."""
        span = size - width + 1
        reach = np.unique(np.concatenate([np.arange(max(a, at - span + 1), min(at, b - size) + 1) for at in set().union(*anchors.values())]))
        best: dict[int, tuple[float, int]] = {}
        known = sorted(anchors)
        for run in np.split(reach, np.flatnonzero(np.diff(reach) > 1) + 1):
            for low in range(0, len(run), 4096):
                starts = run[low : low + 4096]
                prints = fingerprints(hashes[starts[0] : starts[-1] + span], span)
                for window, k in within_radius(prints, self.prints[known]):
                    start = int(starts[window])
                    alike = similarity(Counter(hashes[start : start + span].tolist()), self.shingles[known[k]])
                    if alike >= SIMILARITY and alike > best.get(known[k], (0.0, 0))[0]:
                        best[known[k]] = alike, start - a
        return [(text, item, alike, start, size) for item, (alike, start) in best.items()]


def _blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The items with text, in blocks of about ITEMS."""
    items = benchmark.where("text is not null").select("item_id", "text")
    parts = -(-items.count() // ITEMS)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield Passages([r.item_id for r in rows], [r.text for r in rows])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold an item of ``benchmark``, at a weighted similarity of SIMILARITY or more.

    One row per document and item: ``doc_id``, ``item_id``, ``similarity`` and
    the best window's ``start`` and ``words``.  Case and punctuation don't
    count, and in scripts without spaces each character is a word.  Items of fewer than five words must occur whole.  Null and empty
    texts hold nothing, and an empty benchmark finds nothing.
    """
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, start long, words long"
    result = docs.sparkSession.createDataFrame([], schema)
    for passages in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def run(stream: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = pa.array(shared.value.ids)
            for batch in batches(stream, "text", 8 << 20):
                texts, found, *values = zip(*hits) if (hits := shared.value.search(batch.column("text"))) else ((),) * 5
                taken = [batch.column("doc_id").take(pa.array(texts, pa.int64())), items.take(pa.array(found, pa.int64()))]
                rest = [pa.array(v, kind) for v, kind in zip(values, (pa.float64(), pa.int64(), pa.int64()))]
                yield pa.record_batch([*taken, *rest], ["doc_id", "item_id", "similarity", "start", "words"])

        result = result.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return result


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows in which ``find_passages`` finds an item; columns stay."""
    for passages in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def run(stream: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches(stream, "text", 8 << 20):
                keep = np.ones(batch.num_rows, bool)
                keep[[hit[0] for hit in shared.value.search(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
