"""Ranked lexical search: the best documents for each query by exact inner products.

A document is a sparse vector of term impacts and a query one of term weights,
so its score is their inner product.  Each task puts its documents into ball
trees.  No document of a ball scores more than the ball's centre plus its
radius times the query's length, so a query visits balls by this bound, best
first, and stops when none can reach its worst hit so far.  Scores are exact
integers; bounds are floating-point numbers, rounded up.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksense.llm.common import stored, word_lists

#: ASCII letters in lower case, digits and all bytes beyond ASCII belong to terms; the rest parts them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Queries searched in one pass over the documents, and bytes of their texts.
QUERIES, QUERY_BYTES = 5000, 32 << 20
#: Vector entries that one tree holds at most (but for a longer document), and documents in a leaf.
TREE, LEAF = 1 << 20, 128
#: Added to bounds as a share of the values that they come from; far above what rounding can lose.
SLACK = 1e-9


def count_terms(text: str | None) -> Counter[bytes]:
    """How often each term occurs in a text; a null text has none."""
    found: Counter[bytes] = Counter()
    for terms in word_lists((text or "").encode().translate(TERM_BYTES)):
        found.update(terms)
    return found


@dataclass
class Queries:
    """Queries that have terms: entries of all in turn, sorted by query, and where each begins."""

    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        self.lengths = np.sqrt(np.add.reduceat(self.weights.astype(float) ** 2, self.starts)) * (1 + SLACK)
        self.ends = np.append(self.starts[1:], len(self.terms))


class BallTree:
    """Documents in nested balls, with an upper bound of every query's score in each ball."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int, queries: Queries) -> None:
        self.bounds: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        self.width, self.queries = width, queries
        self._add(np.arange(len(sizes)), sizes, terms, values)

    def _add(self, rows: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray) -> int:
        """Add the ball of these documents and all balls within it; its number."""
        node = len(self.bounds)
        starts = np.cumsum(sizes) - sizes
        real = values.astype(float)
        dot = lambda v: np.add.reduceat(real * v[terms], starts)
        centre = np.bincount(terms, real, self.width) / len(rows)
        squares, middle = np.add.reduceat(real * real, starts), centre @ centre
        away = squares - 2 * dot(centre) + middle
        radius = math.sqrt(max(0.0, (away + SLACK * (squares + middle)).max()))
        q = self.queries
        near = np.add.reduceat(centre[q.terms] * q.weights, q.starts)
        self.bounds.append((near + radius * q.lengths) * (1 + SLACK) + 1)
        self.children.append(None)
        if len(rows) <= LEAF:
            self.leaves[node] = rows, starts, terms, values
            return node
        # Part the documents by which of two far ones they are nearer to, or evenly if they don't differ.
        pick = lambda r: np.bincount(terms[starts[r] : starts[r] + sizes[r]], real[starts[r] : starts[r] + sizes[r]], self.width)
        one = int(away.argmax())
        to_one = dot(pick(one))
        other = int((squares - 2 * to_one).argmax())
        side = to_one - dot(pick(other)) > (squares[one] - squares[other]) / 2
        if side.all() or not side.any():
            side = np.arange(len(rows)) < len(rows) // 2
        entries = np.repeat(side, sizes)
        self.children[node] = (
            self._add(rows[side], sizes[side], terms[entries], values[entries]),
            self._add(rows[~side], sizes[~side], terms[~entries], values[~entries]),
        )
        return node

    def search(self, query: int, weights: np.ndarray, hits: Hits) -> None:
        """Show ``hits`` all documents that may belong to it; ``weights`` are the query's by term."""
        heap = [(-self.bounds[0][query], 0)]
        while heap and -heap[0][0] >= hits.least:
            bound, node = heapq.heappop(heap)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (max(bound, -self.bounds[child][query]), child))
            else:
                rows, starts, terms, values = self.leaves[node]
                hits.add(np.add.reduceat(values * weights[terms], starts), rows)


class Hits:
    """The documents with the highest scores above 0 so far; equal scores go by id, null ids last."""

    def __init__(self, most: int) -> None:
        self.most, self.least = most, 1
        self.best: list[tuple[int, bool, int]] = []

    def open(self, ids: np.ndarray, null: np.ndarray) -> None:
        """Name the ids of the rows that come next."""
        self.ids, self.null = ids, null

    def add(self, scores: np.ndarray, rows: np.ndarray) -> None:
        good = np.flatnonzero(scores >= self.least)
        if len(good):
            rows = rows[good]
            new = zip((-scores[good]).tolist(), self.null[rows].tolist(), self.ids[rows].tolist())
            self.best = heapq.nsmallest(self.most, [*self.best, *new])
            if len(self.best) == self.most:
                self.least = -self.best[-1][0]


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and those of the vocabulary with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in stream:
            sizes, offsets, terms, counts = [], [0], [], []
            for text in batch.column("text"):
                found = count_terms(text.as_py())
                sizes.append(found.total())
                for term in found.keys() & known.keys():
                    terms.append(known[term])
                    counts.append(found[term])
                offsets.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v, pa.int32())) for v in (terms, counts)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "doc_id long, size long, terms array<int>, counts array<int>")


def _trees(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Record batches with as many entries as one tree holds."""
    for batch in stream:
        ends = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy())
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + TREE, "right")))
            yield batch.slice(at, end - at)
            at = end


def _search(docs: DataFrame, items: list[tuple], first: int, most: int) -> DataFrame:
    """The best documents for queries that fit in memory; ``first`` numbers them."""
    wanted = [count_terms(text) for _, text in items]
    vocabulary = {term: k for k, term in enumerate(sorted(set().union(*wanted)))}
    vectors = stored(_vectors(docs, vocabulary))
    n_docs, n_terms = vectors.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    # One row for each term of the queries.
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(k, 0) + 1))) for k in range(len(vocabulary))]
    numbers = [k for k, found in enumerate(wanted) if found]
    entries = [(vocabulary[t], n * weight[vocabulary[t]]) for k in numbers for t, n in wanted[k].items()]
    sizes = np.array([len(wanted[k]) for k in numbers], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((numbers, sizes, np.array(entries, np.int64).reshape(-1, 2)))
    width = len(vocabulary)

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, sizes, entries = shared.value
        queries = Queries(np.cumsum(sizes) - sizes, entries[:, 0], entries[:, 1])
        hits = [Hits(most) for _ in numbers]
        weights = np.zeros(width, np.int64)
        for batch in _trees(stream):
            size, counts = batch.column("size").to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
            lengths = pc.list_value_length(batch.column("terms")).to_numpy()
            damping = 100 - 75 + 75 * size * n_docs // n_terms
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(damping, lengths))
            tree = BallTree(lengths, batch.column("terms").flatten().to_numpy(), impacts, width, queries)
            ids = batch.column("doc_id")
            ids, null = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
            for k, best in enumerate(hits):
                own = slice(queries.starts[k], queries.ends[k])
                weights[queries.terms[own]] = queries.weights[own]
                best.open(ids, null)
                tree.search(k, weights, best)
                weights[queries.terms[own]] = 0
        rows = [(number + first, None if null else i, -score) for number, h in zip(numbers, hits) for score, null, i in h.best]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(run, "query long, doc_id long, score long")


def _blocks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Cut queries into lists that fit in memory."""
    block, size = [], 0
    for row in rows:
        block.append(tuple(row))
        size += len(row[1] or "")
        if len(block) == QUERIES or size > QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` highest-scoring documents for each row of ``items``: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``items`` has
    ``item_id`` and ``text``.  Scores weigh rare terms more, and repeated terms
    and those of long documents less.  Only scores above 0 count, and equal
    ones go by ``doc_id``, nulls last.  Null and empty texts have no terms:
    such documents are never found and such items find nothing, as do all
    items in an empty table.  Repeated rows of either table count one by one.

    All documents are searched.  Each pass over them takes up to QUERIES items,
    so neither the driver nor a task ever holds more of these.
    """
    spark = docs.sparkSession
    number = items.schema["item_id"].dataType.simpleString()
    found, names, first = [], [], 0
    for block in _blocks(items.select("item_id", "text").toLocalIterator()):
        names.append(spark.createDataFrame([(first + k, i) for k, (i, _) in enumerate(block)], f"query long, item_id {number}"))
        found.append(_search(docs, block, first, most))
        first += len(block)
    if not found:
        return spark.createDataFrame([], f"item_id {number}, rank int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(reduce(DataFrame.union, names), "query").select("item_id", "rank", "doc_id", "score")
