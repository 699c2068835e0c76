"""A quality classifier: logistic regression on hashed word n-grams.

Features are single tokens and pairs of neighbours, hashed into a fixed number
of weights; a token that repeats the one before it is one feature whatever the
token.  Each counts by its share of the text.  Training follows the
regularised leader, which keeps weights of rare features at zero, on a bounded
sample of labelled texts that is cut into shards; the shards' weights are
averaged.  A score is the logistic function of a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksense.llm.words import SPLIT, batches, hashed_tokens, mix, text_buffer

BITS = 18
#: Labelled texts used for training at most (about: each is kept by a hash of its id).
SAMPLE = 20_000
SHARDS, PASSES = 8, 6
#: Weight of a text's features together.
SCALE = 64.0


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, two for each token, and the offsets of each text's features."""
    tokens, offsets = hashed_tokens(*text_buffer(column), SPLIT)
    before = np.zeros_like(tokens)
    before[1:] = tokens[:-1]
    before[offsets[:-1][offsets[:-1] < len(tokens)]] = 1
    pairs = mix(before * np.uint64(3) + tokens) >> np.uint64(64 - BITS)
    pairs[before == tokens] = 0
    both = np.empty(2 * len(tokens), np.int32)
    both[0::2] = tokens >> np.uint64(64 - BITS)
    both[1::2] = pairs
    return both, 2 * offsets


def follow_leader(numbers: np.ndarray, offsets: np.ndarray, labels: np.ndarray, rate: float = 2.0, l1: float = 0.001, l2: float = 0.001) -> np.ndarray:
    """Weights after PASSES over the texts in their order; the last weight is the bias."""
    pull, seen = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    rows = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        at, n = np.unique(numbers[a:b], return_counts=True)
        rows.append((np.append(at, 1 << BITS), np.append(SCALE * n / max(1, b - a), 1.0)))
    leader = lambda z, n: np.where(abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))
    for _ in range(PASSES):
        for (at, x), label in zip(rows, labels):
            z, n = pull[at], seen[at]
            w = leader(z, n)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            pull[at] = z + gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / rate * w
            seen[at] = n + gradient**2
    return leader(pull, seen)


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Fit weights to the 0/1 ``quality`` of ``labels`` and the ``text`` of ``docs``, joined by ``doc_id``.

    About ``sample`` labelled rows are used, chosen by a hash of the id.  Rows
    without text or label are left out; without any, all weights are zero.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    draw = F.xxhash64("doc_id")
    share = min(1.0, sample / max(1, known.count()))
    known = known.where(F.pmod(draw, F.lit(1 << 20)) < round(share * (1 << 20)))
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def fit(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("text", "ascending")]).combine_chunks()
        numbers, offsets = features(shard["text"].chunk(0))
        weights = follow_leader(numbers, offsets, shard["quality"].to_numpy())
        return pa.table({"n": [shard.num_rows], "weights": [weights.astype(np.float32).tobytes()]})

    shards = rows.select((F.pmod(draw, F.lit(SHARDS * 1009)) % SHARDS).alias("shard"), draw.alias("draw"), "text", "quality")
    fitted = shards.groupBy("shard").applyInArrow(fit, "n long, weights binary").collect()
    if not fitted:
        return np.zeros((1 << BITS) + 1, np.float32)
    return np.average([np.frombuffer(r.weights, np.float32) for r in fitted], axis=0, weights=[r.n for r in fitted]).astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, from 0 to 1, to ``docs``: how likely the ``text`` has label 1.

    Other columns stay as they are.  An empty or null text gets the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    columns = [c for c in docs.columns if c != "score"]

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches(stream, "text"):
            numbers, offsets = features(batch.column("text"))
            sums = np.append(0.0, np.cumsum(weights[numbers], dtype=np.float64))[offsets]
            total = SCALE * np.diff(sums) / np.maximum(1, np.diff(offsets)) + weights[-1]
            yield pa.record_batch([*[batch.column(c) for c in columns], pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], [*columns, "score"])

    return docs.mapInArrow(run, docs.select(columns).schema.add("score", "double"))
