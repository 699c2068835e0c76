"""Near-duplicate documents by SimHash: fingerprints within a few bits, found by generalised pigeonhole.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
the text's word shingles.  Bits that occur together are put in one part.  If
the parts' thresholds plus one add up to the radius plus one, fingerprints
within the radius are within the threshold on some part.  Thresholds may
differ: dynamic programming picks those with the fewest expected candidates.
A fingerprint that has company on some part is then verified exactly: two
lie within two bits if some value is within one bit of both.  A value has at
most 65 such neighbours, so links stay few even where thousands are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksense.llm.common import stored

BITS, PARTS = 64, 2
#: A fingerprint or group that more than one in HOT rows share is looked up without a shuffle.
HOT = 1000


def text_fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles; 0 without words.  Only A-Z are lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    stops = ends[width - 1 :].tolist()
    starts = [0, *(ends[: len(words) - width] + 1).tolist()]
    counts, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(stops), 1 << 16):
        hashes = [digest(joined[a:b], seed) for a, b in zip(starts[at : at + (1 << 16)], stops[at : at + (1 << 16)])]
        counts += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(stops)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit number, for each row; a null text counts as empty."""

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            found = [text_fingerprint((t.as_py() or "").encode("utf-8"), shingle) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp long")


def correlated_parts(together: np.ndarray, total: int, parts: int = PARTS) -> list[list[int]]:
    """Bits cut into parts of about equal size, each filled with the bits most correlated with it."""
    ones = np.diag(together) / max(1, total)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    related = abs(together / max(1, total) - np.outer(ones, ones)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, found = list(range(len(ones))), []
    for k in range(parts):
        size = -(-len(free) // (parts - k))
        part = [max(free, key=lambda b: related[b][free].max())]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(free, key=lambda b: related[b][part].mean()))
            free.remove(part[-1])
        found.append(sorted(part))
    return found


def cheapest_thresholds(costs: list[list[float]], radius: int) -> list[int]:
    """A threshold for each part (-1: not probed) so that thresholds plus one add up to ``radius`` + 1.

    ``costs[i][t]`` is the cost of probing part i with threshold t.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for t in range(-1, radius - used + 1):
                option = so_far + (cost[t] if t >= 0 else 0.0), [*chosen, t]
                if used + t + 1 not in step or option < step[used + t + 1]:
                    step[used + t + 1] = option
        best = step
    return best[radius + 1][1]


def _mask(bits) -> int:
    """The signed 64-bit number that has these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _plan(distinct: DataFrame, radius: int) -> list[tuple[list[int], int]]:
    """Parts and thresholds for these fingerprints, from counts over all of them."""

    def cooccurrence(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in stream:
            values = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            bits = (values[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.float32)
            total += np.rint(bits.T @ bits).astype(np.int64)
        at = np.arange(BITS * BITS)
        yield pa.record_batch([pa.array(at), pa.array(total.ravel())], ["cell", "n"])

    total = distinct.count()
    together = np.zeros(BITS * BITS)
    for row in distinct.mapInArrow(cooccurrence, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        together[row.cell] = row.n
    together = together.reshape(BITS, BITS)
    parts = correlated_parts(together, total)
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(_mask(p))).alias("value")) for k, p in enumerate(parts)]))
    sizes = distinct.select(values.alias("k")).groupBy("k").count().groupBy("k.part").agg(F.sum(F.expr("double(count) * count")).alias("pairs"))
    met = {r.part: r.pairs for r in sizes.collect()}
    ones = np.diag(together) / max(1, total)
    costs = []
    for k, part in enumerate(parts):
        odds = [2 * p * (1 - p) / max(1e-9, 1 - 2 * p * (1 - p)) for p in ones[part]]  # of differing on one bit
        spread = [1.0, sum(odds), (sum(odds) ** 2 - sum(o * o for o in odds)) / 2]
        costs.append([met.get(k, 0) * sum(spread[: t + 1]) + total * comb(len(part), t) for t in range(radius + 1)])
    return list(zip(parts, cheapest_thresholds(costs, radius)))


def links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all different fingerprints (column ``fp``) within ``radius`` bits, 2 at most.

    Where several lie within one bit of a value, each is linked to one of them.
    """
    if not 0 <= radius <= 2:
        raise ValueError("radius must be 0, 1 or 2")
    probes = []
    for k, (part, threshold) in enumerate(_plan(distinct, radius)):
        if threshold >= 0:
            for out in combinations(part, threshold):  # agreement on all other bits of the part
                mask = _mask(set(part) - set(out))
                probes.append(F.xxhash64(F.lit(_mask(out)), F.lit(k), F.col("fp").bitwiseAND(F.lit(mask))))
    keyed = distinct.select("fp", F.explode(F.array(*probes)).alias("k"))
    shared = keyed.groupBy("k").count().where("count > 1").select("k").hint("merge")  # grows with the input: not to be broadcast
    candidates = keyed.join(shared, "k", "left_semi").select("fp").distinct()
    near = F.explode(F.sequence(F.lit(-1), F.lit(BITS - 1))).alias("bit")
    flipped = F.expr("case when bit < 0 then 0L else shiftleft(1L, bit) end")
    met = (
        candidates.select("fp", near)
        .select(F.col("fp").bitwiseXOR(flipped).alias("value"), flipped.alias("flip"), (F.col("bit") < 0).cast("int").alias("own"))
        .groupBy("value")
        .agg(F.bit_or("flip").alias("flips"), F.max("own").alias("own"))
        .where(F.expr("bit_count(flips) + own > 1") if radius == 2 else F.expr(f"own = 1 and flips <> 0 and {radius} = 1"))
    )
    members = F.expr(
        "concat(if(own = 1, array(value), array()), transform(filter(sequence(0, 63), b -> getbit(flips, b) = 1), b -> value ^ shiftleft(1L, b)))"
    )
    linked = met.select(members.alias("m")).select(F.explode("m").alias("a"), F.array_min("m").alias("b"))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, a node that all connected ones share, for all nodes of ``edges`` (``a``, ``b``).

    Each round ranks the nodes anew by a hash and merges each into the first
    of itself and its neighbours.  So even a chain in order of its values
    shortens by about half a round.  Each round's tables are stored.
    """
    edges = stored(edges)
    merged, turn = None, 0
    while not edges.isEmpty():
        turn += 1
        ranked = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("node"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(ranked("a"), F.min(ranked("b")))["node"]
        least = stored(both.groupBy("a").agg(first.alias("to")).withColumnRenamed("a", "node"))
        if merged is None:
            merged = least.withColumnRenamed("to", "root")
        else:
            moved = merged.join(least.withColumnRenamed("node", "root"), "root", "left")
            merged = stored(moved.select("node", F.coalesce("to", "root").alias("root")))
        ends = edges.join(least.toDF("a", "x"), "a").join(least.toDF("b", "y"), "b")
        edges = stored(ends.where("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())
    return merged if merged is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _look_up(rows: DataFrame, names: DataFrame, key: str, total: int) -> DataFrame:
    """``rows``, ``total`` at most, joined with ``names``, which tells for each ``key`` in ``n`` how many rows have it.

    Fewer than HOT keys can hold more than one in HOT rows each; these don't pass through a shuffle.
    """
    often = F.col("n") * HOT > F.lit(total)
    hot = F.broadcast(names.where(often).drop("n"))
    rest = rows.join(hot, key, "left_anti").join(names.where(~often).drop("n"), key)
    return rows.join(hot, key).unionByName(rest)


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the least ``doc_id`` of all that are connected.
    ``fingerprint`` has 16 hexadecimal digits.  Texts without words (null ones
    too) share fingerprint zero.  Repeated rows give repeated results, null
    ids never become a component's unless all its ids are null, and an empty
    table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle))
    firsts = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    roots = components(links(firsts.select("fp"), radius))
    joined = stored(firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left"))
    linked = stored(joined.where("root is not null").groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("n")))
    grouped = _look_up(joined.where("root is not null"), linked, "root", joined.count()).select("fp", "n", "component_id")
    named = stored(grouped.unionByName(joined.where("root is null").select("fp", "n", F.col("first").alias("component_id"))))
    found = _look_up(prints, named, "fp", prints.count())
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near copies, that of the lowest ``doc_id``.

    Each row counts by itself, also if its id is null or another row has it
    too.  Rows without id are kept only where no other is alike.
    """
    # Stored, so that each row keeps its number.
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    rank = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), F.col("row"))
    groups = near_duplicates(rows.select(rank.alias("doc_id"), F.col("doc.text").alias("text")), shingle, radius)
    others = groups.where("doc_id.row <> component_id.row").select("doc_id.row")
    return rows.join(others, "row", "left_anti").select("doc.*")
