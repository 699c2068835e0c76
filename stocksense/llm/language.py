"""Language identification with character models.

Each language has an interpolated Kneser-Ney model of four characters.  All
models share one array of sorted hashes for each length of context, so one
search gives the probabilities in every language.  The language with the
lowest cross-entropy for each character is chosen; a text whose entropy is
beyond what training texts of that language have is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksense.llm.words import batches, mix, text_buffer

ORDER, DISCOUNT = 4, 0.75
#: Texts of each language used for training, about: each is kept by a hash of its id.
SAMPLE = 2_000
#: Share of its training texts that a language accepts.
ACCEPTED = 0.999


@cache
def letters() -> np.ndarray:
    """For each code point the lower-case letter in 16 bits, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint64)
    for k in range(0x110000):
        if (c := chr(k)).isalpha():
            table[k] = ord(c.lower()[0]) % 0xFFFF or 1
    return table


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each letter or gap with the three before it, packed in 64 bits; offsets and number of letters for each text."""
    data, offsets = text_buffer(column)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    offsets = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    symbols = letters()[points]
    first = np.zeros(len(symbols) + 1, bool)
    first[offsets[:-1]] = True
    keep = symbols > 0
    known = np.append(0, np.cumsum(keep))[offsets]
    keep[1:] |= symbols[:-1] > 0  # one gap after each run of letters
    keep &= ~(first[:-1] & (symbols == 0))
    offsets = np.append(0, np.cumsum(keep))[offsets]
    symbols = symbols[keep]
    packed, within = symbols.copy(), np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, ORDER):
        packed[back:] |= np.where(within[back:] >= back, symbols[:-back], 0) << np.uint64(16 * back)
    return packed, offsets, np.diff(known)


class LanguageModels:
    """Probabilities of a character after up to three others, in each language."""

    def __init__(self, names: list[str], counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """``counts``: for each language, packed characters and how often each occurs."""
        self.names, self.limits = names, np.full(len(names), np.inf)
        size = len(names)
        alphabet = np.unique(np.concatenate([g & np.uint64(0xFFFF) for g, _ in counts]))
        self.keys: list[np.ndarray] = []
        self.values: list[np.ndarray] = []
        self.contexts: list[np.ndarray] = []
        self.weights: list[np.ndarray] = []
        lower = np.full((1, size), 1 / (len(alphabet) + 1))
        levels = []
        for grams, n in counts:
            levels.append([(grams, n.astype(float))])
            for order in range(ORDER - 1, 0, -1):  # below the top, a sequence counts by how many characters it follows
                levels[-1].append(np.unique(levels[-1][-1][0] & np.uint64((1 << 16 * order) - 1), return_counts=True))
        self.base = lower
        for order in range(1, ORDER + 1):
            tables = [level[ORDER - order] for level in levels]
            keys = np.unique(np.concatenate([g for g, _ in tables]))
            contexts = np.unique(keys >> np.uint64(16))
            values, weights = np.zeros((len(keys), size)), np.ones((len(contexts), size))
            for k, (grams, n) in enumerate(tables):
                at = np.searchsorted(contexts, grams >> np.uint64(16))
                total = np.bincount(at, n, len(contexts))
                kinds = np.bincount(at, minlength=len(contexts))
                seen = total > 0
                weights[seen, k] = DISCOUNT * kinds[seen] / total[seen]
                values[np.searchsorted(keys, grams), k] = np.maximum(n - DISCOUNT, 0) / total[at]
            below = np.exp(self._lookup(keys & np.uint64((1 << 16 * (order - 1)) - 1), order - 1))
            values += weights[np.searchsorted(contexts, keys >> np.uint64(16))] * below
            for hashed, rows, name in ((mix(keys), values, "keys"), (mix(contexts), weights, "contexts")):
                line = np.argsort(hashed)
                getattr(self, name).append(hashed[line])
                (self.values if name == "keys" else self.weights).append(np.log(rows[line]).astype(np.float32))

    def _lookup(self, packed: np.ndarray, order: int) -> np.ndarray:
        """Log probabilities of the last character after ``order`` - 1 others, a column for each language."""
        if order == 0:
            return np.log(np.repeat(self.base, len(packed), axis=0)).astype(np.float32)
        packed = packed & np.uint64((1 << 16 * order) - 1)
        hashed, keys = mix(packed), self.keys[order - 1]
        at = np.minimum(np.searchsorted(keys, hashed), len(keys) - 1)
        found = self.values[order - 1][at]
        missing = np.flatnonzero(keys[at] != hashed)
        if len(missing):
            shorter = self._lookup(packed[missing], order - 1)
            context, known = mix(packed[missing] >> np.uint64(16)), self.contexts[order - 1]
            at = np.minimum(np.searchsorted(known, context), len(known) - 1)
            found[missing] = shorter + np.where((known[at] == context)[:, None], self.weights[order - 1][at], 0)
        return found

    def entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy for each character of each text in each language, and each text's number of letters."""
        packed, offsets, known = grams(column)
        different, at = np.unique(packed, return_inverse=True)
        logs = self._lookup(different, ORDER)
        total = np.empty((len(column), len(self.names)))
        for k in range(len(self.names)):
            total[:, k] = np.diff(np.append(0.0, np.cumsum(logs[at, k], dtype=np.float64))[offsets])
        return -total / np.maximum(1, np.diff(offsets))[:, None], known


def train_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModels | None:
    """Fit models to ``text`` and ``lang`` of ``docs``, on about ``sample`` texts of each language.

    Rows without text or language are left out; None if there are no others.
    """
    known = docs.where("text is not null and lang is not null and doc_id is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, round(min(1.0, sample / n) * (1 << 20)))])
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")])

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(stream, "text", 4 << 20):
            packed, offsets, _ = grams(batch.column("text"))
            names, number = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            of = np.repeat(number, np.diff(offsets))
            for k, name in enumerate(names):
                seen, n = np.unique(packed[of == k], return_counts=True)
                yield pa.record_batch([pa.array([name] * len(seen), pa.string()), pa.array(seen.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counted = drawn.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counted["lang"].to_pylist()))
    if not names:
        return None
    table = counted.to_pandas()
    models = LanguageModels(names, [(g.gram.to_numpy().view(np.uint64), g.n.to_numpy()) for _, g in table.groupby("lang", sort=True)])
    own = identify_language(drawn, models).where("lang = lang_pred").groupBy("lang").agg(F.percentile_approx("entropy", ACCEPTED, 10_000).alias("limit"))
    for row in own.collect():
        models.limits[names.index(row.lang)] = row.limit
    return models


def identify_language(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``entropy`` and ``accepted`` to ``docs``, without its text.

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no
    letter, or if there are no models.  Of equal languages the first by name
    is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    added = {"lang_pred": "string", "score": "double", "entropy": "double", "accepted": "boolean"}
    columns = [c for c in docs.columns if c not in (*added, "text")]

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches(stream, "text", 4 << 20):
            entropy, known = models.entropies(batch.column("text")) if models else (np.zeros((batch.num_rows, 1)), np.zeros(batch.num_rows))
            best = entropy.argmin(axis=1)
            least = entropy.min(axis=1)
            score = 1 / np.exp(-20 * (entropy - least[:, None])).sum(axis=1)
            names = [models.names[b] if n else "und" for b, n in zip(best, known)]
            accepted = (known > 0) & (least <= (models.limits[best] if models else 0))
            new = [pa.array(names, pa.string()), pa.array(np.where(known > 0, score, 0.0)), pa.array(np.where(known > 0, least, 0.0)), pa.array(accepted)]
            yield pa.record_batch([*[batch.column(c) for c in columns], *new], [*columns, *added])

    schema = docs.select(columns).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return docs.select(*columns, "text").mapInArrow(run, schema)
