"""Token ids of documents in compressed files that can be read from any place.

Ids are cut into shards of whole documents.  A shard is compressed by a
grammar: pairs of neighbouring ids that are frequent are replaced by new
symbols, again and again, and a rule for each symbol keeps its pair and the
number of ids that it stands for.  These numbers lead straight to any range of
ids, so a reader expands no more than it needs.

A file is a Parquet table with one row for each shard; numbers in its binary
columns are unsigned 32-bit integers with the lowest byte first.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocksense.llm.common import word_lists
from stocksense.llm.token_counts import byte_alphabet

#: Ids after which a shard ends with the next document.
SHARD = 1 << 20
#: A pair is replaced if it occurs this often.
FREQUENT = 8
#: Words whose ids are remembered.
WORDS = 1 << 20

NUMBER = np.dtype("<u4")
#: Words of common letters.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: What may follow them without changing their ids; an apostrophe may.
AFTER = string.punctuation.replace("'", "")
AFTER_BYTES = AFTER.encode()
#: How byte-level vocabularies write each byte.
BYTES = {byte: char for char, byte in byte_alphabet().items()}


class WordIds(dict):
    """Ids of words as bytes.  Encodings that part words at white space give a text the ids of its words in turn."""

    def __init__(self, definition: str) -> None:
        """``definition``: JSON of such an encoding."""
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = t = Tokenizer.from_str(definition)
        self.pieces = t.model.tokenize
        # Whether "Épée," has the ids of "épée" and ",", and the model takes "épée" as it is but for the form of its bytes.
        ids = lambda text: t.encode(text, add_special_tokens=False).ids
        added = any(LETTERS.fullmatch(token.content) for token in t.get_added_tokens_decoder().values())
        self.simple = not added and ids("Épée,") == [*self._model("épée"), *ids(",")]

    def _model(self, word: str) -> list[int]:
        return [token.id for token in self.pieces(word.encode().decode("latin-1").translate(BYTES))]

    def __missing__(self, word: bytes) -> bytes:
        # Most new words are ASCII letters, for which bytes need not be decoded or translated.
        if self.simple and (plain := word.rstrip(AFTER_BYTES)).isalpha():
            if len(plain) < len(word):
                return self._keep(word, self[plain.lower()] + self[word[len(plain) :]])
            if not word.islower():
                return self._keep(word, self[word.lower()])
            return self._keep(word, array("I", [token.id for token in self.pieces(word.decode())]).tobytes())
        text = word.decode()
        stem = text.rstrip(AFTER)
        if not (self.simple and LETTERS.fullmatch(stem)):
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif stem != text or not text.islower():
            return self._keep(word, self[stem.lower().encode()] + (self[text[len(stem) :].encode()] if stem != text else b""))
        else:
            found = self._model(text)
        return self._keep(word, array("I", found).tobytes())

    def _keep(self, word: bytes, ids: bytes) -> bytes:
        if len(word) <= 64:
            if len(self) >= WORDS:
                self.clear()
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        return b"".join(b"".join(map(self.__getitem__, words)) for words in word_lists(text.encode()))


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The encoder of a definition, one for all tasks of a worker, so that they share the words that they know."""
    return WordIds(definition)


@dataclass
class Grammar:
    """Ids from 0 to ``base`` and rules: symbol ``base + k`` stands for the pair ``left[k], right[k]`` and for ``lengths[k]`` ids."""

    base: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def _lengths(self, symbols: np.ndarray) -> np.ndarray:
        ids = np.ones(len(symbols), np.int64)
        made = symbols >= self.base
        ids[made] = self.lengths[symbols[made] - self.base]
        return ids

    def _copied(self, symbols: np.ndarray, start: int, count: int) -> np.ndarray:
        """``count`` ids of ``symbols`` from place ``start`` on, by writing out each rule once and copying its ids."""
        rules = replace(self, symbols=np.arange(self.base, self.base + len(self.lengths), dtype=NUMBER)).read()
        ids = np.concatenate([np.arange(self.base, dtype=NUMBER), rules])
        sizes = np.concatenate([np.ones(self.base, np.int64), self.lengths])
        n = sizes[symbols]
        shift = (np.cumsum(sizes) - sizes)[symbols] - (np.cumsum(n) - n)
        return ids[(np.repeat(shift, n) + np.arange(n.sum()))[start : start + count]]

    def read(self, start: int = 0, count: int | None = None) -> np.ndarray:
        """``count`` ids from place ``start`` on, or all that follow."""
        ends = np.cumsum(self._lengths(self.symbols))
        total = int(ends[-1]) if len(ends) else 0
        stop = total if count is None else min(total, start + count)
        if start >= stop:
            return np.zeros(0, NUMBER)
        first, last = np.searchsorted(ends, [start, stop - 1], "right")
        if self.lengths.sum() < stop - start:
            return self._copied(self.symbols[first : last + 1], start - int(ends[first - 1] if first else 0), stop - start)
        symbols = self.symbols[first : last + 1].astype(np.int64)
        places = ends[first : last + 1] - self._lengths(symbols) - start
        found = np.zeros(stop - start, NUMBER)
        while len(symbols):
            plain = symbols < self.base
            at = places[plain]
            inside = (at >= 0) & (at < len(found))
            found[at[inside]] = symbols[plain][inside]
            rules, places = symbols[~plain] - self.base, places[~plain]
            left, right = self.left[rules].astype(np.int64), self.right[rules].astype(np.int64)
            places = np.concatenate([places, places + self._lengths(left)])
            symbols = np.concatenate([left, right])
            wanted = (places < len(found)) & (places + self._lengths(symbols) > 0)
            symbols, places = symbols[wanted], places[wanted]
        return found


def compress(ids: np.ndarray, frequent: int = FREQUENT) -> Grammar:
    """A grammar of ``ids``, in which no pair of symbols is left that occurs ``frequent`` times.

    Each turn replaces all pairs that occur ``least`` times, which falls to a
    quarter from turn to turn.  Of pairs that overlap, every other one is replaced, so with
    ``frequent`` from 4 up some pair is replaced twice or more each turn.
    """
    if frequent < 4:
        raise ValueError("a pair must occur 4 times at least to be replaced")
    symbols, base = ids.astype(np.int64), int(ids.max()) + 1 if len(ids) else 0
    left, right, lengths, size, least = [], [], np.ones(base, np.int64), base, len(ids)
    room = np.empty((2, len(ids)), np.int64)  # for all turns, since new memory costs more than the sums in it
    while True:
        pairs, hashes = room[:, : max(0, len(symbols) - 1)]
        np.left_shift(symbols[:-1], 32, out=pairs)
        pairs |= symbols[1:]
        # Hashes are counted first: a pair is no more frequent than its hash, and few hashes are frequent.
        np.multiply(pairs, 0x9E3779B97F4A7C1, out=hashes)
        hashes >>= 40
        hashes &= 0x3FFFF
        counts = np.bincount(hashes, minlength=1)
        if counts.max() < frequent:
            break
        least = max(frequent, min(least, int(counts.max())) // 4)
        places = np.flatnonzero((counts >= least).take(hashes, mode="clip"))
        chosen, rule, counts = np.unique(pairs[places], return_inverse=True, return_counts=True)
        often = counts >= least
        if not often.any():
            if least == frequent:
                break
            continue
        places, rule = places[often[rule]], rule[often[rule]]
        new = np.ones(len(places), bool)
        new[1:] = np.diff(places) > 1
        apart = (places - np.maximum.accumulate(np.where(new, places, 0))) % 2 == 0
        places, rule = places[apart], rule[apart]
        used = np.bincount(rule, minlength=len(chosen)) > 1
        places, rule = places[used[rule]], rule[used[rule]]
        symbols[places] = (np.cumsum(used) - 1 + size)[rule]
        keep = np.ones(len(symbols), bool)
        keep[places + 1] = False
        symbols = symbols[keep]
        left.append(chosen[used] >> 32)
        right.append(chosen[used] & 0xFFFFFFFF)
        lengths = np.append(lengths, lengths[left[-1]] + lengths[right[-1]])
        size = len(lengths)
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(NUMBER)
    return Grammar(base, join(left), join(right), lengths[base:].astype(NUMBER), symbols.astype(NUMBER))


#: One row: the task that wrote the shard, how many ids it wrote before and here, the documents with theirs, and the grammar.
FILE = "part int, before long, n_ids long, doc_ids array<{doc_id}>, sizes array<long>, base long, left binary, right binary, lengths binary, symbols binary"


def write_tokens(docs: DataFrame, definition_path: str, path: str, end_id: int = 1, shard: int = SHARD) -> None:
    """Encode each row's ``text``, add ``end_id``, and write the ids in ascending order of ``doc_id`` to a new folder.

    ``definition_path`` names the JSON definition of an encoding that parts
    words at white space, read by the driver; no begin, end or padding tokens
    are added but ``end_id``.  Null and empty texts have this id alone.  Null
    ids come first, and rows with equal ids go by their texts.  An empty table
    gives files without rows; other columns are left out.
    """
    with open(definition_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], NUMBER).tobytes()
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, before = word_ids(definition.value), TaskContext.get().partitionId(), 0
        names, texts, total = [], [], 0

        def row() -> pa.RecordBatch:
            g = compress(np.frombuffer(b"".join(texts), NUMBER))
            numbers = [pa.array([x.tobytes()], pa.binary()) for x in (g.left, g.right, g.lengths, g.symbols)]
            sizes = pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64()))
            ids = pa.concat_arrays(names)
            ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            columns = [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([total], pa.int64()), ids, sizes, pa.array([g.base], pa.int64()), *numbers]
            return pa.record_batch(columns, ["part", "before", "n_ids", "doc_ids", "sizes", "base", "left", "right", "lengths", "symbols"])

        for batch in stream:
            for k, text in enumerate(batch.column("text")):
                names.append(batch.column("doc_id").slice(k, 1))
                texts.append(words.text(text.as_py() or "") + end)
                total += len(texts[-1]) // 4
                if total >= shard:
                    yield row()
                    names, texts, before, total = [], [], before + total, 0
        if texts:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, FILE.format(doc_id=doc_id)).write.option("compression", "zstd").parquet(path)


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all files, with the place of each shard's first id among all."""
    shards = spark.read.parquet(path)
    # One row for each task that wrote, so few enough to send everywhere.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    firsts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    return shards.join(F.broadcast(firsts), "part").withColumn("start", F.col("first") + F.col("before"))


def _grammars(stream: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, Grammar]]:
    """Single rows with their start and grammar."""
    for batch in stream:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            numbers = [np.frombuffer(row.column(c)[0].as_buffer(), NUMBER) for c in ("left", "right", "lengths", "symbols")]
            yield row, row.column("start")[0].as_py(), Grammar(row.column("base")[0].as_py(), *numbers)


def _documents(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, start, grammar in _grammars(stream):
        sizes = row.column("sizes").flatten().to_numpy()
        ends = np.cumsum(sizes)
        offsets = pa.py_buffer(np.append(0, ends * 4))
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, offsets, pa.py_buffer(grammar.read())])
        columns = [row.column("doc_ids").flatten(), pa.array(ends - sizes + start), pa.array(sizes), ids.cast(pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents in files of ``write_tokens``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before, and ``ids`` holds the
    document's own in the form of the files.
    """
    shards = _shards(spark, path)
    doc_id = shards.schema["doc_ids"].dataType.elementType.simpleString()
    return shards.drop("part", "before", "n_ids").mapInArrow(_documents, f"doc_id {doc_id}, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from place ``start`` on among those of all documents, or those that there are.

    Only shards that hold some of them are read, and only these ids expanded.
    """

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, first, grammar in _grammars(stream):
            ids = grammar.read(max(0, start - first), count - max(0, first - start))
            yield pa.record_batch([pa.array([first]), pa.array([ids.tobytes()], pa.binary())], ["start", "ids"])

    wanted = _shards(spark, path).where((F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start))
    found = wanted.select("start", "base", "left", "right", "lengths", "symbols").mapInArrow(run, "start long, ids binary")
    return np.frombuffer(b"".join(bytes(r.ids) for r in sorted(found.collect())), NUMBER)
