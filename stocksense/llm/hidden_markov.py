"""A hidden Markov language model of words.

Each latent state has its own word probabilities.  Common words are symbols of
their own, at most twice as many as the square root of the training tokens, so
larger inputs teach more words.  Rarer ones are grouped by how common they are
and share their group's probability in proportion to their counts.  The counts
cover the whole vocabulary.

Texts are kept as blocks of word numbers.  Each block sends its different words
to the shuffle partition that counts them and gets their counts back, so no
table of all words is ever held in one place.  Baum-Welch passes add up the
expected counts of all blocks; scores come from the scaled forward recursion.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksense.llm.common import stored
from stocksense.llm.words import SPACED, batches, hashed_tokens, text_buffer

STATES, PASSES, FIRST_PASSES = 6, 2, 15
#: Share of the training tokens from which on a word is a symbol; in large inputs, half the square root of the tokens is enough.
FREQUENT = 1 / 20_000
#: Tokens that each group of words counts as having at least, so that nothing is impossible.
FLOOR = 0.01
#: Tokens of a training sequence; every sequence of every training text is used.
SEQUENCE = 512
#: Stands for the end of a text.
END = np.uint64(0x5D588B656C078965)
#: Groups of rare words by their count; group 0 holds unknown words.
GROUPS = 48


def group(count: np.ndarray) -> np.ndarray:
    """Groups of words with these counts: one for each count up to 3, then one for each doubling."""
    return np.where(count < 4, count, 2 + np.log2(np.maximum(count, 1)).astype(np.int64))


@dataclass
class Model:
    """Probabilities of the first state, of the next state and of each symbol in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _steps(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For each place in the sequences, sorted from long to short, the positions of all that reach it."""
    active = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), "left")
    for t, n in enumerate(active):
        yield starts[:n] + t


def forward(codes: np.ndarray, offsets: np.ndarray, model: Model, keep: bool = False) -> tuple[np.ndarray, list]:
    """Natural log-likelihood of each sequence by the scaled forward recursion, and its steps if they are kept."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    total, steps, alpha = np.zeros(len(lengths)), [], None
    for at in _steps(codes, offsets[:-1][order], lengths[order]):
        alpha = (model.start if alpha is None else alpha[: len(at)] @ model.move) * model.emit[codes[at]]
        scale = alpha.sum(axis=1)
        alpha = alpha / scale[:, None]
        total[: len(at)] += np.log(scale)
        if keep:
            steps.append((at, alpha, scale))
    result = np.zeros(len(lengths))
    result[order] = total
    return result, steps


def expected_counts(codes: np.ndarray, offsets: np.ndarray, model: Model) -> Model:
    """Expected counts of first states, moves and symbols over all sequences (forward and backward recursion)."""
    _, steps = forward(codes, offsets, model, keep=True)
    states = len(model.start)
    move, weight = np.zeros((states, states)), np.zeros((len(codes), states))
    after = np.zeros((0, states))
    for t in range(len(steps) - 1, -1, -1):
        at, alpha, _ = steps[t]
        beta = np.ones_like(alpha)
        if len(after):
            move += alpha[: len(after)].T @ after
            beta[: len(after)] = after @ model.move.T
        weight[at] = alpha * beta
        after = model.emit[codes[at]] * beta / steps[t][2][:, None]
    start = weight[steps[0][0]].sum(axis=0) if steps else np.zeros(states)
    emit = np.stack([np.bincount(codes, weight[:, k], len(model.emit)) for k in range(states)], axis=1)
    return Model(start, move * model.move, emit)


def refit(counts: Model, share: np.ndarray) -> Model:
    """Probabilities from expected counts; each symbol also gets a little of its ``share`` in all tokens.

    The rarest groups get the counts of the next one, as if each word had been
    seen once less: words seen once tell how often unknown ones come up.
    """
    rows = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    emit = np.maximum(counts.emit + 10 * share[:, None], FLOOR)
    emit[:3] = emit[1:4]
    return Model(rows(counts.start + 0.1, 0), rows(counts.move + 0.1, 1), rows(emit, 0))


def sequences(offsets: np.ndarray, chosen: np.ndarray, most: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the chosen texts' sequences of at most ``most`` tokens."""
    starts = [np.arange(a, b, most) for a, b in zip(offsets[:-1][chosen], offsets[1:][chosen])]
    ends = [np.minimum(s + most, b) for s, b in zip(starts, offsets[1:][chosen])]
    return (np.concatenate(starts), np.concatenate(ends)) if starts else (np.zeros(0, np.int64),) * 2


def _count_block(codes: np.ndarray, offsets: np.ndarray, chosen: np.ndarray, model: Model) -> Model:
    """Expected counts over the chosen texts of a block."""
    starts, ends = sequences(offsets, chosen)
    place = np.append(0, np.cumsum(ends - starts))
    index = np.arange(place[-1]) + np.repeat(starts - place[:-1], ends - starts)
    return expected_counts(codes[index], place, model)


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts as blocks: the numbers of their words within the block, and the block's different words."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(stream, "text", 8 << 20):
            words, offsets = hashed_tokens(*text_buffer(batch.column("text")), SPACED)
            words = np.insert(words, offsets[1:], END)
            lengths = np.diff(offsets) + 1
            train = ~np.array(batch.column("held_out").fill_null(False), bool)
            different, codes = np.unique(words, return_inverse=True)
            seen = np.bincount(codes[np.repeat(train, lengths)], minlength=len(different))
            line = np.argsort(-seen, kind="stable")  # common words get small numbers, which take less space
            place = np.empty(len(line), np.int32)
            place[line] = np.arange(len(line))
            row = [[uuid.uuid4().hex], [batch.column("doc_id").to_pylist()], [train.tolist()], [lengths.tolist()], [place[codes].astype(np.int32).tobytes()]]
            row += [[different[line].tobytes()], [seen[line].astype(np.int64).tobytes()], [int(seen.sum())]]
            kinds = [pa.string(), pa.list_(batch.column("doc_id").type), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
            yield pa.record_batch([pa.array(v, k) for v, k in zip(row, kinds)], names)

    names = ["block", "ids", "train", "lengths", "codes", "words", "seen", "tokens"]
    schema = f"block string, ids array<{kind}>, train array<boolean>, lengths array<long>, codes binary, words binary, seen binary, tokens long"
    return docs.select("doc_id", "text", "held_out").mapInArrow(run, schema)


def _counts(blocks: DataFrame, least: float, parts: int) -> DataFrame:
    """For each block and part of the hashes, the words' counts in all training texts; and the parts' own sums."""

    def deal(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for block, words, seen in zip(*[batch.column(c).to_pylist() for c in ("block", "words", "seen")]):
                words, seen = np.frombuffer(words, np.uint64), np.frombuffer(seen, np.int64)
                part = (words % np.uint64(parts)).astype(np.int64)
                line = np.argsort(part, kind="stable")
                bounds = np.searchsorted(part[line], np.arange(parts + 1))
                cut = [line[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                rows = [(k, block, words[at].tobytes(), seen[at].astype(np.int32).tobytes()) for k, at in enumerate(cut) if len(at)]
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["part", "block", "words", "seen"])

    def count(rows: pa.Table) -> pa.Table:
        words = [np.frombuffer(w, np.uint64) for w in rows["words"].to_pylist()]
        seen = np.concatenate([np.frombuffer(s, np.int32) for s in rows["seen"].to_pylist()])
        different, at = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(at, seen, len(different)).astype(np.int64)
        back = np.split(total[at], np.cumsum([len(w) for w in words])[:-1])
        common = total >= least
        rare = total[~common & (total > 0)]
        sums = np.bincount(group(rare), rare + 0.5, GROUPS)
        own = [different[common].tobytes(), total[common].tobytes(), int((total > 0).sum()), sums.tolist()]
        n = len(words)
        return pa.table({
            "part": pa.array([rows["part"][0].as_py()] * (n + 1), pa.int64()),
            "block": pa.array([*rows["block"].to_pylist(), None], pa.string()),
            "counts": pa.array([*[b.astype(np.int64).tobytes() for b in back], None], pa.binary()),
            "words": pa.array([None] * n + own[:1], pa.binary()),
            "totals": pa.array([None] * n + own[1:2], pa.binary()),
            "known": pa.array([None] * n + own[2:3], pa.int64()),
            "sums": pa.array([None] * n + own[3:], pa.list_(pa.float64())),
        })

    dealt = blocks.select("block", "words", "seen").mapInArrow(deal, "part long, block string, words binary, seen binary")
    return dealt.groupBy("part").applyInArrow(count, "part long, block string, counts binary, words binary, totals binary, known long, sums array<double>")


def score_documents(docs: DataFrame, states: int = STATES, passes: int = PASSES) -> DataFrame:
    """Train on the rows of ``docs`` with ``held_out`` false and score all of them.

    Returns for each row ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (those that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability by single-word counts) and ``score``
    (log10 probability by the model).  Only A-Z are lower-cased.  A null text
    counts as empty and holds its end alone; repeated rows are scored alike.
    Without training texts all words are unknown.
    """
    spark = docs.sparkSession
    blocks = stored(_blocks(docs))
    tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = stored(_counts(blocks, max(1.0, min(tokens * FREQUENT, tokens**0.5 / 2)), parts))
    own = counts.where("block is null").select("words", "totals", "known", "sums").collect()  # bounded: frequent words and group sums
    frequent = np.concatenate([np.frombuffer(r.words, np.uint64) for r in own] or [np.zeros(0, np.uint64)])
    totals = np.concatenate([np.frombuffer(r.totals, np.int64) for r in own] or [np.zeros(0, np.int64)])
    line = np.argsort(frequent)
    frequent, totals = frequent[line], totals[line]
    known = sum(r.known for r in own)
    mass = np.sum([r.sums for r in own] or [np.zeros(GROUPS)], axis=0)
    mass[0] = 0.5  # one unknown word
    share = np.concatenate([mass, totals + 0.5]) / (tokens + 0.5 * (known + 1))
    floor = tokens + 0.5 * (known + 1)
    table = spark.sparkContext.broadcast((frequent, mass))

    def code(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, mass = table.value
        for batch in stream:
            for row in batch.to_pylist():
                words = np.frombuffer(row["words"], np.uint64)
                part, total = (words % np.uint64(parts)).astype(np.int64), np.zeros(len(words), np.int64)
                order = np.argsort(part, kind="stable")
                total[order] = np.concatenate([np.frombuffer(c["counts"], np.int64) for c in sorted(row["found"], key=lambda c: c["part"])])
                at = np.minimum(np.searchsorted(frequent, words), max(0, len(frequent) - 1))
                common = frequent[at] == words if len(frequent) else np.zeros(len(words), bool)
                rare = group(total)
                symbol = np.where(common, GROUPS + at, rare).astype(np.uint32)
                within = np.where(common, 0.0, np.log10((total + 0.5) / np.maximum(mass[rare], 0.5)))
                codes, offsets = np.frombuffer(row["codes"], np.int32), np.append(0, np.cumsum(row["lengths"]))
                sums = lambda values: np.diff(np.append(0.0, np.cumsum(values[codes]))[offsets])
                values = [row["block"], row["ids"], row["train"], row["lengths"], symbol[codes].tobytes(), sums(within).tolist()]
                values += [sums(np.log10((total + 0.5) / floor)).tolist(), np.rint(sums((total > 0).astype(float))).astype(int).tolist()]
                yield pa.record_batch([pa.array([v], k) for v, k in zip(values, (pa.string(), batch.schema.field("ids").type, pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.list_(pa.int64())))], names)

    names = ["block", "ids", "train", "lengths", "symbols", "within", "base", "known"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block string, ids array<{kind}>, train array<boolean>, lengths array<long>, symbols binary, within array<double>, base array<double>, known array<long>"
    found = counts.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("part", "counts")).alias("found"))
    coded = stored(blocks.drop("seen", "tokens").join(found, "block").mapInArrow(code, schema))
    model = _train(coded, share, states, passes)
    shared = spark.sparkContext.broadcast(model)

    def score(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"])
                logs, _ = forward(np.frombuffer(row["symbols"], np.uint32), np.append(0, np.cumsum(lengths)), shared.value)
                values = [row["ids"], [not t for t in row["train"]], lengths, row["known"], np.full(len(lengths), tokens), row["base"], logs / np.log(10) + row["within"]]
                kinds = [batch.schema.field("ids").type.value_type, pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
                yield pa.record_batch([pa.array(v, k) for v, k in zip(values, kinds)], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return coded.mapInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _train(coded: DataFrame, share: np.ndarray, states: int, passes: int) -> Model:
    """Fit a model: first on one block, to tell the states apart, then with passes over all training texts."""
    spark, random = coded.sparkSession, np.random.default_rng(5)
    emit = share[:, None] * np.exp(random.normal(0, 0.5, (len(share), states))) + 1e-12
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emit / emit.sum(axis=0))
    least = coded.where(F.array_contains("train", True)).agg(F.min(F.struct(-F.size("ids"), F.xxhash64("ids"), "block"))["block"]).first()[0]
    if least is None:
        return model
    first = coded.where(F.col("block") == least).select("train", "lengths", "symbols").first()
    block = np.frombuffer(first.symbols, np.uint32), np.append(0, np.cumsum(first.lengths)), np.array(first.train)
    for _ in range(FIRST_PASSES):
        model = refit(_count_block(*block, model), share)
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(model)

        def count(stream: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            model = shared.value
            total = np.zeros((1 + states + len(model.emit), states))
            for batch in stream:
                for row in batch.to_pylist():
                    got = _count_block(np.frombuffer(row["symbols"], np.uint32), np.append(0, np.cumsum(row["lengths"])), np.array(row["train"]), model)
                    total += np.vstack([got.start, got.move, got.emit])
            at = np.flatnonzero(total.any(axis=1))
            yield pa.record_batch([pa.array(at), *[pa.array(total[at, k]) for k in range(states)]], ["at", *columns])

        columns = [f"c{k}" for k in range(states)]
        counted = coded.select("train", "lengths", "symbols").mapInArrow(count, "at long, " + ", ".join(f"{c} double" for c in columns))
        total = np.zeros((1 + states + len(share), states))
        for row in counted.groupBy("at").agg(*[F.sum(c) for c in columns]).collect():  # bounded: one row for each symbol and state
            total[row[0]] = row[1:]
        model = refit(Model(total[0], total[1 : states + 1], total[states + 1 :]), share)
    return model
