"""Token counts of byte-pair encodings by finite-state transduction.

The vocabulary is compiled into a deterministic transducer over bytes.  A
state is the longest suffix read so far that may still grow into a token, and
carries the tokens that end there.  Of these, the encoding so far ends in the
one token that it would leave apart from the token before it, so a transition
emits one token more than the place where that token begins.  Which tokens
stay apart is worked out from the merges once for each pair.

Encodings never join what stands before and after a white-space run, so a
chunk of text maps what comes before it to what comes after it by three
values: the text up to its first such gap, the number of tokens between its
gaps, and the text after its last one.  These maps compose associatively, and
a text of any length is counted as their product.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUNS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: How byte-level vocabularies of this family cut text into pieces that are encoded alone.
_PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Characters of a text taken at a time.
CHUNK = 1 << 16
#: Counts of words and of pieces, and pairs of tokens, kept at most; beyond that they are made anew when needed.
WORDS, PAIRS = 1 << 19, 1 << 20


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenTransducer(dict):
    """Counts tokens; as a dictionary, it remembers the counts of words that it has seen."""

    def __init__(self, definition: bytes) -> None:
        """``definition``: JSON of a byte-level encoding with its vocabulary, merges and added tokens."""
        super().__init__()
        spec = json.loads(definition)
        alphabet = byte_alphabet()
        plain = lambda s: bytes(alphabet[c] for c in s)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(plain(a), plain(b)): k for k, (a, b) in enumerate(merges)}
        special = sorted((t["content"] for t in spec.get("added_tokens", ())), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        made = {a + b: (k, a, b) for (a, b), k in self.ranks.items()}
        # What stands at a token's first or last place while it is built, each with the rank of the merge that ends it.
        self.first = {bytes([b]): [(bytes([b]), len(made))] for b in range(256)}
        self.last = dict(self.first)
        for token, (k, a, b) in made.items():
            self.first[token] = [*self.first[a][:-1], (a, k), (token, len(made))]
            self.last[token] = [*self.last[b][:-1], (b, k), (token, len(made))]
        self.tokens = [b"", *(t for t in self.first if self.encode(t) == [t])]
        self.number = {t: k for k, t in enumerate(self.tokens)}
        self.states = list({t[:n]: None for t in self.tokens for n in range(len(t) + 1)})
        self.state = {prefix: k for k, prefix in enumerate(self.states)}
        self.ends: list[tuple[tuple[int, int], ...]] = [
            tuple((len(p) - i, self.number[p[i:]]) for i in range(len(p)) if p[i:] in self.number) for p in self.states
        ]
        self.moves: dict[int, int] = {}
        self.apart: dict[int, bool] = {}
        self.pieces: dict[str, int] = {}

    def encode(self, piece: bytes) -> list[bytes]:
        """The encoding by its definition: merge the pair of least rank until none is left."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, before: int, token: int) -> bool:
        """Whether the encoding may hold ``token`` right after ``before`` (0: at the start).

        It may unless a merge joins them while they are built, which happens
        if its rank is below those of the next merges on either side.
        """
        free = True
        if before:
            left, right, i, j = self.last[self.tokens[before]], self.first[self.tokens[token]], 0, 0
            while free and i < len(left) and j < len(right):
                (a, end), (b, other) = left[i], right[j]
                joined = self.ranks.get((a, b))
                free = joined is None or joined >= end or joined > other
                i, j = (i + 1, j) if end <= other else (i, j + 1)
        if len(self.apart) >= PAIRS:
            self.apart.clear()
        self.apart[before << 32 | token] = free
        return free

    def _move(self, state: int, byte: int) -> int:
        """Make the transition of ``state`` on ``byte``."""
        suffix = self.states[state] + bytes([byte])
        while suffix not in self.state:
            suffix = suffix[1:]
        self.moves[state << 8 | byte] = self.state[suffix]
        return self.state[suffix]

    def piece(self, data: bytes) -> int:
        """Tokens of one piece."""
        if data in self.number:
            return 1
        state, last, total = 0, [0], [0]
        moves, apart, ends = self.moves.get, self.apart.get, self.ends
        for byte in data:
            state = moves(state << 8 | byte) or self._move(state, byte)
            for n, token in ends[state]:
                before = last[-n]
                free = apart(before << 32 | token)
                if free or free is None and self._follows(before, token):
                    last.append(token)
                    total.append(total[-n] + 1)
                    break
        return total[-1]

    def __missing__(self, word: str) -> int:
        n, known = 0, self.pieces
        for p in _PIECES.findall(word):  # words often differ in their punctuation alone
            if (tokens := known.get(p)) is None:
                tokens = self.piece(p.encode("utf-8"))
                if len(p) <= 64:
                    if len(known) >= WORDS:
                        known.clear()
                    known[p] = tokens
            n += tokens
        if len(word) <= 64:
            if len(self) >= WORDS:
                self.clear()
            self[word] = n
        return n

    def words(self, text: str) -> int:
        """Tokens of a text that fits in memory several times."""
        return sum(map(self.__getitem__, _RUNS.findall(text)))

    def chunk(self, text: str) -> tuple[str, int | None, str]:
        """The map of a chunk; without a gap it has no count yet and all its text stands first."""
        runs = _RUNS.findall(text)
        if len(runs) < 2:
            return text, None, ""
        return runs[0], sum(map(self.__getitem__, runs[1:-1])), runs[-1]

    def compose(self, a: tuple, b: tuple) -> tuple:
        """The map of two neighbouring chunks."""
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.words(a[2] + b[0]) + b[1], b[2]

    def count(self, text: str) -> int:
        """Tokens of a text of any length; the strings of added tokens count as one each."""
        if self.special and (found := self.special.search(text)):
            total, at = 0, 0
            while found:
                total += 1 + self.count_plain(text[at : found.start()])
                at = found.end()
                found = self.special.search(text, at)
            return total + self.count_plain(text[at:])
        return self.count_plain(text)

    def count_plain(self, text: str) -> int:
        if len(text) <= CHUNK:
            return self.words(text)
        maps = [self.chunk(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:  # in pairs, so that text without gaps is joined few times
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, inner, tail = maps[0]
        return self.words(head) + (inner or 0) + self.words(tail)


_compiled: dict[int, TokenTransducer] = {}


def count_tokens(docs: DataFrame, definition_path: str, limit: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each row's ``text``.

    ``definition_path`` names the JSON definition of a byte-level byte-pair
    encoding, read by the driver; no begin, end or padding tokens are added.
    A null text counts as empty, an empty table gives an empty one, and
    repeated rows are counted alike.  The result keeps only ``doc_id`` of the
    other columns.
    """
    with open(definition_path, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _compiled:
            _compiled[key] = TokenTransducer(definition.value)
        counter = _compiled[key]
        for batch in stream:
            counts = [counter.count(t.as_py() or "") for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = texts.mapInArrow(run, f"doc_id {doc_id}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
