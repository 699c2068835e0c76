"""Hashes of the words of many texts at once, computed on the byte buffers of Arrow columns.

Texts stay UTF-8 bytes.  A table maps each byte to a class: 0 separates
tokens, and a token is the longest run of bytes of one other class.  Bytes
from 128 up belong to letters beyond ASCII and must share one class.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at a time; working arrays take a small multiple of it, whatever a text's length.
PIECE = 1 << 20

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 5
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def byte_classes(separators: bytes, other: bytes = b"") -> np.ndarray:
    """Class table: 0 for ``separators``, 2 for the bytes in ``other``, 1 for the rest."""
    table = np.ones(256, np.uint8)
    table[list(other)] = 2
    table[list(separators)] = 0
    return table


WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
#: Words between white space.
SPACED = byte_classes(WHITE_SPACE)
#: Runs of letters and digits only.
ALPHANUMERIC = byte_classes(bytes(range(33)) + PUNCTUATION + b"\x7f")
#: Runs of letters and digits, and runs of punctuation.
SPLIT = byte_classes(bytes(range(33)) + b"\x7f", PUNCTUATION)

#: Punctuation, symbols, spaces and controls beyond ASCII, and the zero-width space; there are none in higher planes.
_GAPS = "".join(c for c in map(chr, range(128, 0x20000)) if unicodedata.category(c)[0] in "PSZ" or unicodedata.category(c) == "Cc") + "\u200b"
#: Marks without width that may stand within a word: soft hyphen, joiners and byte order mark.
_UNSEEN = "\u00ad\u200c\u200d\u2060\ufeff"
#: Scripts that put no spaces between words.
_UNSPACED = "Han Hiragana Katakana Bopomofo Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese Balinese".split()
_ALONE = "".join(rf"\p{{{script}}}" for script in _UNSPACED) + "\u30fc"


def spaced_words(column: pa.Array) -> pa.Array:
    """Texts whose words ASCII separators part: other punctuation becomes spaces, and characters of scripts without spaces stand alone."""
    column = column.cast(pa.large_string())
    if pc.all(pc.string_is_ascii(column)).as_py() is not False:
        return column
    column = pc.replace_substring_regex(column, f"[{_UNSEEN}]+", "")
    column = pc.replace_substring_regex(column, f"[{_GAPS}]+", " ")
    return pc.replace_substring_regex(column, f"([{_ALONE}])", r" \1 ")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a one-to-one map)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverse
    if len(_powers) < n:
        step = np.full(n, _BASE, np.uint64)
        step[0] = 1
        _powers = np.multiply.accumulate(step)
        step[1:] = pow(_BASE, -1, 1 << 64)
        _inverse = np.multiply.accumulate(step)
    return _powers, _inverse


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column and the offsets of each; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _pieces(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE bytes that end at a separator or at a text's end, so no token is cut."""
    at, n = 0, len(data)
    while at < n:
        end, size = min(at + PIECE, n), PIECE
        while end < n:
            last = offsets[np.searchsorted(offsets, end, "right") - 1]
            gaps = np.flatnonzero(classes[data[max(at, last) : end]] == 0)
            cut = max(at, last) + gaps[-1] + 1 if len(gaps) else last
            if cut > at:
                end = int(cut)
                break
            size *= 2
            end = min(at + size, n)
        yield at, end
        at = end


def hashed_tokens(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all tokens in order, with A-Z read as a-z, and the offsets of each text's tokens."""
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in _pieces(data, offsets, classes):
        part = data[a:b]
        kind = classes[part]
        new = np.ones(b - a, bool)
        new[1:] = kind[1:] != kind[:-1]
        inner = offsets[np.searchsorted(offsets, a, "left") : np.searchsorted(offsets, b, "left")] - a
        new[inner] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], b - a)
        keep = kind[starts] != 0
        starts, ends = starts[keep], ends[keep]
        powers, inverse = power_tables(b - a + 1)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum((_FOLD[part] + np.uint64(1)) * powers[: b - a], out=total[1:])
        hashes.append(mix((total[ends] - total[starts]) * inverse[starts]))
        places.append(starts + a)
    hashes, places = np.concatenate(hashes), np.concatenate(places)
    return hashes, np.searchsorted(places, offsets, "left")


def batches(stream: Iterator[pa.RecordBatch], column: str, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``most`` bytes, one text at least."""
    for batch in stream:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
