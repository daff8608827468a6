"""Word-shingle sets of whole texts, hashed in bulk from Arrow buffers.

Words are maximal runs of bytes other than ASCII white space; A-Z count as
a-z. A shingle is ``width`` consecutive words; a text with fewer words has
one shingle, its whole word sequence; a text without words has none. Each
shingle is a 64-bit hash of its words, so two different shingles of one
corpus collide with a probability of about 2**-64 per pair.

The work runs over the raw UTF-8 bytes of a record batch, a part of a megabyte
at a time, so memory does not grow with the length of a text beyond eight
bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 18
PART_ROWS = 512

_BYTES = np.arange(256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mix((np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64)
             + np.uint64(1)) * _STEP)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few hundred, so that results wider than texts stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(at, PART_ROWS)


def utf8_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return values, bounds


def _segment_words(text: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word in ``text``; ``cuts`` are row starts inside it."""
    filled = ~_SPACE[text]
    begins = filled.copy()
    begins[1:] &= ~filled[:-1]
    cuts = cuts[cuts < len(text)]
    begins[cuts] = filled[cuts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts
    spans = np.diff(starts, append=len(text))
    place = np.arange(starts[0], len(text)) - np.repeat(starts, spans)
    weights = np.full(int(spans.max()), _STEP | np.uint64(1), dtype=np.uint64)
    weights[0] = 1
    weights = np.cumprod(weights, dtype=np.uint64)
    terms = _CODE[text[starts[0]:]] * weights[place]
    terms[~filled[starts[0]:]] = 0
    return mix(np.add.reduceat(terms, starts - starts[0])), starts


def word_hashes(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the rows in order, and each row's word offsets."""
    hashes, starts = [], []
    at, end = int(bounds[0]), int(bounds[-1])
    while at < end:
        to = min(at + SEGMENT_BYTES, end)
        while to < end and not _SPACE[values[to]]:  # never cut inside a word
            ahead = np.flatnonzero(_SPACE[values[to:to + SEGMENT_BYTES]])
            to = to + int(ahead[0]) if len(ahead) else min(to + SEGMENT_BYTES, end)
        first, last = np.searchsorted(bounds, [at, to])
        h, s = _segment_words(values[at:to], bounds[first:last] - at)
        hashes.append(h)
        starts.append(s + at)
        at = to
    if not hashes:
        return np.empty(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def row_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes and the word hashes of each row of a string column."""
    values, bounds = utf8_rows(column)
    row = 0
    while row < len(bounds) - 1:  # as many rows at once as fill a segment, one at least
        to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SEGMENT_BYTES, "right")) - 1)
        words, offsets = word_hashes(values, bounds[row:to + 1])
        for k in range(to - row):
            yield values[bounds[row + k]:bounds[row + k + 1]], words[offsets[k]:offsets[k + 1]]
        row = to


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row of a string column, its distinct shingle hashes in ascending order."""
    for _, words in row_words(column):
        size = min(width, len(words))
        if not size:
            yield words
            continue
        last = len(words) - size + 1
        rolled = words[:last]
        for k in range(1, size):
            rolled = rolled * _STEP + words[k:k + last]
        yield np.unique(mix(rolled + np.uint64(size)))
