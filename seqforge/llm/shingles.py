"""Word shingles of whole texts as 64-bit hashes, computed over Arrow byte buffers.

Words are runs of bytes other than space and ``\\t \\n \\v \\f \\r``; A-Z count as a-z.  A
text's shingles are its distinct runs of ``words`` consecutive words; a text with fewer words
has one shingle, the whole sequence; a null text or one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken in slices of about so many bytes, which bounds the memory of the hashing.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all others."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    lowered = np.arange(256, dtype=np.uint64)
    lowered[ord("A"):ord("Z") + 1] += np.uint64(32)
    return mix(lowered + np.uint64(0x1234567))


_CODES = _byte_codes()
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2^64, at least ``size`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES), np.uint64(base), dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data``, and how many words each text between ``bounds`` has."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    hashes = np.empty(len(first), dtype=np.uint64)
    done = 0
    while done < len(first):
        upto = max(done + 1, int(np.searchsorted(last, first[done] + SLICE_BYTES)))
        low, high = first[done], last[upto - 1] + 1
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_CODES[data[low:high]] * _power_table(_INVERSE, high - low)[:high - low],
                  out=sums[1:])
        begin = first[done:upto] - low
        hashes[done:upto] = ((sums[last[done:upto] + 1 - low] - sums[begin])
                             * _power_table(_BASE, high - low)[begin])
        done = upto
    return mix(hashes), np.diff(np.searchsorted(first, bounds))


def slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts, and the bounds of each text in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield data[offsets[row]:offsets[upto]], offsets[row:upto + 1] - offsets[row]
        row = upto


def shingle_sequences(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its shingles' hashes in reading order, repeated ones included."""
    weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for data, bounds in slices(texts):
        hashes, counts = word_hashes(data, bounds)
        at = 0
        for count in counts.tolist():
            own = hashes[at:at + count]
            at += count
            if count == 0:
                yield own
                continue
            span = min(words, count)
            total = np.zeros(count - span + 1, dtype=np.uint64)
            for j in range(span):
                total += own[j:count - span + 1 + j] * weights[j]
            yield mix(total)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles."""
    for sequence in shingle_sequences(texts, words):
        ordered = np.sort(sequence)
        if len(ordered) > 1:
            ordered = ordered[np.append(True, ordered[1:] != ordered[:-1])]
        yield ordered
