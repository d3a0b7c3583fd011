"""Vectorised access to the words of many texts at once.

Texts arrive in Arrow batches. The helpers here view a slice of a batch as one byte
array, find word boundaries in it and hash every word without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)

# Character classes: 0 white space, 1 letters, digits and non-ASCII bytes, 2 other marks.
_CLASS = np.full(256, 2, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[128:] = 1
for _a, _b in ((48, 58), (65, 91), (97, 123)):
    _CLASS[_a:_b] = 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def fold(key: str | Column, parts: int) -> Column:
    """The fold of a row: crc32 of the key's text, modulo ``parts``. A NULL key counts
    as the empty text."""
    text = F.coalesce(F.col(key).cast("string") if isinstance(key, str) else key.cast("string"), F.lit(""))
    return F.pmod(F.crc32(F.encode(text, "UTF-8")), F.lit(parts))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a multiplicative hash)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of rows of about ``max_bytes`` each.

    Yields (first row, end row, UTF-8 bytes, row offsets into them); a NULL is an empty
    text. A single longer text is a run of its own, never cut.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        stop = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
        stop = min(len(texts), max(stop, first + 1))
        yield first, stop, raw[ends[first]:ends[stop]], ends[first:stop + 1] - ends[first]
        first = stop


def runs(data: np.ndarray, offsets: np.ndarray, split_marks: bool = False
         ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of concatenated texts: (starts, ends, offsets of each text's words).

    A word is a run of bytes without ASCII white space; with ``split_marks``, runs of
    letters and digits are apart from runs of other marks.
    """
    if not len(data):
        zero = np.zeros(0, np.int64)
        return zero, zero, np.zeros(len(offsets), np.int64)
    kind = _CLASS[data]
    if not split_marks:
        kind = np.minimum(kind, 1)
    change = np.empty(len(data) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    cuts = np.flatnonzero(change)
    starts, ends = cuts[:-1], cuts[1:]
    keep = kind[starts] > 0
    starts, ends = starts[keep], ends[keep]
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word data[start:end]; equal words have equal hashes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    inside = place + np.repeat(starts, lengths)
    return mix(np.add.reduceat(_BYTE_VALUES[data[inside]] * powers[place], first))


def sums_by_text(values: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Sum per text of per-word values (rows for 2-D values); 0 for a text without words."""
    out = np.zeros((len(word_offsets) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(word_offsets[1:] > word_offsets[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, word_offsets[full], axis=0, dtype=np.float64)
    return out


def with_columns(batch: pa.RecordBatch, keep: list[str], more: dict[str, pa.Array | np.ndarray]) -> pa.RecordBatch:
    """The ``keep`` columns of a batch and further ones."""
    arrays = [batch.column(batch.schema.get_field_index(c)) for c in keep]
    return pa.RecordBatch.from_arrays([*arrays, *(x if isinstance(x, pa.Array) else pa.array(x) for x in more.values())],
                                      names=[*keep, *more])
