"""Words of a batch of texts as numpy arrays.

A word is a maximal run of bytes other than the six ASCII white-space bytes (space and 0x09 to
0x0D). Everything here works on one Arrow column at a time and keeps whole texts; a null text has
no words. Texts are handled as UTF-8 bytes, so no Python string is made for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Odd multipliers of the polynomial hashes, and one random number for each byte value.
BYTE_BASE, WORD_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words in text order: byte range in ``data``, and the first word of each text in ``first``
    (one entry more than there are texts)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive pieces of about ``limit`` bytes of a text or binary column; a longer value is a
    piece of its own."""
    if batch.num_rows == 0:
        return
    size = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(size, size[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
    pa.default_memory_pool().release_unused()


def with_columns(part: pa.RecordBatch, drop: list[str], **columns: pa.Array) -> pa.RecordBatch:
    """The batch without some columns, and with others replaced in place or added at its end."""
    out = {n: columns.pop(n, c) for n, c in zip(part.schema.names, part.columns) if n not in drop} | columns
    return pa.RecordBatch.from_arrays(list(out.values()), names=list(out))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset where each text starts (plus the end)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def split_words(column: pa.Array) -> Words:
    data, at = text_bytes(column)
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    starts = at[:-1][at[:-1] < at[1:]]
    begins[starts] = inside[starts]
    ends[starts[1:] - 1] = inside[starts[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, at))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are in order and don't overlap."""
    if not len(start):
        return np.zeros(0, np.uint64)
    size = end - start
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    codes = BYTE_CODES[data[within + np.repeat(start, size)]] * powers(BYTE_BASE, int(size.max()))[within]
    full = size > 0
    out = np.zeros(len(start), np.uint64)
    out[full] = np.add.reduceat(codes, (np.cumsum(size) - size)[full])
    return mixed(out + size.astype(np.uint64))


def window_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each position on; the last k - 1 positions have none."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for j in range(1, k):
        out *= WORD_BASE
        out += words[j : j + n]
    return mixed(out)
