"""Token ids of whole texts, from a tokenizer that is asked once for each different piece of text.

A tokenizer splits text into pre-tokens before it merges anything. Texts are cut only where a
pre-token must end whatever follows (before a space that leads a visible character, between a letter
and a punctuation mark, around a lone line break), each different piece goes to the tokenizer once,
and its ids are copied to every place where the piece stands. The ids equal those of the whole text.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from lakeshore.llm.text_arrays import SPACE, range_hashes, text_bytes

#: First bytes of UTF-8 sequences that may be white space outside ASCII (U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000).
MAYBE_SPACE = SPACE.copy()
MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True
MAYBE_SPACE[0x1C:0x20] = True
VISIBLE, LETTER, MARK = np.zeros((3, 256), bool)
VISIBLE[0x21:0x7F] = True
LETTER[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
MARK[[*b".,;:!?)*#$%&"]] = True
#: Pieces remembered at most, about 40 bytes each; then the memory starts anew.
REMEMBERED = 1_000_000


def ragged_take(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + size]``, one after another."""
    ends = np.cumsum(size)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)]


def pretoken_ends(data: np.ndarray) -> np.ndarray:
    """For each byte whether a pre-token must end before it."""
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 0x20) & ~MAYBE_SPACE[data[2:]]
    cut[1:] |= LETTER[data[:-1]] & MARK[data[1:]]
    lone = VISIBLE[data[:-2]] & (data[1:-1] == 0x0A) & VISIBLE[data[2:]]
    cut[1:-1] |= lone
    cut[2:] |= lone
    return cut


class PieceMemory:
    """Values of text pieces, worked out once for each different piece and kept by its 64-bit hash."""

    def __init__(self, ends: Callable[[np.ndarray], np.ndarray], values: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        """``ends``: where to cut. ``values``: from pieces all their values in a row, and how many each has."""
        self.ends, self.values = ends, values
        self.forget()

    def forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.flat, self.start = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def pieces(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts in pieces, and each text's first piece."""
        data, at = text_bytes(column)
        if not len(data):
            return pa.array([], pa.large_string()), np.zeros(len(at), np.int64)
        cut = np.append(self.ends(data), True)
        cut[at] = True
        bounds = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
        return pieces, np.searchsorted(bounds, at)

    def learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        flat, size = self.values(pieces)
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.place = np.insert(self.place, at, order + len(self.start) - 1)
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(size)])
        self.flat = np.concatenate([self.flat, flat.astype(np.uint32)])

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All values in text order, and the offset where each text's values start (plus the end)."""
        pieces, first = self.pieces(column)
        if not len(pieces):
            return np.zeros(0, np.uint32), first
        coded = pieces.dictionary_encode()
        data, at = text_bytes(coded.dictionary)
        hashes = range_hashes(data, at[:-1], at[1:])
        if len(self.known) > REMEMBERED:
            self.forget()
        order = np.argsort(hashes)  # ascending look-ups stay close together in memory
        hashes = hashes[order]
        near = np.searchsorted(self.known, hashes)
        new = near == len(self.known)
        new[~new] = self.known[near[~new]] != hashes[~new]
        if new.any():
            self.learn(hashes[new], coded.dictionary.take(pa.array(order[new])).to_pylist())
            near = np.searchsorted(self.known, hashes)
        place = np.empty(len(near), np.int64)
        place[order] = self.place[near]
        begin = self.start[place]
        count, at = self.start[place + 1] - begin, coded.indices.to_numpy()
        start, size = begin[at], count[at]
        return ragged_take(self.flat, start, size), np.concatenate([[0], np.cumsum(size)])[first]


@functools.lru_cache(maxsize=2)
def token_ids(path: str) -> PieceMemory:
    """Ids by a ``tokenizers`` file, without special tokens around the text; one for each Python worker.

    Special strings inside a text are recognised as the library does by default."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def values(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(size.sum())), size

    memory = PieceMemory(pretoken_ends, values)
    for token in tokenizer.get_added_tokens_decoder().values():
        if len(memory.pieces(pa.array([token.content]))[0]) > 1:
            raise ValueError(f"the special token {token.content!r} could be cut")
    return memory


def ended_ids(column: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text followed by the end id, and the offset where each text's ids start (plus the end)."""
    ids, at = token_ids(path)(column)
    return np.insert(ids, at[1:], end_id).astype("<u4"), at + np.arange(len(at))
