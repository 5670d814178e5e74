"""Token counts by byte-pair merging over ragged arrays.

The symbols of many pieces of text lie in one array. In each round every piece merges its pair of
lowest rank, all pieces at the same time, until no pair is left that the vocabulary knows; what
survives is counted. Ranks come from a sentencepiece BPE model with byte fallback.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeshore.llm.tables import added, without
from lakeshore.llm.text_arrays import slices, text_bytes, with_columns
from lakeshore.llm.token_ids import PieceMemory

#: How the model writes a space.
BLANK = "▁"
NO_RANK = np.iinfo(np.int32).max


class Merges:
    """The merge table of a sentencepiece model, and merging by it."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        score = {model.id_to_piece(i): model.get_score(i) for i in ids}
        ranks = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        letters = sorted({c for piece in score for c in piece} - set(score))
        number = {piece: i for i, piece in enumerate([*score, *letters])}
        self.size = len(number)
        #: Tokens that a surviving symbol stands for: a letter outside the vocabulary is written as its bytes.
        self.tokens = np.array([1] * len(score) + [len(c.encode()) for c in letters])
        self.symbol = np.full(0x110000, -1, np.int32)
        for piece, i in number.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self.symbol[0x20] = self.symbol[ord(BLANK)]
        pairs = sorted((number[p[:i]] * self.size + number[p[i:]], number[p], ranks[score[p]])
                       for p in score for i in range(1, len(p)) if p[:i] in number and p[i:] in number)
        self.pair, self.merged, self.rank = (np.array(x) for x in zip(*pairs))
        #: Whether merging a symbol into being can make room for a merge that comes before its own kind:
        #: if not, all its places in a piece may merge in one round.
        least = np.full(self.size, NO_RANK)
        np.minimum.at(least, self.pair // self.size, self.rank)
        np.minimum.at(least, self.pair % self.size, self.rank)
        self.alone = least[self.merged] > self.rank
        #: Neighbouring bytes that no entry of the vocabulary holds: nothing merges across them.
        self.apart = np.ones((256, 256), bool)
        for piece in score:
            b = np.frombuffer(piece.replace(BLANK, " ").encode(), np.uint8)
            self.apart[b[:-1], b[1:]] = False
        self.apart[:, 0x80:0xC0] = False

    def ends(self, data: np.ndarray) -> np.ndarray:
        return np.append(False, self.apart[data[:-1], data[1:]])

    def count(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each piece."""
        points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        piece = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        symbol = self.symbol[points].astype(np.int64)
        unknown = symbol < 0
        width = 1 + (points[unknown] > 0x7F) + (points[unknown] > 0x7FF) + (points[unknown] > 0xFFFF)
        total = np.bincount(piece[unknown], weights=width, minlength=len(pieces)).astype(np.int64)
        while len(symbol):
            key = np.where((piece[:-1] == piece[1:]) & (symbol[:-1] >= 0) & (symbol[1:] >= 0), symbol[:-1] * self.size + symbol[1:], -1)
            at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
            rank = np.append(np.where(self.pair[at] == key, self.rank[at], NO_RANK), NO_RANK)
            head = np.flatnonzero(np.diff(piece, prepend=-1))
            length = np.diff(np.append(head, len(piece)))
            lowest = np.minimum.reduceat(rank, head)
            done = np.repeat(lowest == NO_RANK, length)
            known = done & (symbol >= 0)
            total += np.bincount(piece[known], weights=self.tokens[symbol[known]], minlength=len(pieces)).astype(np.int64)
            hit = np.flatnonzero((rank == np.repeat(lowest, length)) & ~done)
            if not len(hit):
                break
            owner = piece[hit]
            first = np.diff(owner, prepend=-1) != 0
            run = first | (np.diff(hit, prepend=-2) != 1)
            odd = (hit - np.maximum.accumulate(np.where(run, hit, 0))) % 2 == 1
            same = at[hit] == at[np.maximum.accumulate(np.where(first, hit, 0))]
            hit = hit[first | (self.alone[at[hit]] & same & ~odd)]
            symbol[hit] = self.merged[at[hit]]
            done[hit + 1] = True
            symbol, piece = symbol[~done], piece[~done]
        return total, np.ones(len(pieces), np.int64)


@functools.lru_cache(maxsize=2)
def counter(path: str) -> PieceMemory:
    merges = Merges(path)
    return PieceMemory(merges.ends, merges.count)


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit, replacing columns of those names.

    ``model`` is the path of a sentencepiece BPE model that every executor can read. Begin, end and
    other control symbols are not added. Null and empty texts have no tokens."""
    docs = without(docs, "n_bytes", "n_tokens", "over_limit")
    types = {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                column = part.column("text").cast(pa.large_string()).fill_null("")
                size = np.diff(text_bytes(column)[1])
                lead = pc.if_else(pc.equal(pc.binary_length(column), 0), "", " ").cast(pa.large_string())
                column = pc.binary_join_element_wise(lead, pc.replace_substring(column, BLANK, " "), pa.scalar("", pa.large_string()))
                counts, at = counter(model)(column)
                total = np.diff(np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[at])
                yield with_columns(part, [], n_bytes=pa.array(size), n_tokens=pa.array(total), over_limit=pa.array(total > limit))

    return docs.mapInArrow(run, added(docs, **types))
