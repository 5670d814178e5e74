"""Finds stretches of a text that repeat with a period, and cuts them to their first period.

Equal stretches of 1, 2, 4, ... words get equal names, each length from pairs of names of half the length.
Where a stretch of length k comes again k to 2k words later, that distance is a possible period; such pairs
follow each other in arithmetic progressions, of which only the first is kept. A run of three periods or more
always holds a stretch that recurs first after exactly one period, so every run is proposed. The names then
tell how far each proposal extends to both sides, and runs found more than once are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeshore.llm.tables import added, without
from lakeshore.llm.text_arrays import Words, slices, split_words, with_columns


def word_codes(words: Words) -> np.ndarray:
    """A number for each word, equal for equal words only."""
    size = words.end - words.start
    ends = np.cumsum(size)
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.start - (ends - size), size)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    array = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(words.data[place])])
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def recurring(places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places whose key occurs again, grouped by key in ascending order, with a name for each key and the
    distance to the key's next place (0 for its last)."""
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    same = keys[1:] == keys[:-1]
    again = np.append(same, False) | np.insert(same, 0, False)
    step = np.append(np.where(same, np.diff(places), 0), 0)
    names = np.cumsum(np.insert(~same, 0, True))
    return places[again], names[again], step[again]


def equal_stretches(codes: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For lengths 1, 2, 4, ...: the name of the stretch at each place (0 if its text holds it once only), and
    the places and distances of those that come again."""
    names = np.zeros(len(codes), np.int32)
    places, keys = np.arange(len(codes)), text * (codes.max(initial=0) + 1) + codes
    length = 1
    while len(places):
        at, name, step = recurring(places, keys)
        names = np.zeros(len(codes), np.int32)
        names[at] = name
        near = (step >= length) & (step < 2 * length)
        yield names, at[near], step[near]
        places = np.flatnonzero(names[: max(len(codes) - length, 0)])
        places = places[names[places + length] > 0]
        # Both halves lie in one text: equal pairs of names then name equal stretches of one text.
        places = places[text[places] == text[places + length]]
        keys = names[places].astype(np.int64) * (len(codes) + 1) + names[places + length]
        length *= 2


def matching(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from places a and b on (or before them) are equal."""
    n = len(levels[0])
    total = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        shift = -total - (1 << k) if back else total
        x, y = a + shift, b + shift
        inside = (x >= 0) & (y < n)
        x, y = np.where(inside, x, 0), np.where(inside, y, 0)
        total += (inside & (levels[k][x] > 0) & (levels[k][x] == levels[k][y])).astype(np.int64) << k
    return total


def find_runs(codes: np.ndarray, text: np.ndarray, shortest: int, repeats: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, in order of start and period. ``text`` numbers each word's text."""
    levels, starts, periods = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for names, at, step in equal_stretches(codes, text):
        levels.append(names)
        order = np.lexsort((at, step))
        at, step = at[order], step[order]
        follows = np.zeros(len(at), bool)
        follows[1:] = (np.diff(step) == 0) & (np.diff(at) == 1)
        starts.append(at[~follows])
        periods.append(step[~follows])
    start, period = np.concatenate(starts), np.concatenate(periods)
    if not len(start):
        return np.zeros((0, 3), np.int64)
    before = matching(levels, start, start + period, back=True)
    length = before + period + matching(levels, start, start + period)
    runs = np.stack([start - before, length, period], axis=1)[length >= np.maximum(shortest, repeats * period)]
    runs = runs[np.lexsort(runs.T[::-1])]  # by start, length and period
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, shortest: int = 24, repeats: int = 3) -> DataFrame:
    """Cut every periodic run of words in the texts to its first period.

    A run is a stretch of at least ``shortest`` words and at least ``repeats`` (three or more) times its
    smallest period that can't be extended. Adds ``n_words`` and ``runs`` (start, length and period, counted in
    words, by start then period). Texts with runs become their kept words, joined by one space; others stay as
    they are. Null and empty texts have no runs; rows are independent, so ties and repeated rows need no
    rule. An empty table stays empty, and columns of those two names are replaced."""
    if repeats < 3:
        raise ValueError("runs of fewer than three periods aren't all found")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                runs = find_runs(word_codes(words), words.text_of_word(), shortest, repeats)
                owner = np.searchsorted(words.first, runs[:, 0], side="right") - 1
                depth = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
                np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
                keep = np.cumsum(depth)[:-1] == 0
                texts = part.column("text").to_pylist()
                for i in np.unique(owner):
                    places = np.arange(words.first[i], words.first[i + 1])[keep[words.first[i] : words.first[i + 1]]]
                    texts[i] = b" ".join(words.data[words.start[j] : words.end[j]].tobytes() for j in places).decode()
                offsets = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32))
                items = pa.StructArray.from_arrays(
                    [pa.array(runs[:, 0] - words.first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=["start", "length", "period"])
                yield with_columns(part, [], text=pa.array(texts, part.schema.field("text").type), n_words=pa.array(words.counts()),
                                   runs=pa.ListArray.from_arrays(offsets, items))

    docs = without(docs, "n_words", "runs")
    return docs.mapInArrow(run, added(docs, n_words="long", runs="array<struct<start: long, length: long, period: long>>"))
