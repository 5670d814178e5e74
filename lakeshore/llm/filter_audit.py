"""What each filter of a chain removes in every order of the chain.

Each filter keeps the ascending list of documents that fail it. What a chain removes up to some step is the
union of its lists, so the unions of all sets of filters answer every order: a step removes what its union
has more than the one before. Documents are numbered by part and id, which makes each part one range of
numbers, and long tables are dealt over many tasks by the same ranges; only sizes are summed up.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import SPACE_CLASS, stored

#: Documents whose lists a task holds at once.
SEGMENT = 1 << 18
#: Ids that a merge takes from a list in one step.
BLOCK = 4096

WORDS = f"array_remove(split(text, '{SPACE_CLASS}+'), '')"
#: When a text fails, for the filters that look at nothing else.
TEXT_FILTERS = {
    "A": "size(words) < 50",
    "B": "100 * size(array_distinct(words)) < 65 * size(words)",
    "C": "100 * regexp_count(text, '[A-Z]') > 5 * char_length(text)",
    "D": "text rlike '[#$%&*|]'",
}


def gallop(ids: np.ndarray, bound: int) -> int:
    """How many of the ascending ids lie below the bound: strides double until one passes it."""
    stride = 1
    while stride < len(ids) and ids[stride] < bound:
        stride *= 2
    return stride // 2 + int(np.searchsorted(ids[stride // 2 : stride + 1], bound))


def union(lists: list[np.ndarray]) -> np.ndarray:
    """Merge ascending lists of ids into one, each id once.

    Ids that one list holds before any other list begins are taken in one leap; where lists overlap, a block
    of ids is merged at a time."""
    lists, out = [ids for ids in lists if len(ids)], [np.zeros(0, np.int64)]
    while len(lists) > 1:
        lists.sort(key=lambda ids: ids[0])
        alone = gallop(lists[0], lists[1][0])
        if alone:
            out.append(lists[0][:alone])
            lists[0] = lists[0][alone:]
        else:
            bound = 1 + min(ids[min(BLOCK, len(ids)) - 1] for ids in lists)
            cuts = [gallop(ids, bound) for ids in lists]
            out.append(np.unique(np.concatenate([ids[:cut] for ids, cut in zip(lists, cuts)])))
            lists = [ids[cut:] for ids, cut in zip(lists, cuts)]
        lists = [ids for ids in lists if len(ids)]
    return np.concatenate(out + lists)


def passing_counts(filters: int, groups: int):
    """For batches in part order: how many documents of a part pass all filters of each set (bits of
    ``passed``), in all and in each group. Batches hold the part, then the filters, then the groups."""

    def count(segment: pa.Table) -> pa.RecordBatch:
        part = segment.column(0).combine_chunks().dictionary_encode()
        flags = [c.to_numpy() for c in segment.columns[1:]]
        codes = part.indices.to_numpy()
        bounds = np.append(np.flatnonzero(np.diff(codes, prepend=-1)), len(codes))
        names = part.dictionary.take(pa.array(codes[bounds[:-1]]))
        counts = []
        for within in [np.ones(len(codes), bool), *flags[filters:]]:
            members = np.flatnonzero(within)
            failing = [np.flatnonzero(fails & within) for fails in flags[:filters]]
            removed = [union([failing[f] for f in range(filters) if chosen >> f & 1]) for chosen in range(1 << filters)]
            counts.append(np.concatenate([np.diff(np.searchsorted(members, bounds)) - np.diff(np.searchsorted(ids, bounds)) for ids in removed]))
        sets = np.repeat(np.arange(1 << filters, dtype=np.int32), len(names))
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays([names] * (1 << filters)), pa.array(sets), *map(pa.array, counts)],
            names=["part", "passed", *(f"n{g}" for g in range(groups + 1))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= SEGMENT:
                yield count(pa.Table.from_batches(held))
                held, rows = [], 0
        if rows:
            yield count(pa.Table.from_batches(held))

    return run


def every_order(filters: list[str], groups: list[str]):
    """From one part's counts, one row for each order of the filters and each step of it."""
    orders = list(itertools.permutations(range(len(filters))))
    every = (1 << len(filters)) - 1

    def steps(counts: pa.Table) -> pa.Table:
        at = np.argsort(counts.column("passed").to_numpy())
        passing = [counts.column(f"n{g}").to_numpy()[at] for g in range(len(groups) + 1)]
        kept, rows, total = passing[0], [], [0] * len(filters)
        for order in orders:
            before = 0
            for step, f in enumerate(order):
                after = before | 1 << f
                removed = int(kept[before] - kept[after])
                total[f] += removed
                rows.append((order, step + 1, f, int(kept[after]), removed, int(kept[0] - kept[1 << f]) - removed,
                             int(kept[every ^ 1 << f] - kept[every]), *(int(n[before] - n[after]) for n in passing[1:])))
                before = after
        order, step, f, *numbers = zip(*rows)
        return pa.table({
            "part": pa.repeat(counts.column("part")[0], len(rows)),
            "filter_order": ["".join(filters[i] for i in o) for o in order], "step": pa.array(step, pa.int32()),
            **dict(zip(["kept", "removed", "redundant", "unique_fails", *(f"{g}_lost" for g in groups)], numbers)),
            "shapley": [total[i] for i in f]})

    return steps


def audit_filters(frame: DataFrame, part: str, id_column: str, filters: list[str], groups: list[str]) -> DataFrame:
    """One row for each part, order of the filters and step, also where nothing is removed.

    ``filters`` and ``groups`` name boolean columns: whether a row fails the filter, and whether it belongs to
    a group whose losses count. Null counts as false, a null part as an empty name. Every row counts, repeated
    ids too. An empty table gives no rows. All orders are reported, so keep to a handful of filters.

    Columns: ``kept`` after the step, ``removed`` by it, ``redundant`` (would fail it, but went earlier),
    ``unique_fails`` (fail this filter alone), ``<group>_lost``, and ``shapley``, what the filter removes
    summed over all orders."""
    name = F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")
    slim = frame.select(name, F.col(id_column).alias("id"), *[F.coalesce(F.col(c), F.lit(False)).alias(f"f{i}") for i, c in enumerate(filters + groups)])
    ordered = slim.repartitionByRange("part", "id").sortWithinPartitions("part", "id").drop("id")
    numbers = [f"n{g}" for g in range(len(groups) + 1)]
    counts = ordered.mapInArrow(passing_counts(len(filters), len(groups)), "part string, passed int, " + ", ".join(f"{n} long" for n in numbers))
    total = counts.groupBy("part", "passed").agg(*[F.sum(n).alias(n) for n in numbers])
    result = ["kept", "removed", "redundant", "unique_fails", *(f"{g}_lost" for g in groups), "shapley"]
    return total.groupBy("part").applyInArrow(
        every_order(filters, groups), "part string, filter_order string, step int, " + ", ".join(f"`{n}` long" for n in result))


def failed_filters(docs: DataFrame) -> DataFrame:
    """The documents' ids and sources with one boolean column for each text filter, and ``E`` for texts that a
    smaller id has too. A null text counts as empty; rows that repeat an id with the same text aren't copies
    of each other, and a row without an id is no copy."""
    text = F.coalesce("text", F.lit("")).alias("text")
    read = docs.select("doc_id", "source", text).withColumn("words", F.expr(WORDS))
    marks = stored(read.select("doc_id", "source", F.unhex(F.sha2("text", 256)).alias("digest"), *[F.expr(e).alias(f) for f, e in TEXT_FILTERS.items()]), "failed-filters")
    first = marks.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return marks.join(first, ["doc_id", "digest"], "left").withColumn("E", F.col("first").isNull() & F.col("doc_id").isNotNull()).drop("first", "digest")


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How the filters A to E interact in each source, and which good or toxic documents they cost.

    Labels that repeat a doc_id count if any of them says so."""
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = failed_filters(docs).join(marked, "doc_id", "left")
    return audit_filters(rows, "source", "doc_id", [*TEXT_FILTERS, "E"], ["good", "toxic"])
