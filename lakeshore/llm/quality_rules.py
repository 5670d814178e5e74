"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule compares one measure of the text with a cutoff, and all cutoffs tighten together level by
level. On labelled documents an exact binomial bound tells, for each stratum, how many good documents
the rules of a level may reject at most. Testing starts at the loosest level and stops at the first
whose bound exceeds the allowed risk; the level before it is used. Going in this fixed order needs no
correction along the levels, and the confidence is shared out over the strata, so the guarantee
holds for all of them together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import stored
from lakeshore.llm.text_arrays import SPACE, mixed, range_hashes, slices, split_words, text_bytes, window_hashes

SYMBOL = np.zeros(256, bool)
SYMBOL[[*b"#*$%&|<>"]] = True
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")

#: For each rule what it measures (high is bad) and its cutoff at each level, from the loosest to the strictest.
RULES = {
    "symbols": ("n_symbols / n_words", (3.0, 2.0, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1)),
    "copied_lines": ("n_dup_lines / n_words", (0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04)),
    "repeated_words": ("n_repeat_words / n_words", (0.48, 0.46, 0.44, 0.42, 0.4, 0.38, 0.36, 0.33)),
    "capitals": ("n_upper / word_chars", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3)),
    "shouting": ("n_marks / n_words", (2.0, 1.5, 1.2, 1.0, 0.8, 0.6, 0.4, 0.3)),
    "long_words": ("word_chars / n_words", (40.0, 30.0, 25.0, 20.0, 17.0, 15.0, 13.0, 12.0)),
}
LEVELS = len(RULES["symbols"][1])


def breaks_rules(level: int) -> Column:
    """Whether a document with words exceeds any cutoff of the level."""
    return reduce(Column.__or__, [F.expr(what) > cutoffs[level] for what, cutoffs in RULES.values()])


def measures(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts over each whole text; 0 for null."""
    data, at = text_bytes(column)
    words = split_words(column)
    text = words.text_of_word()

    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[at])

    window = window_hashes(range_hashes(words.data, words.start, words.end), 3)
    place = np.flatnonzero(text[: len(window)] == text[2:]) if len(window) else np.zeros(0, np.int64)
    key = mixed(window[place] + text[place].astype(np.uint64))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    place = place[order[np.append(same, False) | np.append(False, same)]] if len(order) else place
    repeated = np.zeros(len(text) + 2, bool)
    for j in range(3):
        repeated[place + j] = True

    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    edge[1:][data == 0x0A] = True
    edge = np.flatnonzero(edge)
    start, end = edge[:-1], edge[1:]
    of = np.searchsorted(at, start, side="right") - 1
    end = end - (data[end - 1] == 0x0A) if len(end) else end
    seen = np.concatenate([[0], np.cumsum(~SPACE[data])])
    line = mixed(range_hashes(data, start, end) + of.astype(np.uint64))
    first = np.zeros(len(line), bool)
    first[np.unique(line, return_index=True)[1]] = True
    copied = of[~first & (seen[end] > seen[start])]
    return {
        "n_words": words.counts(), "word_chars": count(~SPACE[data] & (data & 0xC0 != 0x80)), "n_symbols": count(SYMBOL[data]),
        "n_dup_lines": np.bincount(copied, minlength=len(column)), "n_repeat_words": np.bincount(text[repeated[: len(text)]], minlength=len(column)),
        "n_upper": count((data >= 0x41) & (data <= 0x5A)), "n_marks": count(data == 0x21),
    }


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, stratum, measures) of every document; the stratum is its language."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("stratum"), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = measures(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("stratum"), *[pa.array(found[m].astype(np.int64)) for m in MEASURES]], names=["doc_id", "stratum", *MEASURES])

    return rows.mapInArrow(run, "doc_id long, stratum string, " + ", ".join(f"{m} long" for m in MEASURES))


def risk_bound(rejected: int, total: int, doubt: float) -> float:
    """The exact (Clopper-Pearson) upper bound of a rejection rate, wrong with probability ``doubt`` at most."""
    if rejected >= total:
        return 1.0
    i = np.arange(1, rejected + 1)
    ways = np.concatenate([[0.0], np.cumsum(np.log((total - i + 1) / i))])  # logarithms of binomial coefficients
    i = np.arange(rejected + 1)
    low, high = rejected / total, 1.0
    for _ in range(50):
        p = (low + high) / 2
        at_most = np.exp(ways + i * math.log(p) + (total - i) * math.log1p(-p)).sum()
        low, high = (p, high) if at_most > doubt else (low, p)
    return high


def choose_levels(measured: DataFrame, labels: DataFrame, risk: float = 0.05, doubt: float = 0.05) -> dict[str, int]:
    """For each stratum the strictest level that passes; a stratum without one is left out.

    ``labels`` has doc_id and quality (1: good). With confidence 1 - ``doubt`` for all strata together,
    each one's good documents are rejected at a rate of ``risk`` at most. One row of counts for each
    stratum reaches the driver.
    """
    good = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long").alias("good_id")).distinct()
    known = measured.where("not base_failed").join(good, F.col("doc_id") == F.col("good_id"), "left_semi")
    rows = known.groupBy("stratum").agg(F.count("*").alias("n"), *[F.count_if(breaks_rules(i)).alias(f"level_{i}") for i in range(LEVELS)]).collect()
    chosen = {}
    for row in rows:
        for i in range(LEVELS):
            if risk_bound(row[f"level_{i}"], row.n, doubt / len(rows)) > risk:
                break
            chosen[row.stratum] = i
    return chosen


def apply_quality_rules(docs: DataFrame, labels: DataFrame, risk: float = 0.05, doubt: float = 0.05) -> DataFrame:
    """(doc_id, measures, base_failed, kept) for every document.

    Texts under 50 words, or with over half of their words in repeated three-word windows, fail
    outright; null and empty texts are among them. The others are kept unless a measure exceeds the
    cutoff of their language. A language without enough labelled documents has no cutoffs and keeps
    all. Rows repeated whole are judged alike.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(measure(docs).withColumn("base_failed", failed), "measures")
    bad = F.lit(False)
    for stratum, level in sorted(choose_levels(measured, labels, risk, doubt).items()):
        bad = F.when(F.col("stratum") == stratum, breaks_rules(level)).otherwise(bad)
    return measured.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~bad)).drop("stratum")
