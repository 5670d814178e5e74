"""Language identification in two steps: first the family, then the language within it.

A text is the share of each hashed three-byte sequence in its letters. One linear support vector
machine for each pair of families votes for the family; then one for each pair of its languages
separates these close relatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import added, without
from lakeshore.llm.text_arrays import slices, text_bytes, with_columns

#: Families of common languages; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
FEATURES, SCALE, TEXTS_AT_ONCE = 4096, 30.0, 256
UNKNOWN = "und"

#: Bytes as features see them: letters in lower case, other ASCII as one space.
FOLDED = np.arange(256, dtype=np.uint32)
FOLDED[:128] = 0x20
FOLDED[0x61:0x7B] = FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)


def profiles(column: pa.Array) -> np.ndarray:
    """A row of FEATURES shares for each text."""
    data, at = text_bytes(column)
    out = np.zeros((len(column), FEATURES), np.float32)
    if len(data) > 2:
        b = FOLDED[data]
        code = ((b[:-2] * np.uint32(0x9E3779B1) + b[1:-1]) * np.uint32(0x85EBCA77) + b[2:]) * np.uint32(0xC2B2AE3D) >> np.uint32(20)
        text = np.repeat(np.arange(len(column)), np.diff(at))[:-2]
        inside = (text == np.repeat(np.arange(len(column)), np.diff(at))[2:]) & ((b[:-2] != 0x20) | (b[1:-1] != 0x20))
        out += np.bincount(text[inside] * FEATURES + code[inside], minlength=out.size).reshape(out.shape)
    return out * (SCALE / np.maximum(out.sum(axis=1, keepdims=True), 1))


def lettered(column: pa.Array) -> np.ndarray:
    """Which texts have a letter of any script."""
    return np.fromiter((x is not None and any(map(str.isalpha, x)) for x in column.to_pylist()), bool, len(column))


def separator(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    rate = 1.0 / (2 * float((share * (x * x).sum(axis=1)).sum()) + penalty)
    w, ahead = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for i in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * slack * y))
        ahead, w = new + i / (i + 3) * (new - w), new
    return w


@dataclass
class Choice:
    """One-versus-one machines between names; each pair's margin counts for and against."""

    names: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, label: np.ndarray) -> Choice:
        names = sorted(set(label.tolist()))
        rows = [separator(x[(label == a) | (label == b)], label[(label == a) | (label == b)] == a) for a, b in combinations(names, 2)]
        return cls(names, np.array(rows, np.float32).reshape(-1, x.shape[1] + 1))

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The name with the most votes, and how sure the closest decision for it was (0.5 to 1)."""
        margin = np.clip(x @ self.weights[:, :-1].T + self.weights[:, -1], -20, 20)
        sure = 1 / (1 + np.exp(-3 * margin))
        votes, least = np.zeros((len(x), len(self.names))), np.ones((len(x), len(self.names)))
        for k, (a, b) in enumerate(combinations(range(len(self.names)), 2)):
            votes[:, a] += sure[:, k]
            votes[:, b] += 1 - sure[:, k]
            least[:, a] = np.minimum(least[:, a], sure[:, k])
            least[:, b] = np.minimum(least[:, b], 1 - sure[:, k])
        best = votes.argmax(axis=1)
        return best, least[np.arange(len(x)), best]


@dataclass
class LanguageModel:
    families: Choice
    languages: dict[str, Choice]

    def __call__(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        x = profiles(column)
        name, score = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        family, sure = self.families(x)
        letters = lettered(column)
        for i, f in enumerate(self.families.names):
            rows = np.flatnonzero((family == i) & letters)
            if len(rows):
                best, within = self.languages[f](x[rows])
                name[rows] = np.array(self.languages[f].names, object)[best]
                score[rows] = sure[rows] * within
        return name.tolist(), score


def fit_languages(docs: DataFrame, per_language: int = 400, families: dict[str, tuple[str, ...]] | None = None) -> LanguageModel | None:
    """Learn from (text, lang) rows; None if no row has both.

    The sample is bounded: each language gives about ``per_language`` different texts, or all if it has
    fewer, chosen by a hash of the text. Copies of a text count once, in the sample and in its rate, so
    a large group of them neither exceeds the bound nor crowds out other texts. Only feature counts
    reach the driver.
    """
    rows = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    found = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not found:
        return None
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.create_map(*[F.lit(x) for k, n in found.items() for x in (k, min(1.0, per_language / n))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([r.tobytes() for r in profiles(part.column("text")).astype(np.float16)], pa.binary())], names=["lang", "x"])

    sample = rows.where(drawn < wanted[F.col("lang")]).distinct().mapInArrow(count, "lang string, x binary").toArrow()
    if not len(sample):
        return None
    sample = sample.sort_by([("lang", "ascending"), ("x", "ascending")])  # the same model whatever order the rows arrive in
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    lang = np.array(sample["lang"].to_pylist())
    of = {name: family for family, names in (families or FAMILIES).items() for name in names}
    family = np.array([of.get(name, name) for name in lang])
    return LanguageModel(Choice.fit(x, family), {f: Choice.fit(x[family == f], lang[family == f]) for f in sorted(set(family.tolist()))})


def identify_languages(docs: DataFrame, model: LanguageModel | None, lettered_only: bool = False) -> DataFrame:
    """Add lang_pred and score (0 to 1), replacing columns of those names.

    Whole texts are read and no other column. Null texts and texts without a letter are ``und`` with
    score 0, as is every text if there is no model. ``lettered_only`` leaves out null texts and texts
    without a letter, and no others, with or without a model."""
    docs = without(docs, "lang_pred", "score").withColumn("text", F.col("text").cast("string"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                for i in range(0, piece.num_rows, TEXTS_AT_ONCE):
                    part = piece.slice(i, TEXTS_AT_ONCE)
                    name, score = model(part.column("text")) if model else ([UNKNOWN] * len(part), np.zeros(len(part)))
                    out = with_columns(part, [], lang_pred=pa.array(name, pa.string()), score=pa.array(score))
                    yield out.filter(pa.array(lettered(part.column("text")))) if lettered_only else out

    return docs.mapInArrow(predict, added(docs, lang_pred="string", score="double"))


def held_out() -> Column:
    """One document in four, by its id, that a model under test may not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
