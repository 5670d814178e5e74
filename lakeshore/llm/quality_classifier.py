"""Scores texts for quality with word vectors by random indexing and a small neural network.

Every word has a fixed random index vector with a few ones and minus ones. A word's vector is the sum of
the index vectors of all words that stand near it anywhere in the corpus, so it is learned from whole texts
without labels, by sums that Spark adds up. A document pools the vectors of its words. A network with one
hidden layer learns the labels from these pools, and one temperature, fitted on labelled documents that the
network has not seen, turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import added, without
from lakeshore.llm.text_arrays import SPACE, range_hashes, slices, text_bytes, with_columns

#: Words share this many vectors by their hash, so the vectors take 2 MB however large the vocabulary is.
SLOTS, SIZE, ONES, NEAR = 1 << 14, 32, 4, 2
#: White space, letters with digits, and other marks; a word ends where the kind changes.
KIND = np.full(256, 2, np.uint8)
KIND[SPACE] = 0
KIND[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = 1


def index_vectors() -> np.ndarray:
    random = np.random.default_rng(7)
    out = np.zeros((SLOTS, SIZE), np.int8)
    for _ in range(ONES):
        out[np.arange(SLOTS), random.integers(0, SIZE, SLOTS)] = random.choice([-1, 1], SLOTS)
    return out


def word_slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each word, and each text's first word (plus the end). Words keep their case."""
    data, at = text_bytes(column)
    kind = KIND[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[at] = True
    bounds = np.flatnonzero(cut)
    start, end = bounds[:-1], bounds[1:]
    word = kind[start] > 0 if len(start) else np.zeros(0, bool)
    start, end = start[word], end[word]
    return (range_hashes(data, start, end) % np.uint64(SLOTS)).astype(np.int64), np.searchsorted(start, at)


def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slot that the task's texts use, the sum of the index vectors near its words."""
    index = index_vectors().astype(np.int16)
    total, seen = np.zeros((SLOTS, SIZE), np.int64), np.zeros(SLOTS, bool)
    for batch in batches:
        for part in slices(batch):
            slot, first = word_slots(part.column("text"))
            if not len(slot):
                continue
            own = index[slot]
            context, text = own.copy(), np.repeat(np.arange(part.num_rows), np.diff(first))
            for d in range(1, NEAR + 1):
                same = (text[d:] == text[:-d])[:, None]
                context[d:] += own[:-d] * same
                context[:-d] += own[d:] * same
            order = np.argsort(slot, kind="stable")
            used, begin = np.unique(slot[order], return_index=True)
            total[used] += np.add.reduceat(context[order], begin, dtype=np.int64)
            seen[used] = True
    used = np.flatnonzero(seen)
    values = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1, dtype=np.int32) * SIZE), pa.array(total[used].ravel()))
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), values], names=["slot", "near"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vectors of all slots, of length one (zero for a slot without words), learned from every text."""
    sums = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(sum_contexts, "slot int, near array<long>")
    found = sums.groupBy("slot").agg(*[F.sum(F.get("near", F.lit(i))).alias(f"v{i}") for i in range(SIZE)]).toArrow()
    out = np.zeros((SLOTS, SIZE), np.float32)
    if len(found):
        values = np.stack([found.column(f"v{i}").to_numpy() for i in range(SIZE)], axis=1)
        out[found.column("slot").to_numpy()] = values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1)
    return out


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """For each text the mean and spread of its word vectors, how alike neighbours are, and its length."""
    slot, first = word_slots(column)
    count = np.diff(first)
    full = count > 0

    def mean(values: np.ndarray) -> np.ndarray:
        out = np.zeros((len(count), values.shape[1]), np.float32)
        if full.any():
            out[full] = np.add.reduceat(values, first[:-1][full]) / count[full, None]
        return out

    words = vectors[slot]
    like = np.zeros((len(words), 1), np.float32)
    like[1:, 0] = np.einsum("ij,ij->i", words[1:], words[:-1])
    like[first[:-1][full]] = 0
    centre = mean(words)
    spread = np.sqrt(np.maximum(mean(words * words) - centre * centre, 0))
    return np.hstack([centre, spread, mean(like), np.log1p(count)[:, None]]).astype(np.float32)


def pool_documents(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """Replace the text of each row by ``pooled``, its numbers as packed floats; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [row.tobytes() for row in pooled(part.column("text"), vectors)]
                yield with_columns(part, ["text"], pooled=pa.array(rows, pa.binary()))

    docs = without(docs, "pooled").withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(run, added(docs.drop("text"), pooled="binary"))


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


@dataclass
class QualityModel:
    """Scaling of the pools, weights of both layers, and the temperature."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def output(self, x: np.ndarray) -> np.ndarray:
        hidden, hidden_bias, out, bias = self.weights
        return np.maximum((x - self.centre) / self.scale @ hidden + hidden_bias, 0) @ out + bias

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return probability(self.output(x) / self.temperature)


def probability(output: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(output, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, rate: float = 3e-3, decay: float = 1e-2) -> QualityModel:
    """Fit both layers by Adam on the cross entropy."""
    random = np.random.default_rng(0)
    width = x.shape[1]
    model = QualityModel(x.mean(axis=0), x.std(axis=0) + 1e-3, [
        random.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)])
    x = (x - model.centre) / model.scale
    w = model.weights
    mean, square, step = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w], 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for i in range(0, len(x), 256):
            rows = order[i : i + 256]
            active = np.maximum(x[rows] @ w[0] + w[1], 0)
            error = (probability(active @ w[2] + w[3]) - y[rows]) / len(rows)
            back = np.outer(error, w[2]) * (active > 0)
            slopes = [x[rows].T @ back + decay * w[0], back.sum(axis=0), active.T @ error + decay * w[2], error.sum(keepdims=True)]
            step += 1
            for k, slope in enumerate(slopes):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fitted_temperature(output: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least cross entropy. Labels count as slightly unsure, the more so the fewer
    there are, which keeps a faultless network from claiming certainty."""
    good, bad = y.sum(), (1 - y).sum()
    y = y * (good + 1) / (good + 2) + (1 - y) / (bad + 2)
    choices = np.geomspace(0.1, 10, 81)
    loss = [-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean() for p in (probability(output / t) for t in choices)]
    return float(choices[int(np.argmin(loss))])


def fit_quality(rows: DataFrame, sample: int = 20_000) -> QualityModel | float:
    """Learn from rows of (``pooled``, ``label``), with label 1 for good and 0 for bad; null labels are left out.

    At most ``sample`` different texts are used, chosen by a hash; copies of a text count once, with their mean
    label. One in five serves for the temperature. Without labels of both kinds there is nothing to
    separate: the result is then one probability for all texts."""
    texts = rows.where("label is not null").groupBy("pooled").agg(F.avg(F.col("label").cast("double")).alias("label"))
    found = texts.orderBy(F.xxhash64("pooled"), "pooled").limit(sample).toArrow()
    y = found.column("label").to_numpy().astype(float)
    if not (y < 0.5).any() or not (y >= 0.5).any():
        return float((y.sum() + 1) / (len(y) + 2))
    x = numbers(found.column("pooled")).astype(float)
    unseen = np.arange(len(y)) % 5 == 0
    if len(set((y[~unseen] >= 0.5).tolist())) < 2 or not unseen.any():
        return train(x, y)
    model = train(x[~unseen], y[~unseen])
    model.temperature = fitted_temperature(model.output(x[unseen]), y[unseen])
    return model


def score_quality(pools: DataFrame, model: QualityModel | float) -> DataFrame:
    """Replace ``pooled`` by ``score``, the probability (0 to 1) that the text is good.

    Equal texts get equal scores; an empty text is scored like any other. An empty table stays empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("pooled")
            score = np.full(len(x), model) if isinstance(model, float) else model(numbers(x)) if len(x) else np.zeros(0)
            yield with_columns(batch, ["pooled"], score=pa.array(score, pa.float64()))

    pools = without(pools, "score")
    return pools.mapInArrow(run, added(pools.drop("pooled"), score="double"))
