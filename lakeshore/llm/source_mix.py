"""Mixing sources to target weights by Poisson replication.

Every document is repeated a random number of times whose mean is its source's target repetition
rate. The random number comes from a hash of the document and a seed, so any task that is run again
gives the same copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import free_name, stored, text_size, without

#: Above so many sources their rates are joined by a shuffle instead of being sent to every task.
SENT_SOURCES = 100_000
#: The largest mean inverted at once; exp(-mean) must stay a normal number.
LARGEST_MEAN = 500.0


def poisson_count(uniform: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Invert Poisson distributions: the smallest k whose cumulative probability exceeds the uniform number."""
    count = np.zeros(len(mean), np.int64)
    term = np.exp(-mean)
    total = term.copy()
    more = uniform >= total
    while more.any():
        count[more] += 1
        term[more] *= mean[more] / count[more]
        total[more] += term[more]
        more &= (uniform >= total) & ((count < mean) | (term > 1e-18))
    return count


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """(source, rate): mean copies of each document so that sources reach their weights in text bytes.

    ``weights`` names the target share of each source (others get none); by default shares are the
    sources' sizes to the given power, which lifts small sources. All copies together hold ``epochs``
    times the input's bytes. A null source is a source like any other.
    """
    spark = docs.sparkSession
    sizes = docs.groupBy("source").agg(F.sum(text_size() + 1).alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(power)))
    else:
        given = spark.createDataFrame(list(weights.items()), "name string, weight double")
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").fillna(0.0, ["weight"])
    sizes = stored(sizes.select("source", "size", "weight"), "source-sizes")
    size, weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    return sizes.select("source", (F.col("weight") / F.lit(weight or 1.0) * F.lit(float(size or 0) * epochs) / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """The documents repeated to their source's rate and shuffled over all partitions.

    Adds copy (from 0) and rate, replacing columns of those names. Documents may be drawn no time at
    all. Rows repeated whole are drawn alike, in step; null and empty texts are drawn like others, and
    rows without a doc_id are told apart by their text.
    """
    docs = without(docs, "copy", "rate")
    rates = repetition_rates(docs, weights, power, epochs)
    rates = rates.select(F.col("source").alias(name := free_name(docs, "rate_source")), "rate")
    sent = F.broadcast(rates) if rates.count() <= SENT_SOURCES else rates

    @F.pandas_udf("long")
    def copies(draw: pd.Series, rate: pd.Series) -> pd.Series:
        mean, bits = rate.to_numpy(np.float64), draw.to_numpy().view(np.uint64)
        parts = np.maximum(np.ceil(mean / LARGEST_MEAN), 1)
        count = np.zeros(len(mean), np.int64)
        for i in range(int(parts.max()) if len(parts) else 0):
            uniform = (bits >> np.uint64(11)) * 2.0**-53
            count += np.where(i < parts, poisson_count(uniform, mean / parts), 0)
            bits = bits * np.uint64(6364136223846793005) + np.uint64(1442695040888963407)
        return pd.Series(count)

    order = free_name(docs, "shuffle_key")
    identity = F.xxhash64(F.lit(seed), *[F.col(c).cast("string") for c in ("doc_id", "source", "text")])
    drawn = docs.join(sent, docs["source"].eqNullSafe(rates[name]), "left").drop(name)
    drawn = drawn.withColumn(order, copies(identity, "rate")).where(F.col(order) > 0)
    return (drawn.withColumn("copy", F.explode(F.sequence(F.lit(0), (F.col(order) - 1).cast("int"))))
            .withColumn(order, F.xxhash64(identity, F.lit("order"), "copy"))
            .repartition(order).sortWithinPartitions(order).drop(order))
