"""Shards of near equal size, cut from one global order by a histogram sort.

Exact bytes below candidate keys are counted over all partitions, the candidates are refined around
each wanted boundary until the splitters meet the tolerance, and only then do the rows move, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.tables import as_bytes, free_name, stored, text_size, without

#: Low bits of a key that the document decides; the text decides the others.
ID_BITS = 24
LOW, HIGH = -(1 << 63), 1 << 63


def sort_key() -> Column:
    """Orders by text, then by document: copies stand together, yet a group of any size can be cut."""
    of_text = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    mask = (1 << ID_BITS) - 1
    return of_text.bitwiseAND(F.lit(-1 - mask).cast("long")).bitwiseOR(F.xxhash64(F.col("doc_id").cast("string")).bitwiseAND(F.lit(mask).cast("long")))


def below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows with a key under each probe; one sum for each probe and task reaches the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(probes) + 1), np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch.column("key").to_numpy(), side="right")
            np.add.at(total[0], at, batch.column("size").to_numpy())
            total[1] += np.bincount(at, minlength=len(probes) + 1)
        full = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[0][full]), pa.array(total[1][full])], names=["at", "size", "n"])

    out = np.zeros((2, len(probes) + 1), np.int64)
    for r in keys.mapInArrow(count, "at long, size long, n long").groupBy("at").agg(F.sum("size"), F.sum("n")).collect():
        out[:, r[0]] = r[1], r[2]
    return tuple(np.cumsum(out, axis=1)[:, :-1])


def splitters(keys: DataFrame, total: int, parts: int, tolerance: int, fanout: int = 64) -> np.ndarray:
    """``parts - 1`` keys in order, each with the bytes below it within ``tolerance`` of its share, or
    as near as the sizes of single documents allow."""
    want = [total * i // parts for i in range(1, parts)]
    span = {i: (LOW, 0, HIGH, total) for i in range(parts - 1)}
    found: dict[int, int] = {}
    while span:
        probes: set[int] = set()
        for low, _, high, _ in span.values():
            step = max(1, (high - low) // fanout)
            unit = 1 << ID_BITS if step >= 1 << ID_BITS else 1  # between texts as long as that is fine enough
            probes.update(x // unit * unit for x in range(low + step, high, step) if x // unit * unit > low)
        tried = np.array(sorted(probes), np.int64)
        sizes = below(keys, tried)[0]
        for i, (low, low_size, high, high_size) in list(span.items()):
            k = int(np.searchsorted(sizes, want[i], side="right"))
            if k > 0 and tried[k - 1] > low:
                low, low_size = int(tried[k - 1]), int(sizes[k - 1])
            if k < len(tried) and tried[k] < high:
                high, high_size = int(tried[k]), int(sizes[k])
            near = min((want[i] - low_size, low), (high_size - want[i], high))
            span[i] = low, low_size, high, high_size
            if near[0] <= tolerance or high - low <= 1:
                found[i] = near[1]
                del span[i]
    return np.array([min(found[i], HIGH - 1) for i in range(parts - 1)], np.int64)


def shard_by_bytes(docs: DataFrame, shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Add size (UTF-8 bytes of the text plus 1), shard and slot, the gapless place in the shard.

    Shards differ by ``tolerance`` of their size, or by the size of a document where that is more.
    Equal texts share a shard unless a boundary has to cut their group. Null texts count as empty;
    rows repeated whole take places next to each other; columns of the added names are replaced. Each
    shard is cut further into parts of the session's advisory partition size, so no task holds a
    shard.
    """
    spark = docs.sparkSession
    docs = without(docs, "size", "shard", "slot")
    key, part = free_name(docs, "sort_key"), free_name(docs, "part")
    keys = stored(docs.select(sort_key().alias("key"), (text_size() + 1).alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    target = as_bytes(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))
    pieces = -(-total // (shards * target)) or 1
    near = min(int(tolerance * total / shards), target // 4)  # cuts within a shard must be fit for its parts too
    cuts = splitters(keys, total, shards * pieces, near) if total else np.zeros(shards - 1, np.int64)
    rows = np.concatenate([[0], below(keys, cuts)[1]]) if len(cuts) else np.zeros(1, np.int64)
    before = rows - np.repeat(rows[::pieces], pieces)

    @F.pandas_udf("part long, before long")
    def place(keys: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(cuts, keys.to_numpy(), side="right")
        return pd.DataFrame({"part": at, "before": before[at]})

    order = Window.partitionBy(f"{part}.part").orderBy(key, "doc_id")
    return (docs.withColumn(key, sort_key()).withColumn(part, place(key))
            .withColumn("size", text_size() + 1)
            .withColumn("shard", F.floor(F.col(f"{part}.part") / pieces).cast("int"))
            .withColumn("slot", F.col(f"{part}.before") + F.row_number().over(order) - 1)
            .drop(key, part))
