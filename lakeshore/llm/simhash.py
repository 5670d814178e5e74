"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each of 64 positions: 1 if over half of the text's shingle hashes have
it set. Fingerprints are split into blocks. Two that differ in at most ``bits`` positions agree on
all other blocks, so joining on every choice of that many blocks finds every close pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.components import components
from lakeshore.llm.tables import added, free_name, stored
from lakeshore.llm.text_arrays import slices, text_bytes, with_columns

#: Shingle hashes counted at once, so that a very long text takes no more memory than many short ones.
COUNTED = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of lower-cased words; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, iter(lambda: 42, None)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED):
        ones += np.unpackbits(hashes[i : i + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, name: str, shingle: int = 3) -> DataFrame:
    """The frame with its texts' fingerprints as a (signed) long column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, at = text_bytes(part.column("text"))
                data = data.tobytes()
                found = [fingerprint(data[a:b], shingle) for a, b in zip(at, at[1:])]
                yield with_columns(part, [], **{name: pa.array(np.array(found, np.uint64).view(np.int64))})

    return docs.mapInArrow(run, added(docs, **{name: "long"}))


def block_keys(value: Column, blocks: int, bits: int) -> Column:
    """One key for each choice of ``blocks - bits`` blocks: the choice's number and the bits in it."""
    edge = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edge[i + 1]) - (1 << edge[i]) for i in chosen) for chosen in combinations(range(blocks), blocks - bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).cast("short").alias("choice"), value.bitwiseAND(F.lit(m).cast("long")).alias("block")) for i, m in enumerate(signed)])


def near_duplicates(docs: DataFrame, bits: int = 3, blocks: int = 6, shingle: int = 3) -> DataFrame:
    """For each row its doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Rows whose fingerprints differ in at most ``bits`` positions are linked; component_id is the
    smallest doc_id reachable over links. Null texts and texts without words have fingerprint 0.
    Rows of equal fingerprints are joined as one class, so a group of copies adds no pairs, and
    distinct fingerprints that all lie within three bits of each other are 128 at most. Rows without
    a doc_id get a fingerprint, and a component only if a row with a doc_id shares their fingerprint.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = stored(add_fingerprints(rows, "print", shingle).drop("text"), "fingerprints")
    classes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")).where("first is not null"), "classes")
    keyed = classes.select("print", "first", F.inline(block_keys(F.col("print"), blocks, bits)))
    other = keyed.select("choice", "block", F.col("print").alias("print_b"), F.col("first").alias("b"))
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("print_b"))) <= bits
    links = keyed.join(other, ["choice", "block"]).where((F.col("print") < F.col("print_b")) & close)
    found = components(links.select(F.col("first").alias("a"), "b"))
    classes = classes.join(found, classes["first"] == found["node"], "left").select(
        F.col("print").alias("class"), F.coalesce("component", "first").alias("component_id"))
    return prints.join(classes, prints["print"] == classes["class"], "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, bits: int = 3, shingle: int = 3) -> DataFrame:
    """The documents with one row left of each group: the one with the smallest doc_id.

    Columns stay as they are. Of rows that share a doc_id one stays; rows without a doc_id stay."""
    name = free_name(docs, "kept_id")
    kept = near_duplicates(docs, bits, shingle=shingle).where("doc_id = component_id").select(F.col("doc_id").alias(name)).distinct()
    named = docs.join(kept, docs["doc_id"].cast("long") == kept[name], "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))
