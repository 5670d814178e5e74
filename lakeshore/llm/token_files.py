"""Token files: ids in document order under a canonical Huffman code.

Code lengths come from the exact counts of all ids and are limited, so one table lookup decodes a
symbol. Each document is encoded where it was tokenized, and only its bits move to their place. They are
written in blocks of whole documents. A block can be read alone, and the bit offset of every CHECKPOINT-th
id of a document is kept, so all stretches of a block are decoded side by side. The container is Parquet:
writes commit whole, and any storage that Spark reads will do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tables import stored
from lakeshore.llm.text_arrays import slices
from lakeshore.llm.token_ids import ended_ids

#: Ids between two bit offsets, and ids after which a block is closed.
CHECKPOINT, BLOCK = 256, 1 << 18
#: Stands for a missing doc_id in the files.
NO_ID = -(1 << 63)
BLOCKS = "part int, before long, n_ids long, doc_ids binary, lengths binary, offsets binary, bits binary"


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, ids): each whole text's ids and the end id as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can read. A null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, at = ended_ids(part.column("text"), tokenizer, end_id)
                runs = pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs], names=["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary")


def id_counts(tokens: DataFrame) -> DataFrame:
    """(id, n) over all documents; a task sends one row for each id it has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                n = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                n[: len(total)] += total
                total = n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    return tokens.mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def longest_code(ids: int) -> int:
    """The limit of code lengths in bits: 16, or more where there are too many ids to code them well."""
    longest = max(16, math.ceil(math.log2(max(ids, 1))) + 2)
    if longest > 25:
        raise ValueError(f"{ids} different ids are more than a vocabulary of 8 million")
    return longest


def code_lengths(counts: np.ndarray, longest: int = 16) -> np.ndarray:
    """Lengths of the best prefix code whose codes have at most ``longest`` bits (package-merge)."""
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} ids need codes of more than {longest} bits")
    if n <= 1:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    single = counts[order].astype(np.int64)
    leaves, weight = [], single
    for _ in range(longest - 1):
        pairs = weight[: len(weight) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        rank = np.argsort(both, kind="stable")
        leaves.append(rank < n)
        weight = both[rank]
    length, take = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(leaves):
        here = int(leaf[:take].sum())
        length[:here] += 1
        take = 2 * (take - here)
    length[:take] += 1
    out = np.empty(n, np.int64)
    out[order] = length
    return out


class Code:
    """Canonical code: codes in order of length, then id, so ids and lengths are all there is to keep."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.longest = longest = longest_code(len(ids))
        ids, lengths = ids[order].astype(np.uint32), lengths[order].astype(np.uint64)
        span = np.uint64(1) << (np.uint64(longest) - lengths)
        first = np.cumsum(span) - span
        size = int(ids.max()) + 1 if len(ids) else 0
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.uint8)
        self.code[ids], self.length[ids] = first << np.uint64(64 - longest), lengths
        self.symbol, self.step = np.zeros(1 << longest, np.uint32), np.ones(1 << longest, np.uint8)
        used = int(span.sum())
        self.symbol[:used], self.step[:used] = np.repeat(ids, span.astype(np.int64)), np.repeat(lengths.astype(np.uint8), span.astype(np.int64))

    def encode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bits of documents as bytes, where each document starts in them (plus the end), and the bit place
        of each id. ``first`` tells where each document's ids start, plus the end; none is empty."""
        ends = np.cumsum(self.length[ids], dtype=np.int64)
        at = ends - self.length[ids]
        begin = at[first[:-1]]
        size = np.diff(np.append(begin, ends[-1:])) + 7 >> 3
        byte = np.concatenate([[0], np.cumsum(size)])
        at += np.repeat(byte[:-1] * 8 - begin, np.diff(first))
        # No two codes start more than 32 bits apart, so every word of 32 bits has one.
        sums = np.add.reduceat(self.code[ids] >> (at & 31).astype(np.uint64), np.flatnonzero(np.diff(at >> 5, prepend=-1))) if len(ids) else np.zeros(0, np.uint64)
        out = np.zeros(len(sums) + 1, np.uint64)
        out[:-1] = sums >> np.uint64(32)
        out[1:] |= sums & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").view(np.uint8)[: byte[-1]], byte, at

    def decode(self, bits: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The ids of a block's documents; all stretches at once, one table lookup for each id."""
        bits = np.append(bits, np.zeros(4, np.uint8)).astype(np.uint32)
        window = bits[:-3] << 24 | bits[1:-2] << 16 | bits[2:-1] << 8 | bits[3:]
        stretches = -(-lengths // CHECKPOINT)
        size = np.full(len(offsets), CHECKPOINT)
        size[np.cumsum(stretches) - 1] = lengths - (stretches - 1) * CHECKPOINT
        out, at = np.zeros((len(offsets), size.max(initial=0)), np.uint32), offsets.copy()
        mask, spare = np.uint32((1 << self.longest) - 1), 32 - self.longest
        for i in range(out.shape[1]):
            here = window[np.minimum(at >> 3, len(window) - 1)] >> (spare - (at & 7)).astype(np.uint32) & mask
            out[:, i] = self.symbol[here]
            at += self.step[here]
        return out[np.arange(out.shape[1]) < size[:, None]]


def encoded(tokens: DataFrame, code: Code) -> DataFrame:
    """Each document's bits, the places of its checkpoints in them, and its number of ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids", 1 << 22):
                runs = part.column("ids")
                length = pc.binary_length(runs).to_numpy().astype(np.int64) // 4
                first = np.concatenate([[0], np.cumsum(length)])
                ids = np.frombuffer(b"".join(x.as_buffer() for x in runs), "<u4")
                bits, byte, at = code.encode(ids, first)
                stretches = -(-length // CHECKPOINT)
                start = np.concatenate([[0], np.cumsum(stretches)])
                within = np.arange(start[-1]) - np.repeat(start[:-1], stretches)
                marks = at[np.repeat(first[:-1], stretches) + within * CHECKPOINT] - np.repeat(byte[:-1] * 8, stretches)
                columns = [pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(to.astype(np.int32)), pa.py_buffer(data)])
                           for to, data in ((start * 8, marks.astype("<i8")), (byte, np.ascontiguousarray(bits)))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(length), *columns], names=["doc_id", "n", "offsets", "bits"])

    return tokens.mapInArrow(run, "doc_id long, n long, offsets binary, bits binary")


def gather_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From encoded documents in (part, doc_id) order the blocks, each with the ids that its part has before it."""
    held: list[tuple] = []
    part, before, size = None, 0, 0

    def closed() -> pa.RecordBatch:
        docs, lengths, offsets, bits = zip(*held)
        start = np.cumsum([0, *map(len, bits[:-1])]) * 8
        marks = np.concatenate([np.frombuffer(o, "<i8") + s for o, s in zip(offsets, start)])
        row = [part, before, size, np.array(docs, "<i8").tobytes(), np.array(lengths, "<i8").tobytes(), marks.astype("<i8").tobytes(), b"".join(bits)]
        kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=["part", "before", "n_ids", "doc_ids", "lengths", "offsets", "bits"])

    for batch in batches:
        for p, *document in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "n", "offsets", "bits"))):
            if held and (size >= BLOCK or p != part):
                yield closed()
                held, size, before = [], 0, before + size if p == part else 0
            part = p
            held.append(tuple(document))
            size += document[1]
    if held:
        yield closed()


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write (doc_id, ids) in ascending doc_id order: ``path``/blocks and the code in ``path``/code.

    Rows without a doc_id come first; rows that share one stand next to each other. Bounds between
    parts are percentiles of doc_id; only those and the counts of ids reach the driver."""
    spark = tokens.sparkSession
    tokens = tokens.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    counts = np.array(sorted(map(tuple, id_counts(tokens).collect())), np.int64).reshape(-1, 2)
    lengths = code_lengths(counts[:, 1], longest_code(len(counts)))
    spark.createDataFrame(pa.table({"id": counts[:, 0], "length": lengths})).coalesce(1).write.parquet(f"{path}/code")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)]) if parts > 1 else F.array(F.lit(0.5))
    bounds = sorted(set(tokens.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or []))
    part = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda b: b < F.col("doc_id")))
    (encoded(tokens, Code(counts[:, 0], lengths)).withColumn("part", part).repartitionById(len(bounds) + 1, F.col("part"))
     .sortWithinPartitions("doc_id", "bits").mapInArrow(gather_blocks, BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document: start counts the ids of all documents before it."""
    table = spark.read.parquet(f"{path}/code").toArrow()
    code = Code(table["id"].to_numpy(), table["length"].to_numpy())
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = sorted(map(tuple, blocks.groupBy("part").agg(F.sum("n_ids")).collect()))  # a row for each part, not for each block
    starts = {part: sum(n for _, n in sizes[:i]) for i, (part, _) in enumerate(sizes)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], "<i8")
                ids = code.decode(np.frombuffer(row["bits"], np.uint8), np.frombuffer(row["offsets"], "<i8"), lengths).astype("<u4")
                ends = np.concatenate([[0], np.cumsum(lengths)])
                runs = pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(starts[row["part"]] + row["before"] + ends[:-1]), runs], names=["doc_id", "start", "ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, ids binary").withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def token_round_trip(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> DataFrame:
    """Tokenize, write the token files under ``path`` and read them back."""
    write_token_files(stored(tokenized(docs, tokenizer, end_id), "tokens", compression="zstd"), path)
    return read_token_files(docs.sparkSession, path)
