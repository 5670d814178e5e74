"""Packing documents into as few sequences as possible, with a proof of how close each packing is.

Pieces are dealt to groups, and each group is packed by best-fit decreasing. Dual-feasible functions
bound from below how many sequences any packing of the group needs. A group that meets its bound is
done; the others give up their unfilled sequences, exchange those documents and pack again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import stored
from lakeshore.llm.text_arrays import slices
from lakeshore.llm.token_ids import ended_ids

#: Pieces of a group, on average.
GROUP = 8192


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, id_bytes: int = 0) -> DataFrame:
    """Each document's ids, ended by ``end_id``, in pieces (doc_id, piece, start, length, ids_crc32).

    Only documents of more than ``capacity`` ids are cut; their first piece takes the remainder and
    all others are full. A null text is empty and has its end id alone. With ``id_bytes`` (2 or 4) the pieces
    carry their ``ids`` too, as little-endian integers of that size; an id that doesn't fit is an error."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            ids, at = ended_ids(part.column("text"), tokenizer, end_id)
            size = np.diff(at)
            pieces = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = size[row] - (pieces[row] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            data = memoryview(ids).cast("B")
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((at[row] + start).tolist(), (at[row] + end).tolist())]
            columns = {"doc_id": part.column("doc_id").take(pa.array(row)), "piece": pa.array(piece.astype(np.int32)), "start": pa.array(start),
                       "length": pa.array(end - start), "ids_crc32": pa.array(crc, pa.int64())}
            if id_bytes:
                if len(ids) and int(ids.max()) >> 8 * id_bytes:
                    raise ValueError(f"ids of this tokenizer don't fit {id_bytes} bytes")
                # The pieces stand one after another, as their ids do.
                bounds = np.append(0, np.cumsum(end - start)) * id_bytes
                columns["ids"] = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids.astype(f"<u{id_bytes}"))])
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids binary" if id_bytes else ""))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and offset, and each bin's free room."""
    bin_of, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, room = 0, []  # bit r of rooms: some bin has r free
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            free = need + (fitting & -fitting).bit_length() - 1
            b = by_room[free].pop()
            if not by_room[free]:
                rooms ^= 1 << free
        else:
            free, b = capacity, len(room)
            room.append(capacity)
        bin_of[i], offset[i] = b, capacity - free
        room[b] = free - need
        by_room[free - need].append(b)
        rooms |= 1 << (free - need)
    return bin_of, offset, np.array(room, np.int64)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound of the bins that any packing needs, by two families of dual-feasible functions.

    The first rounds items above capacity - e up to a bin and items under e down to nothing; the
    second rounds sizes down to multiples of capacity / k, which counts items over 1 / (k + 1)."""
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    n, total = np.cumsum(count), np.cumsum(count * size)
    e = np.arange(1, capacity // 2 + 1)
    first = (n[-1] - n[capacity - e]) * capacity + total[capacity - e] - total[e - 1]
    best = max(-(-int(total[-1]) // capacity), int(-(-first // capacity).max()) if len(e) else 0)
    for k in range(1, 21):
        whole = (k + 1) * size % capacity == 0
        value = np.where(whole, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int((count * value).sum()) // (k * capacity)))
    return best


def pack(pieces: DataFrame, capacity: int = 2048, group: int = GROUP) -> DataFrame:
    """Add sequence_id and offset, the place in the sequence, to rows with a length (1 to ``capacity``).

    Rows count one by one, also where they are equal. Each round packs all groups that missed their
    bound anew, in fewer groups; it ends when every group meets its bound, when one group is left, or
    when a round saves no sequence. Each round is written to the shared checkpoint folder.
    """
    schema = pieces.schema.names

    def run(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bin_of, offset, room = best_fit(lengths, capacity)
        missed = len(room) > fewest_bins(lengths, capacity)
        number = table["group"][0].as_py() << 32
        return (table.select(schema).append_column("sequence_id", pa.array(number + bin_of)).append_column("offset", pa.array(offset))
                .append_column("open", pa.array((room[bin_of] > 0) & missed)))

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    rest = stored(pieces, "pieces")
    done, n, before, turn = None, rest.count(), None, 0
    while True:
        groups = max(1, n // group)
        dealt = rest.withColumn("group", F.lit(turn << 24) + F.pmod(F.xxhash64(F.lit(turn), F.monotonically_increasing_id()), F.lit(groups)))
        packed = stored(dealt.groupBy("group").applyInArrow(run, types + ", sequence_id long, offset long, open boolean"), "packed")
        n, bins = packed.where("open").agg(F.count("*"), F.count_distinct("sequence_id")).first()
        if groups == 1 or not n or before == bins:
            packed = packed.drop("open")
            return done.unionByName(packed) if done is not None else packed
        closed = packed.where("not open").drop("open")
        done = closed if done is None else done.unionByName(closed)
        rest, before, turn = packed.where("open").select(*schema), bins, turn + 1


def whole_sequences(packed: DataFrame) -> DataFrame:
    """From packed pieces that carry their ids one row for each sequence, ready for training.

    ``ids`` are those of all its pieces in order; ``doc_ids`` and ``lengths`` tell which document each stretch
    comes from. A sequence has no more pieces than tokens, so none is large."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    joined = F.reduce("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), pieces.alias("pieces")).select(
        "sequence_id", "n_tokens", F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.length").alias("lengths"), joined.alias("ids"))
