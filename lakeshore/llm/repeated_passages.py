"""Removing passages that an earlier document already holds, from a graph of word k-mers.

Each run of k words is an edge between its first and its last k - 1 words. An edge that occurs in
several documents is repeated; repeated edges that follow each other without a branch form one path.
Edges are grouped by their smallest inner word sequence (minimizer), so that neighbours meet in the
same task and travel as one path piece instead of one row each. Pieces that share a node in the
document and in the source document are then compacted into long spans, and a span is kept only
where document and source coordinates advance together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.tables import added, free_name, text_size, without
from lakeshore.llm.text_arrays import range_hashes, slices, split_words, text_bytes, window_hashes, with_columns

#: Words of the inner sequence that decides where an edge is compared.
INNER = 5
PATH = np.dtype([("doc", "i8"), ("start", "i8"), ("n", "i8"), ("source", "i8"), ("source_start", "i8")])
PATHS = "doc_id long, start long, n long, source long, source_start long"
EDGES = "bucket int, docs binary, starts binary, sizes binary, inner binary, edges binary, paths binary"


def binary_runs(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive runs of the array as binary values."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * values.dtype.itemsize
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def earliest(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each entry the place of the first entry with its key; entries are sorted by document and position."""
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    first = np.empty(len(key), np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return first


def folded(doc: np.ndarray, at: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Paths of consecutive edges whose first occurrences, in documents of smaller id, are consecutive too."""
    hit = np.flatnonzero(doc[first] < doc)
    d, a, s, b = doc[hit], at[hit], doc[first[hit]], at[first[hit]]
    new = np.ones(len(hit), bool)
    new[1:] = (d[1:] != d[:-1]) | (a[1:] != a[:-1] + 1) | (s[1:] != s[:-1]) | (b[1:] != b[:-1] + 1)
    head = np.flatnonzero(new)
    out = np.empty(len(head), PATH)
    out["doc"], out["start"], out["source"], out["source_start"] = d[head], a[head], s[head], b[head]
    out["n"] = np.diff(np.append(head, len(hit)))
    return out


def edge_pieces(k: int, buckets: int):
    """From (doc_id, text): the edges of each slice of texts, packed by bucket.

    Edges that a smaller id of the same slice has become paths at once; only the others travel, so a
    passage that very many documents hold is sent once for each slice."""
    inner = min(INNER, k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                part = part.take(np.argsort(part.column("doc_id").to_numpy(), kind="stable"))
                words = split_words(part.column("text"))
                hashes, text = range_hashes(words.data, words.start, words.end), words.text_of_word()
                edge, node = window_hashes(hashes, k), window_hashes(hashes, inner)
                if not len(edge):
                    continue
                low = node[: len(edge)].copy()
                for j in range(1, k - inner + 1):
                    np.minimum(low, node[j : j + len(edge)], out=low)
                inside = np.flatnonzero(text[: len(edge)] == text[k - 1 :])
                if not len(inside):
                    continue
                edge, low, text = edge[inside], low[inside], text[inside]
                doc, at = part.column("doc_id").to_numpy()[text], inside - words.first[text]
                first = earliest(edge, doc)
                paths = folded(doc, at, first)
                keep = doc[first] == doc
                edge, low, doc, at = edge[keep], low[keep], doc[keep], at[keep]
                new = np.ones(len(edge), bool)
                new[1:] = (low[1:] != low[:-1]) | (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
                head = np.flatnonzero(new)
                size = np.diff(np.append(head, len(edge)))
                bucket = (low[head] % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                head, size, bucket = head[order], size[order], bucket[order]
                runs = np.diff(np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)))
                ends = np.cumsum(size)
                edge = edge[np.arange(ends[-1]) + np.repeat(head - (ends - size), size)]
                per_bucket = np.add.reduceat(size, np.cumsum(runs) - runs)
                none = np.zeros(len(runs), np.int64)
                none[0] = len(paths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[np.cumsum(runs) - 1]),
                    binary_runs(doc[head], runs),
                    binary_runs(at[head].astype(np.int32), runs),
                    binary_runs(size.astype(np.int32), runs),
                    binary_runs((low[head] >> np.uint64(48)).astype(np.uint16), runs),
                    binary_runs(edge.view(np.uint8).reshape(-1, 8)[:, :6].reshape(-1), per_bucket * 6),
                    binary_runs(paths, none),
                ], names=["bucket", "docs", "starts", "sizes", "inner", "edges", "paths"])

    return run


def bucket_paths(table: pa.Table) -> pa.Table:
    """The paths of one bucket: edges compared over all slices, and those already found."""
    doc, start, size = joined(table["docs"], "i8"), joined(table["starts"], "i4").astype(np.int64), joined(table["sizes"], "i4")
    offset = np.cumsum(size) - size
    order = np.lexsort((start, doc))
    key = np.zeros((int(size.sum()), 8), np.uint8)
    key[:, :6] = joined(table["edges"], "u1").reshape(-1, 6)
    key = key.view(np.uint64).ravel() | np.repeat(joined(table["inner"], "u2").astype(np.uint64) << np.uint64(48), size)
    size, start, doc, offset = size[order], start[order], doc[order], offset[order]
    within = np.arange(len(key)) - np.repeat(np.cumsum(size) - size, size)
    key = key[np.repeat(offset, size) + within]
    doc = np.repeat(doc, size)
    found = np.concatenate([folded(doc, np.repeat(start, size) + within, earliest(key, doc)), joined(table["paths"], PATH)])
    return pa.table({name: np.ascontiguousarray(found[field]) for name, field in
                     zip(("doc_id", "start", "n", "source", "source_start"), PATH.names)})


def repeated_spans(docs: DataFrame, k: int = 13, bucket_bytes: int = 4 << 20) -> DataFrame:
    """Long spans of edges that a document of smaller id holds too.

    Returns doc_id, start (word position), n_words, source (the other document) and source_start.
    Spans of one document may overlap. Documents without an id or with fewer than ``k`` words have
    none. Edges are compared by 64 bits of hash within a bucket that the edge's inner words choose.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    size = rows.agg(F.sum(text_size())).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")) * 6, size // bucket_bytes + 1)
    paths = (rows.mapInArrow(edge_pieces(k, buckets), EDGES)
             .groupBy("bucket").applyInArrow(bucket_paths, PATHS))
    # The end node of a path is the start node of the next one, in the document and in the source.
    line = Window.partitionBy("doc_id").orderBy("source", F.col("start") - F.col("source_start"), "start")
    last = F.lag(F.struct("source", F.col("start") + F.col("n"), F.col("source_start") + F.col("n"))).over(line)
    apart = F.when(last.eqNullSafe(F.struct("source", "start", "source_start")), 0).otherwise(1)
    return (paths.withColumn("apart", apart).withColumn("path", F.sum("apart").over(line))
            .groupBy("doc_id", "path")
            .agg(F.min("start").alias("start"), (F.sum("n") + k - 1).alias("n_words"), F.min("source").alias("source"),
                 F.min("source_start").alias("source_start"))
            .drop("path"))


def cut_spans(spans_name: str):
    """Texts without the words of their spans; all other bytes stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                column, spans = part.column("text"), part.column(spans_name)
                words, (data, at) = split_words(column), text_bytes(column)
                text = words.text_of_word()
                flat = spans.flatten()
                begin = np.repeat(words.first[:-1], spans.value_lengths().fill_null(0)) + flat.field("start").to_numpy()
                change = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + flat.field("n_words").to_numpy(), -1)
                gone = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                until = np.minimum(np.append(words.start[1:], len(data))[gone], at[text[gone] + 1])
                change = np.zeros(len(data) + 1, np.int8)
                change[words.start[gone]] += 1
                change[until] -= 1
                keep = np.cumsum(change[:-1], dtype=np.int8) == 0
                ends = np.concatenate([[0], np.cumsum(keep)])[at].astype(np.int32)
                kept = pa.StringArray.from_buffers(len(part), pa.py_buffer(ends), pa.py_buffer(data[keep]))
                removed = np.bincount(text[gone], minlength=len(part))
                yield with_columns(part, [spans_name], text=pc.if_else(column.is_valid(), kept, None),
                                   n_words=pa.array(words.counts()), n_removed=pa.array(removed))

    return run


def remove_repeated_passages(docs: DataFrame, k: int = 13) -> DataFrame:
    """Cut from each text the words that a window of ``k`` words covers whose sequence also starts in
    a document with a smaller doc_id.

    Windows are judged on the texts as given. All columns stay; ``text`` loses the words (white space
    before a cut stays) and ``n_words`` (before the cut) and ``n_removed`` are added, replacing
    columns of those names. Null and empty texts, texts under ``k`` words and rows without a doc_id
    stay as they are. doc_id names one text; rows repeated whole are treated alike.
    """
    docs = without(docs, "n_words", "n_removed").withColumn("text", F.col("text").cast("string"))
    name = free_name(docs, "spans")
    spans = (repeated_spans(docs, k).groupBy(F.col("doc_id").alias(name + "_id"))
             .agg(F.collect_list(F.struct("start", "n_words")).alias(name)))
    rows = docs.join(spans, docs["doc_id"].cast("long") == spans[name + "_id"], "left").drop(name + "_id")
    return rows.mapInArrow(cut_spans(name), added(docs, n_words="long", n_removed="long"))
