"""File layout jobs: per-file statistics, file skipping, compaction, Z-order, clustering, Bloom filters.

Rewrites read one set of files and write another; none changes the bag of rows. Statistics are a
side table keyed by full file path (``_stats`` under the table root), so a reader can decide which
files to open before opening any.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.relational import typed_value
from lakeshore.sources import tables
from lakeshore.sources.writes import spread as spread_rows

STATS_DIR = "_stats"
BROADCAST_PARTITIONS = 1_000_000
CLUSTER_KEYS_PROPERTY = "lakeshore.clustering.keys"
MIN, MAX, NULLS = "min__", "max__", "nulls__"


# --------------------------------------------------------------------------- statistics

def indexed_columns(schema: T.StructType, n: int = 32) -> list[str]:
    """The first ``n`` columns in schema order that have an order (statistics need min and max)."""
    usable = [f.name for f in schema.fields
              if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))]
    return usable[:n]


def file_stats_wide(df: DataFrame, n: int = 32) -> DataFrame:
    """One row per data file: row count and typed min, max and null count per indexed column.

    ``df`` must read files directly (it uses ``_metadata.file_path``). The aggregate is partial per
    task, so each task ships one row per file it read.

    Texts have no fixed size, and for their minimum alone Spark would sort all rows of a task by file. Beside a
    collected value (here the file's size) it keeps one buffer per file instead, however many rows a file has.
    """
    cols = indexed_columns(df.schema, n)
    aggs = [F.count(F.lit(1)).alias("num_records"), F.collect_set("_metadata.file_size").alias("_sizes")]
    for c in cols:
        aggs += [F.min(c).alias(MIN + c), F.max(c).alias(MAX + c),
                 F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(NULLS + c)]
    stats = df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(*aggs)
    return stats.where(F.size("_sizes") > 0).drop("_sizes")


def _as_text(col: Column, dtype: T.DataType, session_tz: str) -> Column:
    """A value as text; timestamps rendered in UTC whatever the session time zone."""
    if isinstance(dtype, T.TimestampType):
        return F.to_utc_timestamp(col, session_tz).cast("string")
    return col.cast("string")


def stats_long(wide: DataFrame) -> DataFrame:
    """Statistics as one row per file and column, values as text (timestamps in UTC)."""
    cols = [c[len(MIN):] for c in wide.columns if c.startswith(MIN)]
    tz = wide.sparkSession.conf.get("spark.sql.session.timeZone")
    types = {f.name: f.dataType for f in wide.schema.fields}
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 _as_text(F.col(MIN + c), types[MIN + c], tz).alias("min_value"),
                                 _as_text(F.col(MAX + c), types[MAX + c], tz).alias("max_value"),
                                 F.col(NULLS + c).cast("bigint").alias("null_count")) for c in cols])
    return (wide.select("file_path", "num_records", F.explode(entries).alias("_s"))
            .select("file_path", "_s.column_name", "num_records", "_s.min_value", "_s.max_value", "_s.null_count"))


def collect_file_stats(spark: SparkSession, root: str, n: int = 32) -> DataFrame:
    """Add statistics of the live files that have none to the ``_stats`` side table of ``root``."""
    live = tables.live_listing(spark, root)
    if has_stats(spark, root):
        known = read_stats(spark, root).select(tables.plain_path(F.col("file_path")).alias("file_path"))
        live = live.join(known, "file_path", "left_anti")
    new = [r.file_path for r in live.select("file_path").collect()]
    if new:
        file_stats_wide(tables.read_files(spark, root, new), n).write.mode("append").parquet(f"{root.rstrip('/')}/{STATS_DIR}")
    return read_stats(spark, root)


def has_stats(spark: SparkSession, root: str) -> bool:
    from lakeshore.sources.catalog import location_has_data

    return location_has_data(spark, f"{root.rstrip('/')}/{STATS_DIR}")


def read_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of the live files of ``root`` (rows of replaced files left out)."""
    stats = spark.read.parquet(f"{root.rstrip('/')}/{STATS_DIR}")
    return tables.without_removed(spark, root, stats)


def may_match(schema: T.StructType, conditions: Iterable[Sequence]) -> Column:
    """Over a wide statistics row: false only when the file cannot hold a matching row."""
    fields = {f.name: f.dataType for f in schema.fields}
    result = F.lit(True)
    for column, op, value in conditions:
        if MIN + column not in fields:
            continue
        dtype = fields[MIN + column]
        lo, hi = F.col(MIN + column), F.col(MAX + column)
        op = op.strip().lower()
        if op in ("in", "not in"):
            values = [F.lit(typed_value(v, dtype)).cast(dtype) for v in value]
            cond = F.lit(True) if op == "not in" else F.lit(False)
            for v in ([] if op == "not in" else values):
                cond = cond | ((lo <= v) & (hi >= v))
        else:
            v = F.lit(typed_value(value, dtype)).cast(dtype)
            cond = {"=": (lo <= v) & (hi >= v), "!=": ~((lo == v) & (hi == v)), "<": lo < v, "<=": lo <= v,
                    ">": hi > v, ">=": hi >= v}[op]
        all_null = F.col(NULLS + column) == F.col("num_records")
        result = result & F.when(all_null, F.lit(False)).otherwise(F.coalesce(cond, F.lit(True)))
    return result


@dataclass
class SkipReport:
    rows: DataFrame
    files_opened: int
    files_skipped: int


def skip_files(spark: SparkSession, root: str, conditions: Sequence[Sequence]) -> SkipReport:
    """Answer a filter while opening only files whose statistics allow a match.

    Files without statistics are always read. Spark compares files with statistics; only the names of the files
    to open come to the driver. The filter is applied again to the rows.
    """
    from lakeshore.operators.relational import filter_tuples

    live, stats = tables.live_listing(spark, root), read_stats(spark, root)
    ruled_out = stats.where(~may_match(stats.schema, conditions)).select(tables.plain_path(F.col("file_path")).alias("file_path"))
    opened = [r.file_path for r in live.join(ruled_out, "file_path", "left_anti").select("file_path").collect()]
    return SkipReport(filter_tuples(tables.read_files(spark, root, opened), conditions), len(opened), live.count() - len(opened))


def aggregate_from_stats(stats: DataFrame, column: str) -> DataFrame:
    """Row count, least and greatest value of ``column`` from statistics alone."""
    return stats.agg(F.sum("num_records").cast("bigint").alias("rows"),
                     F.min(MIN + column).alias(f"min_{column}"), F.max(MAX + column).alias(f"max_{column}"))


# --------------------------------------------------------------------------- compaction

@dataclass
class CompactReport:
    files_before: int
    files_after: int
    files_rewritten: int


def _file_inventory(spark: SparkSession, root: str, partition_by: Sequence[str], text: Sequence[str] = ()) -> DataFrame:
    rows = tables.read_live(spark, root, text)
    return (rows.select(*partition_by, F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_size").alias("file_size"))
            .groupBy("file_path", *partition_by)
            .agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("file_size")))


def _sized_write(rows: DataFrame, path: str, partition_by: Sequence[str], target_bytes: int,
                 bytes_per_row: float | None, spread: DataFrame | None, mode: str, **options: str) -> None:
    """Write ``rows`` so that each file holds about ``target_bytes``.

    Rows of one partition are kept together in one task (files of one task fill up to the row cap
    one after another); partitions larger than eight target files are spread over several tasks by
    a hash bucket so that no single task carries a hot partition alone.
    """
    if spread is not None:
        # one row per partition: broadcast while the partition count is bounded, else a shuffle join
        side = F.broadcast(spread) if spread.count() <= BROADCAST_PARTITIONS else spread
        rows = rows.join(side, [rows[c].eqNullSafe(spread[c]) for c in partition_by], "left") \
            .select(*[rows[c] for c in rows.columns], spread["_nb"])
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns if c != "_nb"]), F.coalesce(F.col("_nb"), F.lit(1)))
        rows = rows.withColumn("_b", bucket).repartition(*partition_by, "_b").drop("_b", "_nb")
    elif partition_by:
        rows = spread_rows(rows, partition_by)
    writer = rows.write.mode(mode).options(**options)
    if bytes_per_row:
        writer = writer.option("maxRecordsPerFile", str(max(1, int(target_bytes / bytes_per_row))))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def compact(spark: SparkSession, root: str, target_root: str, partition_by: Sequence[str] = (),
            target_bytes: int = 20 * 1024 * 1024) -> CompactReport:
    """Rewrite the live files of ``root`` into ``target_root`` as files near ``target_bytes``.

    The input is never overwritten; statistics are rebuilt for the new files.
    """
    inventory = _file_inventory(spark, root, partition_by, text=partition_by).cache()
    totals = inventory.agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"),
                           F.sum("file_size").alias("bytes")).first()
    bytes_per_row = (totals.bytes or 0) / max(totals.rows or 1, 1)
    spread = None
    if partition_by:
        per_part = inventory.groupBy(*partition_by).agg(F.sum("file_size").alias("_bytes"))
        spread = per_part.select(*partition_by, F.greatest(F.lit(1), F.ceil(
            F.col("_bytes") / F.lit(target_bytes * 8.0))).cast("int").alias("_nb"))
    from lakeshore.operators.softdelete import read_visible

    # Marked rows are left out, so soft deletes stay deleted once their files are rewritten.
    _sized_write(read_visible(spark, root, text=partition_by), target_root, partition_by, target_bytes, bytes_per_row, spread, "errorifexists")
    if partition_by:
        tables.declare_schema(spark, target_root, tables.table_schema(spark, root))
    inventory.unpersist()
    merge_leftovers(spark, target_root, partition_by, target_bytes)
    after = tables.live_listing(spark, target_root).count()
    collect_file_stats(spark, target_root)
    return CompactReport(totals.files, after, totals.files)


def merge_leftovers(spark: SparkSession, root: str, partition_by: Sequence[str], target_bytes: int) -> int:
    """Merge small files until in every partition the two smallest files together exceed the target.

    Files up to half the target are ordered by size, and each gets a bin number from the bytes before
    it; a bin ends up at the target at most. A last small file joins the next larger one if both fit.
    All bins are written at once, so the number of small files halves at least with each round.
    Returns the rounds run.
    """
    from pyspark.sql import Window

    rounds, half = 0, target_bytes // 2
    size = F.col("file_size")
    while True:
        whole = Window.partitionBy(*partition_by)
        order = whole.orderBy("file_size", "file_path")
        before = F.sum("file_size").over(order) - size
        fits_pair = F.sum(F.when(F.col("_n") <= 2, size)).over(whole) <= target_bytes
        ranked = (file_listing(spark, root, partition_by).withColumn("_n", F.row_number().over(order))
                  .withColumn("_before", before).withColumn("_small", F.count_if(size <= half).over(whole))
                  .withColumn("_pair", fits_pair))
        number = (F.when((F.col("_small") < 2) & F.col("_pair") & (F.col("_n") <= 2), F.lit(0))
                  .when((F.col("_small") >= 2) & (size <= half), F.floor(F.greatest(F.col("_before") - 1, F.lit(0)) / F.lit(max(half, 1)))))
        binned = ranked.withColumn("_bin", number).where("_bin is not null")
        binned = binned.withColumn("_files", F.count("*").over(Window.partitionBy(*partition_by, "_bin"))).where("_files > 1")
        numbers: dict[tuple, int] = {}  # one task, and so one file, for each bin
        picked = [(path, numbers.setdefault(tuple(of), len(numbers))) for path, *of in
                  binned.select("file_path", *partition_by, "_bin").collect()]
        if not picked:
            return rounds
        files = [f for f, _ in picked]
        bins = spark.createDataFrame(picked, "_file string, _bin int")
        found = tables.read_files(spark, root, files, text=partition_by)
        rows = found.select("*", tables.plain_path(F.col("_metadata.file_path")).alias("_of"))
        rows = rows.join(F.broadcast(bins) if len(picked) <= BROADCAST_PARTITIONS else bins, F.col("_of") == F.col("_file"))
        rewrite = tables.begin_rewrite(spark, root)
        writer = rows.repartitionById(len(numbers), F.col("_bin")).select(*found.columns).write.mode("append")
        writer.options(**tables.rewrite_options(rewrite)).partitionBy(*partition_by).parquet(root)
        tables.finish_rewrite(spark, root, rewrite, files)
        rounds += 1


def compact_selected(spark: SparkSession, root: str, partition_by: Sequence[str],
                     threshold_bytes: int = 1024 * 1024, where: Column | None = None,
                     target_bytes: int = 20 * 1024 * 1024) -> CompactReport:
    """Compact in place only files below ``threshold_bytes`` in partitions selected by ``where``.

    The selected files' rows go to new, larger files, which replace the old ones in one last step; a stop
    before it changes nothing. Every other file keeps its path and bytes.
    """
    from lakeshore.operators.softdelete import POSITION, read_marks

    picked = _file_inventory(spark, root, partition_by).where(F.col("file_size") < F.lit(threshold_bytes))
    if where is not None:
        picked = picked.where(where)
    chosen = picked.select(tables.plain_path(F.col("file_path")).alias("file_path"), "rows", "file_size").collect()
    before = tables.live_listing(spark, root).count()
    if not chosen:
        return CompactReport(before, before, 0)
    files = [r.file_path for r in chosen]
    found = tables.read_files(spark, root, files, text=partition_by)
    rows = (found.select("*", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index"))
            .join(read_marks(spark, root), POSITION, "left_anti").select(*found.columns))
    rewrite = tables.begin_rewrite(spark, root)
    bytes_per_row = sum(r.file_size for r in chosen) / max(sum(r.rows for r in chosen), 1)
    _sized_write(rows, root, partition_by, target_bytes, bytes_per_row, None, "append", **tables.rewrite_options(rewrite))
    tables.finish_rewrite(spark, root, rewrite, files)
    if has_stats(spark, root):
        collect_file_stats(spark, root)
    return CompactReport(before, tables.live_listing(spark, root).count(), len(files))


def file_listing(spark: SparkSession, root: str, partition_by: Sequence[str]) -> DataFrame:
    """Live data files with their sizes and partition values, from a storage listing (no file is opened)."""
    cols = [F.nullif(tables.plain_path(F.regexp_extract("file_path", f"/{c}=([^/]*)/", 1)), F.lit("__HIVE_DEFAULT_PARTITION__")).alias(c)
            for c in partition_by]
    return tables.live_listing(spark, root).select("file_path", "file_size", *cols)


def small_file_partitions(spark: SparkSession, root: str, partition_by: Sequence[str], target_bytes: int,
                          min_small_files: int) -> DataFrame:
    """Partitions holding at least ``min_small_files`` live files below ``target_bytes``."""
    inv = file_listing(spark, root, partition_by)
    return (inv.where(F.col("file_size") < F.lit(target_bytes)).groupBy(*partition_by)
            .agg(F.count(F.lit(1)).alias("small_files")).where(F.col("small_files") >= min_small_files))


# --------------------------------------------------------------------------- Z-order and clustering

def interleave(values: Sequence[Column], width: int) -> Column:
    """Z-order value of non-negative integers below ``2**width``; the first one's bits are the highest."""
    n = len(values)
    if width <= 0 or n * width > 63:
        raise ValueError(f"{n} columns of {width} bits don't fit 63 bits")
    z = F.lit(0).cast("long")
    for i in range(width):
        for j, value in enumerate(values):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(value.cast("long"), i).bitwiseAND(F.lit(1)), n * i + n - 1 - j))
    return z


def zorder_bins(df: DataFrame, a: str, b: str, width: int = 9, bins: int = 10) -> DataFrame:
    """Add ``z_value`` and ``zbin``: equal-width, right-closed bins of z, occupied bins numbered 1, 2, ...

    Range checks, bounds and the set of occupied bins (at most ``bins`` values) are small
    aggregates; the numbering itself is a literal map, so no global window or sort is needed.
    """
    if 2 * width > 63 or width <= 0:
        raise ValueError("2 * width must not exceed 63")
    limit = 1 << width
    out_of_range = df.where((F.col(a) < 0) | (F.col(a) >= limit) | (F.col(b) < 0) | (F.col(b) >= limit)).limit(1)
    if out_of_range.collect():
        raise ValueError(f"values must lie in [0, 2**{width})")
    with_z = df.withColumn("z_value", interleave([F.col(a), F.col(b)], width))
    bounds = with_z.agg(F.min("z_value").alias("lo"), F.max("z_value").alias("hi")).first()
    if bounds.lo is None:
        return with_z.withColumn("zbin", F.lit(None).cast("int"))
    lo, hi = int(bounds.lo), int(bounds.hi)
    if hi == lo:
        return with_z.withColumn("zbin", F.lit(1))
    span = hi - lo
    # bin k holds (lo + (k-1)s, lo + ks] with s = span / bins: k = ceil(bins * (z - lo) / span), at least 1
    num = (F.col("z_value").cast("decimal(38,0)") - F.lit(lo)) * F.lit(bins)
    up = F.call_function("div", num + F.lit(span - 1), F.lit(span).cast("decimal(38,0)"))  # division rounded up, in whole numbers
    k = F.greatest(F.lit(1), up.cast("int"))
    raw = with_z.withColumn("_k", k)
    occupied = sorted(r._k for r in raw.select("_k").distinct().collect())
    dense = F.create_map(*[x for i, kk in enumerate(occupied, 1) for x in (F.lit(kk), F.lit(i))])
    return raw.withColumn("zbin", dense[F.col("_k")].cast("int")).drop("_k")


def as_number(df: DataFrame, column: str) -> Column:
    """The column as a double in the same order; texts count by their first six bytes."""
    kind = df.schema[column].dataType.typeName()
    value = F.col(f"`{column}`")
    if kind in ("string", "varchar", "char", "binary"):
        value = F.conv(F.rpad(F.hex(F.substring(value.cast("binary"), 1, 6)), 12, "0"), 16, 10)
    elif kind == "date":
        value = F.unix_date(value)
    return value.cast("double")


def zorder_rewrite(spark: SparkSession, df: DataFrame, columns: Sequence[str], target: str,
                   files: int, buckets: int = 256) -> None:
    """Rewrite so rows close on all ``columns`` (numbers, texts, dates or times) share files.

    Each column is cut into ``buckets`` approximate quantiles (a distributed sketch, not a sort), fewer
    where many columns share the 63 bits; the bucket numbers are bit-interleaved and the rows are
    range-partitioned on that value. Nulls have a bucket of their own.
    """
    from pyspark.ml.feature import QuantileDiscretizer

    if not columns:
        raise ValueError("Z-order needs a column")
    width = min(max(1, math.ceil(math.log2(buckets))) + 1, 63 // len(columns))
    buckets = min(buckets, (1 << width) - 1)
    numbers, ranks = [f"_d_{i}" for i in range(len(columns))], [f"_q_{i}" for i in range(len(columns))]
    cast_in = df.select("*", *[as_number(df, c).alias(n) for c, n in zip(columns, numbers)])
    disc = QuantileDiscretizer(numBuckets=buckets, inputCols=numbers, outputCols=ranks, handleInvalid="keep", relativeError=0.001)
    z = interleave([F.col(r) for r in ranks], width)
    ordered = (disc.fit(cast_in).transform(cast_in).withColumn("_z", z)
               .repartitionByRange(files, "_z", F.xxhash64(*df.columns)).sortWithinPartitions("_z").select(*df.columns))
    ordered.write.mode("errorifexists").parquet(target)


def files_touching(stats: DataFrame, point: dict) -> int:
    """Number of files whose min/max ranges admit every ``column = value`` of ``point``."""
    cond = F.lit(True)
    for c, v in point.items():
        cond = cond & (F.col(MIN + c) <= F.lit(v)) & (F.col(MAX + c) >= F.lit(v))
    return stats.where(cond).count()


def cluster_table(spark: SparkSession, rows: DataFrame, name: str, location: str, keys: Sequence[str],
                  rows_per_file: int = 1_000_000) -> None:
    """(Re)cluster table ``name`` on ``keys`` into ``location`` and record the keys as a property.

    Range partitioning on the keys gives files with non-overlapping key ranges; an empty key list
    drops the clustering (rows are written as they come) and removes the property.
    """
    from lakeshore.sources import catalog

    n = max(1, math.ceil(rows.count() / rows_per_file))
    out = rows.repartitionByRange(n, *keys, F.xxhash64(*rows.columns)).sortWithinPartitions(*keys) if keys else rows
    exists = catalog.table_exists(spark, name)
    if exists:
        catalog.repoint(spark, name, out, location)
    else:
        catalog.save_as_table(out, name, location)
    if keys:
        catalog.set_properties(spark, name, {CLUSTER_KEYS_PROPERTY: json.dumps(list(keys))})
    elif exists:
        catalog.unset_properties(spark, name, [CLUSTER_KEYS_PROPERTY])


def clustering_keys(spark: SparkSession, name: str) -> list[str]:
    from lakeshore.sources import catalog

    return json.loads(catalog.table_properties(spark, name).get(CLUSTER_KEYS_PROPERTY, "[]"))


def overlaps(stats: DataFrame, key: str) -> DataFrame:
    """For each file of a statistics table, how many other files share part of its range of ``key``.

    A file overlaps all files that begin before it ends, but for those that ended before it begins; both are
    running counts along the sorted ends of all ranges."""
    from pyspark.sql import Window

    ends = stats.where(F.col(MIN + key).isNotNull()).select("file_path", F.explode(F.array(
        F.struct(F.col(MIN + key).alias("at"), F.lit(0).alias("end")), F.struct(F.col(MAX + key).alias("at"), F.lit(1).alias("end")))).alias("_e"))
    # Two short rows for each file: one task can sort them.
    along = Window.partitionBy(F.lit(0)).orderBy("_e.at", "_e.end").rowsBetween(Window.unboundedPreceding, 0)
    begun, ended = F.sum(1 - F.col("_e.end")).over(along), F.sum(F.col("_e.end")).over(along)
    # Files that begin where others begin come in any order, so each takes the count at its own end.
    counted = ends.select("file_path", "_e.end", begun.alias("_begun"), ended.alias("_ended"))
    return counted.groupBy("file_path").agg(
        (F.max(F.when(F.col("end") == 1, F.col("_begun"))) - F.max(F.when(F.col("end") == 0, F.col("_ended"))) - 1).alias("overlaps"))


def recluster(spark: SparkSession, root: str, keys: Sequence[str], allowed: int = 4, target_bytes: int = 128 << 20) -> CompactReport:
    """Sort the files again whose ranges of the first key overlap more than ``allowed`` others, and no other file.

    After an append to a clustered table these are the new files, which reach across many old ones. They become
    files with narrow ranges in one last step; a stop before it changes nothing."""
    from lakeshore.operators.softdelete import POSITION, read_marks

    before = tables.live_listing(spark, root)
    wide = overlaps(collect_file_stats(spark, root), keys[0]).where(F.col("overlaps") > allowed)
    picked = before.join(wide.select(tables.plain_path(F.col("file_path")).alias("file_path")), "file_path", "left_semi").collect()
    n = before.count()
    if not picked:
        return CompactReport(n, n, 0)
    files = [r.file_path for r in picked]
    parts = tables.partition_columns(spark, root)
    found = tables.read_files(spark, root, files, text=parts)
    rows = found.select("*", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index"))
    rows = rows.join(read_marks(spark, root), POSITION, "left_anti").select(*found.columns)
    # No fewer files than before: each new one then covers a narrow range.
    count = max(len(files), math.ceil(sum(r.file_size for r in picked) / target_bytes))
    rewrite = tables.begin_rewrite(spark, root)
    (rows.repartitionByRange(count, *parts, *keys, F.xxhash64(*found.columns)).sortWithinPartitions(*parts, *keys)
     .write.mode("append").options(**tables.rewrite_options(rewrite)).partitionBy(*parts).parquet(root))
    tables.finish_rewrite(spark, root, rewrite, files)
    collect_file_stats(spark, root)
    return CompactReport(n, tables.live_listing(spark, root).count(), len(files))


# --------------------------------------------------------------------------- Bloom filters

def bloom_indexed_write(df: DataFrame, path: str, column: str, fpp: float = 0.05, headroom: float = 1.25) -> int:
    """Write with a Parquet Bloom filter on ``column`` sized for ``headroom`` x its distinct values.

    Dictionary encoding is turned off for that column only: the Parquet writer skips the Bloom
    filter of a column chunk that it could encode entirely as a dictionary.
    """
    distinct = df.agg(F.countDistinct(column)).first()[0] or 0
    expected = max(1, math.ceil(headroom * distinct))
    (df.write.mode("errorifexists")
     .option(f"parquet.enable.dictionary#{column}", "false")
     .option(f"parquet.bloom.filter.enabled#{column}", "true")
     .option(f"parquet.bloom.filter.expected.ndv#{column}", str(expected))
     .option(f"parquet.bloom.filter.fpp#{column}", str(fpp))
     .parquet(path))
    return expected


def append_with_auto_compact(spark: SparkSession, rows: DataFrame, root: str, partition_by: Sequence[str],
                             target_bytes: int = 24 * 1024 * 1024, min_small_files: int = 50) -> int:
    """Append rows sized for ``target_bytes`` per file, then compact partitions full of small files.

    Returns the number of partitions compacted after this append.
    """
    _sized_write(rows, root, partition_by, target_bytes, None, None, "append")
    crowded = small_file_partitions(spark, root, partition_by, target_bytes, min_small_files)
    values = crowded.select(*partition_by).collect()
    if not values:
        return 0
    cond = F.lit(False)
    for v in values:
        one = F.lit(True)
        for c in partition_by:
            one = one & F.col(c).eqNullSafe(F.lit(v[c]))
        cond = cond | one
    compact_selected(spark, root, partition_by, threshold_bytes=target_bytes, where=cond, target_bytes=target_bytes)
    return len(values)
