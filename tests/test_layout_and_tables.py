import collections
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeshore.operators import layout, quality, softdelete
from lakeshore.session import scratch_path
from lakeshore.sources import files, ingest, tables, writes


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_zorder_examples_and_bins(spark):
    pairs = spark.createDataFrame([(a, b) for a in range(1, 10) for b in range(1, 10)], "a long, b long")
    out = {(r.a, r.b): (r.z_value, r.zbin) for r in layout.zorder_bins(pairs, "a", "b", width=8).collect()}
    assert out[(1, 1)][0] == 3 and out[(1, 2)][0] == 6 and out[(2, 1)][0] == 9 and out[(9, 9)][0] == 195
    counts = collections.Counter(z for _, z in out.values())
    assert sorted(counts) == list(range(1, len(counts) + 1))
    assert sorted(counts.values(), reverse=True)[:3] == [18, 16, 12]
    with pytest.raises(ValueError):
        layout.zorder_bins(spark.createDataFrame([(300, 1)], "a long, b long"), "a", "b", width=8)


def test_write_sized_files_and_codec(spark):
    rows = spark.range(1000).withColumn("v", F.col("id") % 7)
    path = scratch_path(spark, "sized")
    writes.write_table(rows, path, max_rows_per_file=120)
    for f in glob.glob(os.path.join(local(path), "*.parquet")):
        assert pq.ParquetFile(f).metadata.num_rows <= 120
    path2 = scratch_path(spark, "count")
    writes.write_table(rows, path2, file_count=5)
    assert len(glob.glob(os.path.join(local(path2), "*.parquet"))) == 5
    path3 = scratch_path(spark, "zstd")
    writes.write_compressed(rows, path3, "zstd")
    for f in glob.glob(os.path.join(local(path3), "*.parquet")):
        meta = pq.ParquetFile(f).metadata
        for g in range(meta.num_row_groups):
            for c in range(meta.num_columns):
                assert meta.row_group(g).column(c).compression == "ZSTD"
    with pytest.raises(ValueError):
        writes.write_compressed(rows, scratch_path(spark, "bad"), "lz4")


def test_file_skipping_equals_full_scan(spark):
    rows = spark.range(2000).select((F.col("id") % 50).alias("k"), (F.col("id") / 10.0).alias("d"))
    root = scratch_path(spark, "skip")
    writes.write_table(rows.repartitionByRange(10, "k"), root)
    layout.collect_file_stats(spark, root)
    report = layout.skip_files(spark, root, [("k", "=", 3), ("d", ">", 10)])
    full = rows.where((F.col("k") == 3) & (F.col("d") > 10))
    assert sorted(report.rows.collect()) == sorted(full.collect())
    assert report.files_skipped > 0


def test_files_are_skipped_by_their_texts(spark):
    rows = spark.range(2000).select(F.format_string("%04d", "id").alias("name"), F.when(F.col("id") >= 1000, F.col("id")).alias("n"))
    root = scratch_path(spark, "skip-texts")
    writes.write_table(rows.repartitionByRange(8, "name"), root)
    stats = layout.collect_file_stats(spark, root)
    assert "Sort" not in layout.file_stats_wide(spark.read.parquet(root))._jdf.queryExecution().executedPlan().toString()
    bounds = stats.agg(F.min("min__name"), F.max("max__name"), F.sum("nulls__n"), F.sum("num_records")).first()
    assert tuple(bounds) == ("0000", "1999", 1000, 2000)
    report = layout.skip_files(spark, root, [("name", ">=", "1990")])
    assert (report.rows.count(), report.files_opened) == (10, 1)


def test_soft_delete_purge_and_stats(spark):
    rows = spark.range(100).select(F.col("id").cast("int").alias("id"), (F.col("id") % 10).alias("g"))
    root = scratch_path(spark, "soft")
    writes.write_table(rows, root, file_count=4)
    layout.collect_file_stats(spark, root)
    assert softdelete.soft_delete(spark, root, F.col("g") == 1) == 10
    softdelete.soft_delete(spark, root, F.col("id") < 5)
    assert softdelete.marked_rows(spark, root).count() == 14
    assert softdelete.read_visible(spark, root).count() == 86
    untouched_before = set(tables.live_files(spark, root))
    softdelete.purge(spark, root)
    assert tables.read_live(spark, root).count() == 86
    assert not softdelete.has_marks(spark, root)
    stats = layout.read_stats(spark, root).agg(F.sum("num_records")).first()[0]
    assert stats == 86
    assert len(untouched_before & set(tables.live_files(spark, root))) == 0


def test_compaction_keeps_rows(spark):
    rows = spark.range(500).select(F.col("id"), (F.col("id") % 3).alias("p"))
    root = scratch_path(spark, "small")
    rows.repartition(50).write.partitionBy("p").parquet(root)
    target = scratch_path(spark, "compacted")
    report = layout.compact(spark, root, target, ["p"], target_bytes=10 * 1024 * 1024)
    assert report.files_after == 3 and report.files_before > 3
    assert sorted(spark.read.parquet(target).collect()) == sorted(rows.collect())
    before = set(tables.live_files(spark, root))
    rep = layout.compact_selected(spark, root, ["p"], threshold_bytes=1 << 20, where=F.col("p") == 1)
    after = set(tables.live_files(spark, root))
    assert rep.files_rewritten > 0
    assert {f for f in before if "p=1" not in f} <= after
    assert sorted(tables.read_live(spark, root).collect()) == sorted(rows.collect())


def test_constraints_and_schema(spark):
    df = spark.createDataFrame([(1, "a"), (0, None), (None, "c")], "id int, content string")
    broken = quality.violations(df, {"id_pos": F.col("id") > 0, "has_content": F.col("content").isNotNull()})
    assert collections.Counter(r.rule_name for r in broken.collect()) == {"id_pos": 2, "has_content": 1}
    with pytest.raises(quality.WriteRefused):
        quality.check_not_null(df, ["content"])
    incoming = spark.createDataFrame([(5, "x", "extra")], "id bigint, content string, source string")
    with pytest.raises(quality.WriteRefused, match="source"):
        quality.enforce_schema(df.schema, incoming, "strict")
    kept = quality.enforce_schema(df.schema, incoming, "keep")
    assert kept.schema == df.schema and kept.first().id == 5
    with pytest.raises(quality.WriteRefused):
        quality.add_columns(df.schema, {"ID": "int"})


def test_ingest_rules(spark):
    # Made-up request bodies for the test, several of them invalid on purpose.
    reqs = [(1, "POST", '[{"id": 1, "name": "A"}, {"id": 2}]'), (2, "GET", '[{"id": 3}]'),
            (3, "POST", '{"id": 4}'), (4, "POST", "[]"), (5, "POST", '[{"id": "5"}]'),
            (6, "POST", '[{"id": 1.5}]'), (7, "POST", '[{"id": 2147483648}]'), (8, "POST", '[{"id": 6, "x": 1}]'),
            (9, "POST", '[{"id": 7, "name": 5}]'), (10, "POST", '[{"id": 8, "name": "Zo\\u00eb"}]'),
            (11, "post", '[{"id": 9}]'), (12, "POST", '[{"id": 10, "name": null}'), (1, "POST", '[{"id": 1, "name": "A"}, {"id": 2}]')]
    df = spark.createDataFrame(reqs, "request_id bigint, http_method string, body string")
    classified = ingest.classify_requests(df)
    got = sorted(tuple(r) for r in ingest.accepted_records(classified).collect())
    assert got == [(1, 1, 1, "A"), (1, 2, 2, None), (10, 1, 8, "Zoë")]
    assert ingest.rejected_requests(classified).count() == 10


def test_csv_round_trip_and_mapping(spark):
    df = spark.createDataFrame([("a", 1, None), ("", 2, "x,y"), (None, None, "q\"z")], "s string, n int, t string")
    path = scratch_path(spark, "csv")
    files.sink_csv(df, path)
    back = files.scan_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    first_line = open(glob.glob(os.path.join(local(path), "*.csv"))[0]).readline().strip()
    assert first_line == "s,n,t"
    mapped = scratch_path(spark, "mapped")
    files.write_mapped(df, mapped)
    assert spark.read.parquet(mapped).columns == ["col_0", "col_1", "col_2"]
    files.rename_logical(spark, mapped, "t", "text")
    assert files.read_mapped(spark, mapped).columns == ["s", "n", "text"]


def test_bloom_filter_written(spark):
    df = spark.range(3000).select(F.concat(F.lit("s"), (F.col("id") % 1000).cast("string")).alias("session")).coalesce(1)
    path = scratch_path(spark, "bloom")
    assert layout.bloom_indexed_write(df, path, "session") == 1250
    plain = scratch_path(spark, "plain")
    df.write.option("parquet.enable.dictionary", "false").parquet(plain)
    size = os.path.getsize(glob.glob(os.path.join(local(path), "*.parquet"))[0])
    plain_size = os.path.getsize(glob.glob(os.path.join(local(plain), "*.parquet"))[0])
    assert size - plain_size >= 1024
    assert sorted(spark.read.parquet(path).collect()) == sorted(df.collect())


def test_compaction_size_rule(spark):
    rows = spark.range(60000).select(F.col("id"), (F.col("id") % 2).alias("p"),
                                     F.sha2(F.col("id").cast("string"), 256).alias("pad"))
    root = scratch_path(spark, "many")
    rows.repartition(40).write.partitionBy("p").parquet(root)
    total = sum(os.path.getsize(f) for f in glob.glob(os.path.join(local(root), "p=*", "*.parquet")))
    target = max(total // 40, 4096)
    dest = scratch_path(spark, "sized")
    layout.compact(spark, root, dest, ["p"], target_bytes=target)
    live = tables.live_files(spark, dest)
    for part in ("p=0", "p=1"):
        sizes = sorted(os.path.getsize(local(f)) for f in live if f"/{part}/" in f)
        assert len(sizes) >= 2 and sizes[0] + sizes[1] > target
    assert tables.read_live(spark, dest).count() == 60000


def test_compaction_keeps_soft_deletes(spark):
    rows = spark.range(200).select(F.col("id"), (F.col("id") % 2).alias("p"))
    root = scratch_path(spark, "marked")
    rows.repartition(10).write.partitionBy("p").parquet(root)
    softdelete.soft_delete(spark, root, F.col("id") < 20)
    target = scratch_path(spark, "compacted")
    layout.compact(spark, root, target, ["p"])
    assert tables.read_live(spark, target).count() == 180
    layout.compact_selected(spark, root, ["p"], threshold_bytes=1 << 20)
    assert softdelete.read_visible(spark, root).count() == 180
    assert tables.read_live(spark, root).count() == 180
