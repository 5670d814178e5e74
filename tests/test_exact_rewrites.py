"""Rewrites in place keep every row once and every text as it is, also across a stop."""

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import layout, softdelete
from lakeshore.plans import taxi
from lakeshore.session import scratch_path
from lakeshore.sources import tables, writes
from lakeshore.streaming import pipelines

CODES = ["01", "02", "1", None]


def coded(spark, copies=3):
    rows = [(i, code) for code in CODES for i in range(4)]
    root = scratch_path(spark, "coded")
    frame = spark.createDataFrame(rows, "n int, code string")
    writes.write_table(frame, root, partition_by=["code"])
    for _ in range(copies - 1):
        writes.write_table(frame, root, mode="append", partition_by=["code"])
    return root, collections.Counter(rows * copies)


def bag(frame):
    return collections.Counter(map(tuple, frame.select("n", "code").collect()))


def test_text_partitions_survive_purge_and_compaction(spark):
    root, rows = coded(spark)
    assert bag(tables.read_live(spark, root)) == rows
    softdelete.soft_delete(spark, root, F.col("n") == 3)
    rows = collections.Counter({r: n for r, n in rows.items() if r[0] != 3})
    assert softdelete.purge(spark, root) == 12 and bag(tables.read_live(spark, root)) == rows
    report = layout.compact_selected(spark, root, ["code"])
    assert report.files_after == 4 < report.files_before and bag(tables.read_live(spark, root)) == rows
    target = scratch_path(spark, "compacted")
    layout.compact(spark, root, target, ["code"])
    assert bag(tables.read_live(spark, target)) == rows
    assert {f.split("/code=")[1].split("/")[0] for f in tables.live_files(spark, target)} == {"01", "02", "1", "__HIVE_DEFAULT_PARTITION__"}


def test_a_table_without_declared_schema_keeps_its_folders(spark):
    root = scratch_path(spark, "undeclared")
    spark.createDataFrame([(1, "01"), (2, "02")], "n int, code string").repartition(4).write.partitionBy("code").parquet(root)
    softdelete.soft_delete(spark, root, F.col("n") == 2)
    softdelete.purge(spark, root)
    layout.compact_selected(spark, root, ["code"])
    assert [f.split("/code=")[1][:3] for f in tables.live_files(spark, root)] == ["01/"]


@pytest.mark.parametrize("job", ["purge", "compact"])
def test_a_stop_before_the_last_step_changes_nothing(spark, monkeypatch, job):
    root, rows = coded(spark)
    softdelete.soft_delete(spark, root, F.col("n") == 0)
    rows = collections.Counter({r: n for r, n in rows.items() if r[0] != 0})

    def run():
        return softdelete.purge(spark, root) if job == "purge" else layout.compact_selected(spark, root, ["code"])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(tables, "finish_rewrite", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            run()
    assert bag(softdelete.read_visible(spark, root)) == rows
    run()
    assert bag(softdelete.read_visible(spark, root)) == bag(tables.read_live(spark, root)) == rows


def test_upserts_tell_text_keys_apart(spark):
    """Changes made up for the test: one for each code, the empty one included."""
    work, at = scratch_path(spark, "codes"), dt.datetime(2024, 1, 1)
    codes = [*CODES, ""]
    initial = spark.createDataFrame([("k", c, 1) for c in codes], "k string, code string, n int")
    schema = "k string, code string, n int, _change_type string, _commit_version long, _commit_timestamp timestamp"
    for part in (codes[:1], codes[1:]):
        rows = [("k", c, 10 + codes.index(c), "update_postimage", codes.index(c), at) for c in part]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{work}/feed")
        pipelines.upsert_stream(tables.read_stream(spark, f"{work}/feed", schema), f"{work}/table", initial, f"{work}/cp", ["k", "code"], ["n"], "code")
    got = pipelines.read_upserted(spark, f"{work}/table")
    assert got.columns == ["k", "code", "n"] and {(r.code, r.n) for r in got.collect()} == {(c, 10 + i) for i, c in enumerate(codes)}
    assert got.count() == len(codes)


def test_typed_ingest_keeps_empty_event_types(spark):
    work = scratch_path(spark, "types")
    kinds = ["", "view", None, "01"]
    rows = [(None, json.dumps({"event_type": k, "user_id": i}).encode(), "t", dt.datetime(2024, 10, 1)) for i, k in enumerate(kinds)]
    schema = "key binary, value binary, topic string, timestamp timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{work}/messages")
    pipelines.typed_ingest(tables.read_stream(spark, f"{work}/messages", schema), f"{work}/table", f"{work}/cp")
    assert {r.user_id: r.event_type for r in pipelines.read_typed(spark, f"{work}/table").collect()} == dict(enumerate(kinds))


def test_skipped_files_are_reported(spark, small):
    root = taxi.stats_table(spark, small)
    report = layout.skip_files(spark, root, [("PULocationID", "=", 1)])
    assert report.files_opened + report.files_skipped == tables.live_listing(spark, root).count()
    assert report.rows.count() == tables.read_live(spark, root).where("PULocationID = 1").count()


def test_partition_columns_may_begin_with_an_underscore(spark):
    root = scratch_path(spark, "underscore")
    rows = spark.range(40).select("id", (F.col("id") % 2).alias("_version"))
    rows.repartition(8).write.partitionBy("_version").parquet(root)
    assert layout.compact_selected(spark, root, ["_version"], where=F.col("_version") == 1).files_rewritten > 1
    assert sorted(tables.read_live(spark, root).collect()) == sorted(rows.collect())
    assert tables.partition_columns(spark, root) == ["_version"]
