"""Rows and names that are easy to get wrong: odd JSON, partition values, replayed feeds, shared files."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import layout, medallion, softdelete
from lakeshore.plans.maintenance import replace_slice
from lakeshore.plans.taxi import purge_partitions_before
from lakeshore.session import scratch_path, unique_name
from lakeshore.sources import catalog, files, ingest, tables, writes
from lakeshore.streaming import pipelines

GOOD = {"event_time": "2024-10-01 00:00:00 UTC", "event_type": "view", "price": 3.5, "extra": {"price": "3"}}


@pytest.mark.parametrize("text, kept", [  # made-up payloads
    (json.dumps(GOOD), True), (f"  {json.dumps(GOOD)}\n", True), (json.dumps(GOOD) * 2, False),
    (json.dumps(GOOD) + " trailing }", False), (json.dumps(GOOD) + "," + json.dumps(GOOD), False),
    ('{"event_type":"view"},"x":{"price":1}', False), ("{'event_type':'view'}", False), ('{"event_type":5}', False),
    ('{"price":"3"}', False), ('{"brand":{"a":1}}', False), ('[{"event_type":"view"}]', False), ('{"brand":null,"price":1}', True)])
def test_payloads(spark, text, kept):
    rows = spark.createDataFrame([(bytearray(text.encode()),)], "value binary").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), F.lit(dt.datetime(2024, 10, 1)).alias("timestamp"),
        F.lit(dt.date(2024, 10, 1)).alias("event_date"))
    assert medallion.silver(rows).count() == kept and medallion.quarantine(rows).count() == (not kept)


@pytest.mark.parametrize("body, kept", [  # made-up request bodies
    ('[{"id":1}]', 1), ('[{"id":1,"name":"a"},{"id":2}]', 2), ('[{"id":1}]]', 0), ('[{"id":1}] [5]', 0), ("[{'id':1}]", 0),
    ('["{\\"id\\":1}"]', 0), ('[{"id":1},[]]', 0), ('[{"id":1}],[{"id":2}]', 0), ("[]", 0), ('[{"id":1},null]', 0)])
def test_request_bodies(spark, body, kept):
    requests = spark.createDataFrame([(1, "POST", body)], "request_id long, http_method string, body string")
    assert ingest.accepted_records(ingest.classify_requests(requests)).count() == kept


def test_slice_of_a_number_partition(spark):
    name, root = unique_name("parts"), scratch_path(spark, "parts")
    rows = spark.createDataFrame([(f"v{p}", p) for p in (1, 3, 20, 100, 150)], "v string, p int")
    catalog.save_as_table(rows, name, root, partition_by=["p"])
    replace_slice(spark, name, "p", 1, 20, spark.createDataFrame([("new", 20)], "v string, p int"))
    assert {tuple(r) for r in spark.table(name).collect()} == {("new", 20), ("v100", 100), ("v150", 150)}


def test_purged_partitions_stay_away(spark):
    name, root = unique_name("dated"), scratch_path(spark, "dated")
    rows = spark.createDataFrame([(1, dt.date(2008, 1, 1)), (2, dt.date(2024, 3, 2))], "v int, d date")
    catalog.save_as_table(rows, name, root, partition_by=["d"])
    assert purge_partitions_before(spark, name, "d", dt.date(2024, 3, 1)) == 1
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    assert [r.v for r in spark.table(name).collect()] == [2]


def test_repoint_keeps_partitions_and_copy_compares_full_names(spark):
    name = unique_name("moved")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string")
    catalog.save_as_table(rows, name, scratch_path(spark, "moved"), partition_by=["p"], properties={"data_owner": "x"})
    catalog.repoint(spark, name, rows.where("v = 2"), scratch_path(spark, "moved"))
    assert [r.v for r in spark.table(name).collect()] == [2] and catalog.table_properties(spark, name)["data_owner"] == "x"
    spark.sql("CREATE DATABASE IF NOT EXISTS other_place")
    catalog.copy_table(spark, name, f"other_place.{name}", scratch_path(spark, "copy"))
    assert spark.table(f"other_place.{name}").count() == 1
    with pytest.raises(ValueError):
        catalog.copy_table(spark, name, f"default.{name}", scratch_path(spark, "copy"))


def changes(spark, rows):
    return spark.createDataFrame(rows, "k string, part string, n int, _change_type string, _commit_version long, _commit_timestamp timestamp")


def test_upserts_from_a_second_feed_and_into_a_null_partition(spark):
    work, at = scratch_path(spark, "feeds"), dt.datetime(2024, 1, 1)
    initial = spark.createDataFrame([("a", None, 1), ("b", None, 2), ("c", "x", 3)], "k string, part string, n int")
    feeds = [[("a", None, 10, "update_postimage", 1, at)], [("c", "x", 30, "update_postimage", 2, at)]]
    for i, feed in enumerate(feeds):
        changes(spark, feed).write.parquet(f"{work}/feed{i}")
        stream = tables.read_stream(spark, f"{work}/feed{i}")
        pipelines.upsert_stream(stream, f"{work}/table", initial, f"{work}/checkpoint{i}", ["k", "part"], ["n"], "part")
    got = {tuple(r) for r in pipelines.read_upserted(spark, f"{work}/table", ["k", "part", "n"]).collect()}
    assert got == {("a", None, 10), ("b", None, 2), ("c", "x", 30)}


def test_partition_values_with_spaces_and_signs(spark):
    root = scratch_path(spark, "signs")
    values = ["New York", "a+b", "50%", "x/y"]
    rows = spark.createDataFrame([(i, v) for v in values for i in range(6)], "n int, state string")
    for part in (rows.where("n < 3"), rows.where("n >= 3")):
        part.repartition("state").write.mode("append").partitionBy("state").parquet(root)
    layout.collect_file_stats(spark, root)
    softdelete.soft_delete(spark, root, F.col("n") == 0)
    assert softdelete.purge(spark, root, ["state"]) == 4
    layout.compact_selected(spark, root, ["state"])
    left = softdelete.read_visible(spark, root)
    assert sorted(map(tuple, left.collect())) == sorted((i, v) for v in values for i in range(1, 6))
    assert len(tables.live_files(spark, root)) == 4
    assert {r.state for r in layout.file_listing(spark, root, ["state"]).collect()} == set(values)


def test_statistics_follow_appends_and_second_collections(spark):
    root = scratch_path(spark, "stats")
    for _ in range(2):
        spark.range(100).write.mode("append").parquet(root)
        for _ in range(2):
            stats = layout.collect_file_stats(spark, root)
    assert layout.aggregate_from_stats(stats, "id").first()[:3] == (200, 0, 99)


def test_leftovers_merge_until_no_two_fit(spark):
    root = scratch_path(spark, "leftovers")
    spark.range(4000).repartition(40).write.parquet(root)
    one = max(r.file_size for r in layout.file_listing(spark, root, []).collect())
    layout.merge_leftovers(spark, root, [], int(2.2 * one))
    sizes = sorted(r.file_size for r in layout.file_listing(spark, root, []).collect())
    assert sizes[0] + sizes[1] > 2.2 * one and tables.read_live(spark, root).count() == 4000


def test_a_hot_partition_is_written_by_several_tasks(spark):
    root, setting = scratch_path(spark, "hot"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64k")
    try:
        rows = spark.range(100_000).select(F.xxhash64("id").alias("v"), F.when(F.col("id") % 10 > 0, "hot").otherwise("cold").alias("p"))
        writes.write_table(rows.repartition(8), root, partition_by=["p"])
    finally:
        spark.conf.set(setting, before)
    assert sum("p=hot" in f for f in spark.read.parquet(root).inputFiles()) > 3


def test_csv_keeps_padding_and_line_breaks(spark):
    root = scratch_path(spark, "csv")
    rows = spark.createDataFrame([("  pad ", 1), ("two\nlines", 2), ("", 3), (None, 4)], "t string, n int")
    files.sink_csv(rows, root)
    assert sorted(map(tuple, files.scan_csv(spark, root, "t string, n int").collect()), key=lambda r: r[1]) == [tuple(r) for r in rows.collect()]


def test_bins_close_on_the_right(spark):
    rows = spark.createDataFrame([(0, z) for z in range(2)] + [(65535, 65535), (0, 65535)], "a long, b long")
    for r in layout.zorder_bins(rows, "a", "b", width=16).collect():
        assert r.zbin == (1 if r.z_value <= 1 else 2 if r.b == 65535 and r.a == 0 else 3)
