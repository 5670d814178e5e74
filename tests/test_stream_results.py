"""Rows that streaming jobs and adopted tables give, against what they were made from."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.operators import quality
from lakeshore.plans import cases, streams
from lakeshore.session import scratch_path, unique_name
from lakeshore.sources import catalog
from lakeshore.sources.tables import live_files, read_stream
from lakeshore.streaming import pipelines, runner

SCHEMA = "k string, n int, _change_type string, _commit_version long, _commit_timestamp timestamp"


def bag(frame):
    return collections.Counter(map(repr, frame.collect()))


def test_deletes_are_passed_over_and_an_update_stops_the_stream(spark):
    """Changes made up for the test: version 2 updates a row."""
    at, work = dt.datetime(2024, 1, 1), scratch_path(spark, "ignore-test")
    rows = [("a", 1, "insert", 0, at), ("a", 1, "delete", 1, at), ("b", 2, "insert", 1, at), ("b", 2, "update_preimage", 2, at), ("b", 3, "update_postimage", 2, at), ("c", 4, "insert", 2, at)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{work}/feed")
    feed = read_stream(spark, f"{work}/feed", SCHEMA)
    assert sorted(map(tuple, streams.stream_ignore_deletes(feed, ending_version=1).collect())) == [("a", 1), ("b", 2)]
    with pytest.raises(Exception, match="version 2 updates existing rows"):
        pipelines.ignore_deletes(feed, f"{work}/table", f"{work}/cp")
    assert sorted(map(tuple, runner.read_batches(spark, f"{work}/table").collect())) == [("a", 1), ("b", 2)]


def test_stamped_rows_are_the_events_with_one_time_for_each_batch(spark, small):
    clock = dt.datetime(2024, 5, 6, 7, 8, 9, tzinfo=dt.timezone.utc)
    stamped = streams.stream_stamp_time(spark, small, clock)
    events = spark.read.parquet(f"{small}/shop_events.parquet")
    assert bag(stamped.drop("processed_at")) == bag(events)
    assert [r.processed_at.astimezone(dt.timezone.utc) for r in stamped.select("processed_at").distinct().collect()] == [clock]
    before = dt.datetime.now(dt.timezone.utc) - dt.timedelta(seconds=1)
    times = streams.stream_stamp_time(spark, small).select("processed_at").distinct().collect()
    assert len(times) == 1 and before <= times[0].processed_at.astimezone(dt.timezone.utc) <= dt.datetime.now(dt.timezone.utc)


def test_adopted_files_stay_in_place_and_give_their_rows(spark):
    root, name = scratch_path(spark, "adopt-test"), unique_name("adopted")
    rows = spark.createDataFrame([("a", dt.date(2024, 1, 1)), ("b", dt.date(2024, 1, 2)), (None, dt.date(2024, 1, 2))], "k string, day date")
    rows.write.partitionBy("day").parquet(root)
    before = sorted(live_files(spark, root))
    table = catalog.adopt_parquet(spark, name, root, rows.schema, ["day"])
    assert bag(table.select("k", "day")) == bag(rows) and sorted(live_files(spark, root)) == before


def test_added_columns_are_null_in_old_rows(spark, small):
    name, old = unique_name("cases_cols"), cases.county_cases(spark, small).limit(20)
    catalog.save_as_table(old, name, scratch_path(spark, "add-columns"))
    wider = quality.add_columns(spark.table(name).schema, {"region": "string"})
    assert isinstance(wider, StructType) and wider.fieldNames() == [*old.columns, "region"]
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS (region string)")
    cases.county_cases(spark, small).limit(5).withColumn("region", F.lit("north")).write.insertInto(name)
    counts = spark.table(name).groupBy("region").count().collect()
    assert {r.region: r["count"] for r in counts} == {None: 20, "north": 5}
