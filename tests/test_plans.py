import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F
from lakeshore.operators import changes as ch
from lakeshore.operators import clones, layout
from lakeshore.plans import cases, shop, tables, taxi
from lakeshore.session import scratch_path, unique_name
from lakeshore.sources import catalog


def test_rows_as_json_round_trip(spark, small):
    rows = cases.county_cases(spark, small)
    text = cases.rows_as_json(spark, small)
    back = text.select(F.from_json("json", rows.schema).alias("r")).select("r.*")
    assert collections.Counter(map(tuple, back.collect())) == collections.Counter(map(tuple, rows.collect()))
    for r in text.collect():
        assert '": ' not in r.json and ', "' not in r.json and r.json.startswith('{"date":')


def test_merge_conditional_matches_plain_python(spark, small):
    changes = cases.case_changes(spark, small).collect()
    rank = {"insert": 1, "update_postimage": 2, "delete": 3}
    latest = {}
    for c in changes:
        if c._change_type == "update_preimage":
            continue
        key = (c.fips, c.date, c.county, c.state)
        order = (c._commit_version, rank[c._change_type], (c.cases is not None, c.cases or 0),
                 (c.deaths is not None, c.deaths or 0))
        if key not in latest or order >= latest[key][0]:
            latest[key] = (order, c)
    target = collections.defaultdict(list)
    for r in cases.dated_cases(spark, small).collect():
        target[(r.fips, r.date, r.county, r.state)].append(tuple(r))
    out = collections.Counter()
    for key, rows in target.items():
        c = latest.get(key, (None, None))[1]
        if c is None:
            out.update(rows)
        elif c._change_type != "delete":
            out.update((r[0], r[1], r[2], r[3], c.cases, c.deaths) for r in rows)
    for key, (_, c) in latest.items():
        if key not in target and c._change_type != "delete":
            out[(c.date, c.county, c.state, c.fips, c.cases, c.deaths)] += 1
    got = collections.Counter(map(tuple, cases.merge_conditional(spark, small).collect()))
    assert got == out


def test_cluster_ranges_do_not_overlap(spark, small):
    name = unique_name("events_clustered")
    rows = shop.shop_events(spark, small)
    layout.cluster_table(spark, rows, name, scratch_path(spark, "cluster"), ["category_id"], rows_per_file=100)
    assert layout.clustering_keys(spark, name) == ["category_id"]
    ranges = sorted((r.lo, r.hi) for r in spark.table(name).groupBy("_metadata.file_path")
                    .agg(F.min("category_id").alias("lo"), F.max("category_id").alias("hi")).collect())
    assert len(ranges) > 1
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2
    layout.cluster_table(spark, spark.table(name), name, scratch_path(spark, "plain"), [])
    assert layout.clustering_keys(spark, name) == []
    assert collections.Counter(map(tuple, spark.table(name).collect())) == collections.Counter(map(tuple, rows.collect()))


def test_zorder_rewrite_opens_fewer_files(spark, small):
    trips = taxi.taxi_trips(spark, small)
    before = scratch_path(spark, "plain")
    trips.repartition(8).write.parquet(before)
    after = scratch_path(spark, "zordered")
    layout.zorder_rewrite(spark, trips, ["PULocationID", "DOLocationID"], after, files=8)
    point = trips.select("PULocationID", "DOLocationID").first().asDict()
    opened_before = layout.files_touching(layout.file_stats_wide(spark.read.parquet(before)), point)
    opened_after = layout.files_touching(layout.file_stats_wide(spark.read.parquet(after)), point)
    assert opened_after < opened_before
    assert spark.read.parquet(after).count() == trips.count()


def test_write_if_absent_modes(spark, small):
    assert tables.write_if_absent(spark, small, "ignore").count() == cases.county_cases(spark, small).count()
    with pytest.raises(Exception):
        tables.write_if_absent(spark, small, "error")


def test_copy_keeps_partitioning_and_properties(spark, small):
    name, _ = tables.cases_table(spark, small)
    catalog.set_properties(spark, name, {"quality": "silver"})
    target = unique_name("copy")
    catalog.copy_table(spark, name, target, scratch_path(spark, "copy"))
    assert catalog.partition_columns(spark, target) == ["date"]
    assert catalog.table_properties(spark, target).get("quality") == "silver"
    with pytest.raises(ValueError):
        catalog.copy_table(spark, name, name, scratch_path(spark, "self"))


def test_clone_refuses_non_empty_target(spark, small):
    target = scratch_path(spark, "clone")
    rows = tables.clone_at_version(spark, small, 5, target)
    assert rows.count() == cases.as_of_version(spark, small, 5).count()
    with pytest.raises(ValueError, match="already holds"):
        tables.clone_at_version(spark, small, 5, target)
    with pytest.raises(ValueError, match="does not exist"):
        tables.clone_at_version(spark, small, 500)


def test_clone_and_source_change_apart(spark):
    """A key table with changes made up for the test."""
    schema = "k string, n int, _change_type string, _commit_version bigint, _commit_timestamp timestamp"
    at, source, target = dt.datetime(2024, 1, 1), scratch_path(spark, "source"), scratch_path(spark, "clone")
    change = lambda *rows: spark.createDataFrame([(*r, at) for r in rows], schema)
    change(("a", 1, "insert", 0), ("b", 2, "insert", 1), ("a", 5, "update_postimage", 2)).write.parquet(source)
    clones.clone(spark, source, 1, target)
    assert not catalog.location_has_data(spark, target)  # no row is copied
    assert clones.commit_to_clone(spark, target, change(("b", 2, "delete", 0), ("c", 3, "insert", 0)).drop("_commit_version")) == 2
    change(("b", 9, "update_postimage", 3)).write.mode("append").parquet(source)
    assert clones.commit_to_clone(spark, target, change(("c", 4, "update_postimage", 0)).drop("_commit_version")) == 3
    assert sorted(map(tuple, clones.read_clone(spark, target, ["k"]).collect())) == [("a", 1), ("c", 4)]
    assert sorted(map(tuple, clones.read_clone(spark, target, ["k"], 1).collect())) == [("a", 1), ("b", 2)]
    assert sorted(map(tuple, ch.state_at(spark.read.parquet(source), ["k"], 3).collect())) == [("a", 5), ("b", 9)]


def test_bits_round_trip_and_flatten(spark, small):
    from lakeshore.plans import functions
    bits = functions.fn_bits_and_strings(spark, small)
    assert bits.where(F.col("pu_back") != F.col("PULocationID")).count() == 0
    assert bits.where(F.length("pu_bits") != 9).count() == 0
    flat = functions.flatten_struct(spark, small)
    lines = spark.read.parquet(f"{small}/commit_log.parquet").where(F.col("action").startswith('{"commitInfo"'))
    assert flat.count() == lines.count()
    assert "operation" in flat.columns and "commitInfo" not in flat.columns
