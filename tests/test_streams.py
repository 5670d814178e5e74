import datetime as dt

from pyspark.sql import functions as F

from lakeshore.operators import changes as ch
from lakeshore.session import scratch_path
from lakeshore.sources.tables import read_stream
from lakeshore.streaming import pipelines, runner

KEYS = ["fips", "date", "county", "state"]
SCHEMA = ("date date, county string, state string, fips int, cases int, deaths int, _change_type string, "
          "_commit_version bigint, _commit_timestamp timestamp")


def _feed(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(path)


def _row(day, county, fips, cases, kind, version):
    return (dt.date(2020, 3, day), county, "S", fips, cases, 0, kind, version,
            dt.datetime(2021, 6, 1 + version, tzinfo=dt.timezone.utc))


def test_copy_stream_resumes_without_duplicates(spark):
    work = scratch_path(spark, "resume")
    src = f"{work}/src"
    spark.range(10).write.parquet(src)
    stream = read_stream(spark, src, "id long")
    pipelines.copy_stream(stream, f"{work}/out", f"{work}/cp")
    pipelines.copy_stream(read_stream(spark, src, "id long"), f"{work}/out", f"{work}/cp")
    assert spark.read.parquet(f"{work}/out").count() == 10
    spark.range(10, 15).write.mode("append").parquet(src)
    pipelines.copy_stream(read_stream(spark, src, "id long"), f"{work}/out", f"{work}/cp")
    assert sorted(r.id for r in spark.read.parquet(f"{work}/out").collect()) == list(range(15))


def test_upsert_stream_equals_ordered_merges(spark):
    work = scratch_path(spark, "upsert")
    src = f"{work}/feed"
    target = spark.createDataFrame([(dt.date(2020, 3, 1), "A", "S", 1, 5, 0), (dt.date(2020, 3, 1), "A", "S", 1, 5, 0),
                                    (dt.date(2020, 3, 2), "B", "S", None, 7, 0)],
                                   "date date, county string, state string, fips int, cases int, deaths int")
    _feed(spark, src, [_row(1, "A", 1, 9, "update_postimage", 0), _row(3, "C", 3, 1, "insert", 0)])
    _feed(spark, src, [_row(1, "A", 1, 9, "delete", 1), _row(1, "A", 1, 11, "insert", 2),
                       _row(2, "B", None, 7, "delete", 2), _row(4, "D", 4, 1, "delete", 2)])
    # a late file carrying an older change must not undo newer ones
    _feed(spark, src, [_row(1, "A", 1, 3, "update_postimage", 0), _row(2, "B", None, 8, "insert", 1)])
    feed = read_stream(spark, src, SCHEMA, maxFilesPerTrigger="1")
    root = pipelines.upsert_stream(feed, f"{work}/table", target, f"{work}/cp", KEYS, ["cases", "deaths"],
                                   partition_by="date")
    out = sorted(tuple(r) for r in pipelines.read_upserted(spark, root)
                 .select("date", "county", "state", "fips", "cases", "deaths").collect())
    assert out == [(dt.date(2020, 3, 1), "A", "S", 1, 11, 0), (dt.date(2020, 3, 3), "C", "S", 3, 1, 0)]


def test_fanout_replay_adds_nothing(spark):
    work = scratch_path(spark, "fanout")
    src = f"{work}/feed"
    _feed(spark, src, [_row(1, "A", 1, 1, "insert", 0), _row(1, "A", 1, 1, "delete", 1)])
    pipelines.fanout(read_stream(spark, src, SCHEMA), f"{work}/all", f"{work}/del", f"{work}/cp")
    batch = spark.read.parquet(src)
    runner.write_batch(batch, f"{work}/all", 0)
    assert runner.read_batches(spark, f"{work}/all").count() == 2
    assert runner.read_batches(spark, f"{work}/del").count() == 1


def test_versions_that_change_rows_are_skipped_whole_across_batches(spark):
    work = scratch_path(spark, "skip")
    src = f"{work}/feed"
    _feed(spark, src, [_row(1, "A", 1, 1, "insert", 0), _row(2, "B", 2, 1, "insert", 1)])
    _feed(spark, src, [_row(1, "A", 1, 1, "delete", 1), _row(3, "C", 3, 1, "insert", 2)])  # version 1 comes in two files
    feed = read_stream(spark, src, SCHEMA, maxFilesPerTrigger="1")
    pipelines.skip_change_commits(feed, spark.read.parquet(src), f"{work}/out", f"{work}/cp")
    assert sorted(r.county for r in runner.read_batches(spark, f"{work}/out").collect()) == ["A", "C"]


def test_typed_ingest_fail_fast(spark):
    work = scratch_path(spark, "typed")
    src = f"{work}/msgs"
    # Made-up broker messages; the second payload is junk on purpose.
    spark.createDataFrame([(b"1", b'{"event_type": "view", "product_id": 1}', "t", 0, 1, dt.datetime(2024, 1, 1), 0),
                           (b"2", b"junk", "t", 0, 2, dt.datetime(2024, 1, 1), 0)],
                          "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
                          "timestampType int").write.parquet(src)
    schema = spark.read.parquet(src).schema
    try:
        pipelines.typed_ingest(read_stream(spark, src, schema), f"{work}/out", f"{work}/cp", fail_fast=True)
        raised = False
    except Exception:
        raised = True
    assert raised
    pipelines.typed_ingest(read_stream(spark, src, schema), f"{work}/ok", f"{work}/cp2", fail_fast=False)
    assert spark.read.parquet(f"{work}/ok").where(F.col("event_type") == "view").count() == 1


def test_change_order_prefers_delete_within_version(spark):
    rows = [_row(1, "A", 1, 5, "update_postimage", 1), _row(1, "A", 1, 5, "delete", 1), _row(1, "A", 1, 4, "insert", 0)]
    h = spark.createDataFrame(rows, SCHEMA)
    assert ch.as_of_version(h, KEYS, 1).count() == 0


def test_dedupe_keeps_earliest_copy_across_batches(spark):
    work = scratch_path(spark, "dedupe")
    src = f"{work}/msgs"
    schema = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
              "timestampType int")
    t = dt.datetime(2024, 1, 1)
    # Made-up broker messages: copies of one payload arrive in three files, the earliest one last.
    spark.createDataFrame([(b"1", b"a", "t", 0, 5, t + dt.timedelta(minutes=5), 0),
                           (None, b"b", "t", 1, 1, t, 0)], schema).coalesce(1).write.parquet(src)
    spark.createDataFrame([(b"1", b"a", "t.retry", 2, 9, t + dt.timedelta(minutes=9), 0),
                           (None, None, "t", 1, 2, t, 0)], schema).coalesce(1).write.mode("append").parquet(src)
    spark.createDataFrame([(b"1", b"a", "t", 3, 1, t + dt.timedelta(minutes=1), 0),
                           (None, None, "t", 0, 7, t, 0)], schema).coalesce(1).write.mode("append").parquet(src)
    stream = read_stream(spark, src, schema, maxFilesPerTrigger="1")
    pipelines.dedupe_redeliveries(stream, f"{work}/out", f"{work}/cp")
    got = sorted(((r.key, r.value, r.partition, r.offset) for r in
                  pipelines.read_first_arrivals(spark, f"{work}/out", stream.columns).collect()), key=repr)
    assert got == sorted([(b"1", b"a", 3, 1), (None, b"b", 1, 1), (None, None, 0, 7)], key=repr)


def sequential_merge(target_rows, change_rows):
    """Plain-Python statement of merging each version in turn (before-images ignored)."""
    import collections

    table = collections.defaultdict(list)
    for r in target_rows:
        table[(r.fips, r.date, r.county, r.state)].append([r.date, r.county, r.state, r.fips, r.cases, r.deaths])
    rank = {"insert": 1, "update_postimage": 2, "delete": 3}
    by_version = collections.defaultdict(dict)
    for c in change_rows:
        if c._change_type == "update_preimage":
            continue
        key = (c.fips, c.date, c.county, c.state)
        old = by_version[c._commit_version].get(key)

        def order(x):
            return (rank[x._change_type], (x.cases is not None, x.cases or 0), (x.deaths is not None, x.deaths or 0))
        if old is None or order(c) >= order(old):
            by_version[c._commit_version][key] = c
    for v in sorted(by_version):
        for key, c in by_version[v].items():
            if c._change_type == "delete":
                table.pop(key, None)
            elif table.get(key):
                for row in table[key]:
                    row[4], row[5] = c.cases, c.deaths
            else:
                table[key] = [[c.date, c.county, c.state, c.fips, c.cases, c.deaths]]
    return collections.Counter(tuple(r) for rows in table.values() for r in rows)


def test_case_upsert_stream_equals_sequential_merge(spark, small):
    import collections

    from lakeshore.plans import streams
    from lakeshore.plans.cases import case_changes, dated_cases

    expected = sequential_merge(dated_cases(spark, small).collect(), case_changes(spark, small).collect())
    got = collections.Counter(tuple(r) for r in streams.case_change_upsert_stream(spark, small).collect())
    assert got == expected


def test_event_time_replay_counts_all_windows(spark):
    base = dt.datetime(2024, 10, 1, 12, 0, 0)
    # Made-up clickstream rows: broker order is shuffled, event times span twenty minutes.
    times = [base + dt.timedelta(seconds=37 * i) for i in range(33)]
    order = sorted(range(33), key=lambda i: (i * 7) % 33)
    rows = [((times[i]).strftime("%Y-%m-%dT%H:%M:%SZ"), "view" if i % 3 else "cart") for i in order]
    backlog = spark.createDataFrame(rows + [("not a time", "view")], "event_time string, event_type string")
    counts = pipelines.replay_in_event_time_order(spark, backlog, scratch_path(spark, "replay"), chunks=4)
    watermark = max(times) - dt.timedelta(seconds=10)
    closed = [t for t in times if t.replace(second=0) + dt.timedelta(minutes=1) <= watermark]
    assert counts.where(F.col("window_end") <= watermark).agg(F.sum("events")).first()[0] == len(closed)
    assert len(closed) < len(times) == counts.agg(F.sum("events")).first()[0]
    assert counts.agg(F.max("window_start")).first()[0] == max(times).replace(second=0)
    assert counts.where(F.col("window_start") == dt.datetime(2024, 10, 1, 12, 0)).count() == 2


def test_late_live_rows_drop_and_are_counted(spark):
    """Rows made up for the test: an ordered backlog, then live rows of which one is minutes late."""
    base, work = dt.datetime(2024, 10, 1, 12), scratch_path(spark, "live")
    row = lambda seconds, arrived: ((base + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ"), "view", base + dt.timedelta(seconds=arrived))
    schema = "event_time string, event_type string, ingest_timestamp timestamp"
    backlog = spark.createDataFrame([row(s, 900 - s) for s in range(0, 600, 30)], schema)
    live = spark.createDataFrame([row(610, 1000), row(700, 1100), row(400, 1200), row(695, 1300)], schema)
    counts = pipelines.replay_in_event_time_order(spark, backlog, work, live=live, live_chunks=4)
    assert counts.agg(F.sum("events")).first()[0] == 23
    assert tuple(spark.read.parquet(f"{work}/report").first()) == (23, 1)
