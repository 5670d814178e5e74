import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import changes as ch
from lakeshore.operators import mutate

CASES = "date string, county string, state string, fips int, cases int, deaths int"
KEYS = ["fips", "date", "county", "state"]
# Made-up county reports, with a null fips key, a repeated row and a null deaths value.
ROWS = [("2020-03-01", "A", "S", 5, 10, 1), ("2020-03-01", "A", "S", 5, 10, 1), ("2020-03-01", "U", "S", None, 3, None),
        ("2020-03-02", "B", "T", 14, 0, 0), ("2020-03-02", "C", "T", 7, 200, 150)]


def bag(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_update_sees_old_values(spark):
    df = spark.createDataFrame(ROWS, CASES)
    out = mutate.update_where(df, F.col("fips") % 5 == 0, {"cases": F.col("cases") + 1,
                                                           "deaths": F.col("deaths") + F.col("cases")})
    assert bag(out.collect())[("2020-03-01", "A", "S", 5, 11, 11)] == 2
    assert bag(out.collect())[("2020-03-01", "U", "S", None, 3, None)] == 1


def test_delete_keeps_null_predicate_rows(spark):
    df = spark.createDataFrame(ROWS, CASES)
    assert mutate.delete_where(df, F.col("deaths") > 100).count() == 4
    assert mutate.delete_where(df).count() == 0


def test_merge_upsert_null_safe_and_rejects_duplicate_keys(spark):
    target = spark.createDataFrame(ROWS, CASES)
    source = spark.createDataFrame([("2020-03-01", "U", "S", None, 4, 1), ("2020-03-09", "N", "S", 1, 1, 0),
                                    ("2020-03-01", "A", "S", 5, 20, 2)], CASES)
    out = bag(mutate.merge_upsert(target, source, KEYS, ["cases", "deaths"]).collect())
    assert out[("2020-03-01", "A", "S", 5, 20, 2)] == 2
    assert out[("2020-03-01", "U", "S", None, 4, 1)] == 1
    assert out[("2020-03-09", "N", "S", 1, 1, 0)] == 1
    assert sum(out.values()) == 6
    with pytest.raises(ValueError):
        mutate.merge_upsert(target, source.unionByName(source), KEYS)


def _history(spark):
    t0 = dt.datetime(2021, 6, 1, 6, tzinfo=dt.timezone.utc)
    rows = [
        ("2020-03-01", "A", "S", 5, 10, 1, "insert", 0), ("2020-03-01", "U", "S", None, 3, 0, "insert", 0),
        ("2020-03-01", "A", "S", 5, 10, 1, "update_preimage", 1), ("2020-03-01", "A", "S", 5, 12, 1, "update_postimage", 1),
        ("2020-03-01", "U", "S", None, 3, 0, "delete", 1), ("2020-03-02", "B", "T", 14, 0, 0, "insert", 2),
        ("2020-03-02", "B", "T", 14, 0, 0, "insert", 2),
        ("2020-03-01", "A", "S", 5, 12, 1, "update_preimage", 3), ("2020-03-01", "A", "S", 5, 15, 2, "update_postimage", 3),
        ("2020-03-01", "A", "S", 5, 15, 2, "delete", 3),
    ]
    df = spark.createDataFrame([r + (t0 + dt.timedelta(days=r[-1]),) for r in rows],
                               CASES + ", _change_type string, _commit_version bigint, _commit_timestamp timestamp")
    return df.withColumn("date", F.to_date("date"))


def test_as_of_versions(spark):
    h = _history(spark)
    v0 = bag(ch.as_of_version(h, KEYS, 0).collect())
    assert v0 == bag([(dt.date(2020, 3, 1), "A", "S", 5, 10, 1), (dt.date(2020, 3, 1), "U", "S", None, 3, 0)])
    v2 = bag(ch.as_of_version(h, KEYS, 2).collect())
    assert v2 == bag([(dt.date(2020, 3, 1), "A", "S", 5, 12, 1), (dt.date(2020, 3, 2), "B", "T", 14, 0, 0)])
    v3 = bag(ch.as_of_version(h, KEYS, 3).collect())
    assert v3 == bag([(dt.date(2020, 3, 2), "B", "T", 14, 0, 0)])
    with pytest.raises(ValueError):
        ch.as_of_version(h, KEYS, 4)
    with pytest.raises(ValueError):
        ch.as_of_timestamp(h, KEYS, dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc))


def test_restore_law(spark):
    h = _history(spark)
    restore = ch.restore_changes(h, KEYS, 1, dt.datetime(2021, 7, 1, tzinfo=dt.timezone.utc))
    replayed = h.unionByName(restore)
    assert bag(ch.as_of_version(replayed, KEYS, 4).collect()) == bag(ch.as_of_version(h, KEYS, 1).collect())
    assert {r._commit_version for r in restore.collect()} == {4}


def test_capture_changes_law(spark):
    old = spark.createDataFrame(ROWS, CASES)
    new = spark.createDataFrame(ROWS[1:] + [("2020-03-05", "Z", "S", 9, 1, 1)], CASES)
    diff = ch.capture_changes(old, new).collect()
    inserts = bag(r[:6] for r in diff if r[6] == "insert")
    deletes = bag(r[:6] for r in diff if r[6] == "delete")
    assert bag(ROWS) - deletes + inserts == bag(ROWS[1:] + [("2020-03-05", "Z", "S", 9, 1, 1)])


def test_capture_changes_many_copies(spark):
    one = spark.createDataFrame([("2020-03-01", "A", "S", 5, 10, 1)], CASES)
    old = one.crossJoin(spark.range(25003).select()).unionByName(spark.createDataFrame(ROWS, CASES))
    new = spark.createDataFrame(ROWS, CASES)
    diff = ch.capture_changes(old, new)
    counts = {(r._change_type, r.cases): r["count"] for r in diff.groupBy("_change_type", "cases").count().collect()}
    assert counts == {("delete", 10): 25003}
