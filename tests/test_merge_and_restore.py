"""Merges with the caller's clauses, restores, appends that add columns and Z-order on several columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import changes as ch
from lakeshore.operators import layout, mutate, quality
from lakeshore.operators.mutate import Clause


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


@pytest.fixture
def stock(spark):
    return spark.createDataFrame([(1, "a", 10), (1, "a", 11), (2, "b", 20), (None, "n", 30), (4, "d", 40)], "id int, name string, n int")


@pytest.fixture
def orders(spark):
    return spark.createDataFrame([(1, 5, "take"), (2, 0, "drop"), (None, 7, "take"), (8, 3, "take"), (9, 0, "drop")], "id int, n long, kind string")


def test_first_clause_that_applies_acts(stock, orders):
    out = mutate.merge(stock, orders, ["id"], [
        Clause("delete", when=F.col("source.kind") == "drop"),
        Clause("update", {"n": F.col("target.n") - F.col("source.n")}, F.col("target.n") > 10),
        Clause("update", {"name": F.lit("low")}),
        Clause("insert", {"id": F.col("source.id"), "n": F.col("source.n") * 2}, F.col("source.kind") == "take")])
    assert out.schema.simpleString() == stock.schema.simpleString()
    assert rows(out) == sorted([(1, "low", 10), (1, "a", 6), (None, "n", 23), (4, "d", 40), (8, None, 6)], key=repr)


def test_merge_without_inserts_and_with_bad_clauses(stock, orders):
    assert rows(mutate.merge(stock, orders, ["id"], [Clause("delete")])) == [(4, "d", 40)]
    with pytest.raises(ValueError, match="unknown columns"):
        mutate.merge(stock, orders, ["id"], [Clause("update", {"price": F.lit(1)})])
    with pytest.raises(ValueError, match="several rows"):
        mutate.merge(stock, orders.union(orders), ["id"], [Clause("delete")])
    with pytest.raises(ValueError, match="action"):
        Clause("replace")


def test_restore_to_a_time_equals_restore_to_its_version(spark):
    day = [dt.datetime(2021, 6, d, tzinfo=dt.timezone.utc) for d in range(1, 5)]
    history = spark.createDataFrame(
        [(1, 10, "insert", 0, day[0]), (2, 20, "insert", 0, day[0]), (1, 10, "update_preimage", 1, day[1]),
         (1, 11, "update_postimage", 1, day[1]), (2, 20, "delete", 2, day[2]), (3, 30, "insert", 2, day[2])],
        "id int, n int, _change_type string, _commit_version long, _commit_timestamp timestamp")
    back = ch.restore_changes(history, ["id"], day[1] + dt.timedelta(hours=5), day[3])
    assert rows(back.select("id", "n", "_change_type", "_commit_version")) == [(2, 20, "insert", 3), (3, 30, "delete", 3)]
    assert rows(ch.as_of_version(history.union(back), ["id"], 3)) == [(1, 11), (2, 20)]
    with pytest.raises(ValueError, match="before the first commit"):
        ch.restore_changes(history, ["id"], day[0] - dt.timedelta(days=1), day[3])


def test_append_adds_columns_without_rewriting(spark, tmp_path):
    root = str(tmp_path / "table")
    spark.createDataFrame([(1, "a")], "id int, name string").write.parquet(root)
    old = set(spark.read.parquet(root).inputFiles())
    table = quality.append_evolving(spark.createDataFrame([("x", 2)], "source string, id long"), root)
    assert table.columns == ["id", "name", "source"]
    assert rows(table) == [(1, "a", None), (2, None, "x")]
    assert old < set(table.inputFiles())


def test_zorder_on_three_columns_of_any_type(spark, tmp_path):
    frame = spark.range(4000).select(
        (F.col("id") % 20).alias("a"), F.when(F.col("id") % 50 > 0, F.chr(65 + F.floor(F.col("id") / 20) % 20)).alias("b"),
        F.date_add(F.lit("2024-01-01").cast("date"), F.floor(F.col("id") / 400).cast("int")).alias("c"))
    before, after = str(tmp_path / "before"), str(tmp_path / "after")
    frame.repartition(16).write.parquet(before)
    layout.zorder_rewrite(spark, frame, ["a", "b", "c"], after, files=16)
    assert rows(spark.read.parquet(after)) == rows(frame)
    point = {"a": 3, "b": "C", "c": dt.date(2024, 1, 3)}

    def opened(root):
        files = spark.read.parquet(root).groupBy(F.input_file_name()).agg(
            *[f(c).alias(p + c) for c in point for p, f in ((layout.MIN, F.min), (layout.MAX, F.max))])
        return layout.files_touching(files, point)
    assert opened(after) <= 4 < opened(before)
