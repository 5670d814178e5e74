from lakeshore.operators import layout, medallion
from lakeshore.plans import shop
from lakeshore.session import scratch_path
from lakeshore.sources import files, writes


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_read_prunes_folders_and_columns(spark, small):
    root = scratch_path(spark, "by-type")
    writes.write_table(shop.shop_events(spark, small), root, partition_by=["event_type"])
    df = files.scan_partition(spark, root, {"event_type": "purchase"}, ["event_time", "brand", "price"])
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(event_type" in plan and "purchase" in plan
    assert "ReadSchema: struct<event_time:string,brand:string,price:float>" in plan


def test_tuple_filters_reach_the_scan(spark, small):
    plan = plan_of(shop.filter_tuples(spark, small))
    assert "PushedFilters: [IsNotNull(event_type), IsNotNull(price), EqualTo(event_type,cart)" in plan


def test_payload_is_parsed_once(spark, small):
    bronze = spark.read.parquet(f"{small}/topic_messages.parquet").transform(medallion.bronze)
    plan = plan_of(medallion.silver(bronze))
    assert plan.count("from_json(") == 1


def test_delete_predicate_reaches_the_scan(spark, small):
    from lakeshore.plans import cases
    plan = plan_of(cases.delete_where(spark, small))
    assert "PushedFilters: [Or(" in plan


def test_file_statistics_of_texts_need_no_sort(spark, small):
    plan = plan_of(layout.file_stats_wide(shop.shop_events(spark, small)))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_stored_messages_hold_text_only_where_rejected(spark):
    # Made-up payloads: one event, one that is no JSON.
    rows = spark.createDataFrame([(bytearray(b'{"user_id": 1}'),), (bytearray(b"{oops"),)], "value binary")
    stored = medallion.without_accepted_text(medallion.classify(rows)).select("_text", "_reason").collect()
    assert sorted(map(tuple, stored), key=str) == [("{oops", "malformed"), (None, None)]
