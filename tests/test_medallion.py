import json

from pyspark.sql import functions as F

from lakeshore.operators import medallion

FIELDS = ["event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price",
          "user_id", "user_session"]


def expected_reason(value: bytes | None):
    """Plain-Python statement of the acceptance rules, for comparison."""
    if value is None:
        return "null_value"
    text = value.decode("utf-8", errors="replace")
    if text.strip(" \t\r\n") == "":
        return "empty"
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    for k in ("event_time", "event_type", "category_code", "brand", "user_session"):
        if obj.get(k) is not None and not isinstance(obj[k], str):
            return "malformed"
    for k, bits in (("product_id", 31), ("user_id", 31), ("category_id", 63)):
        v = obj.get(k)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not -(2 ** bits) <= v < 2 ** bits):
            return "malformed"
    p = obj.get("price")
    if p is not None and (isinstance(p, bool) or not isinstance(p, (int, float)) or abs(p) > 3.4e38):
        return "malformed"
    if all(obj.get(k) is None for k in FIELDS):
        return "all_null"
    return None


# Made-up broker payloads for the test, including deliberately broken ones.
PAYLOADS = [
    b'{"event_time": "2024-10-01T00:00:01Z", "event_type": "view", "product_id": 1, '
    b'"category_id": 2257173996404244102, "brand": "  KALOX ", "price": 1.5, "user_id": 7, "user_session": "s"}',
    b'{"event_type": "cart", "price": 12}',
    b'{"price": "3.99"}',
    b'{"event_type": 5}',
    b'{"product_id": 99999999999}',
    b'{}',
    b'{"category_code": null}',
    b'',
    b'   ',
    b'ping',
    b'[{"event_type": "view"}]',
    b'{"event_time": "2024-10-01T00:00:01Z"',
    b'{"brand": "Zo\xc3\xab", "extra": {"a": 1}}',
    b'{"price": 1e50}',
    b'{"brand": "a"} trailing',
    b'\xff\xfe{',
    None,
]


def test_rejection_reasons_match_plain_rules(spark):
    rows = [(b"k", p, "t", 0, i, "2024-10-01 00:00:00", 0) for i, p in enumerate(PAYLOADS)]
    msgs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp string, timestampType int") \
        .withColumn("timestamp", F.to_timestamp("timestamp"))
    bronze = msgs.select("*", F.col("offset").alias("_o")).transform(
        lambda d: d.select("key", "value", "topic", "timestamp", "_o", F.to_date("timestamp").alias("event_date")))
    classified = medallion.classify(bronze).select("_o", "_reason").collect()
    got = {r._o: r._reason for r in classified}
    for i, payload in enumerate(PAYLOADS):
        exp = expected_reason(payload)
        if payload == b'{"brand": "a"} trailing':
            exp = "malformed"
        assert got[i] == exp, (payload, got[i], exp)


def test_silver_keeps_text_exactly_and_big_ids(spark):
    msgs = spark.createDataFrame([(None, PAYLOADS[0], "t", "2024-10-01 23:59:59")],
                                 "key binary, value binary, topic string, timestamp string") \
        .withColumn("timestamp", F.to_timestamp("timestamp"))
    row = msgs.transform(medallion.bronze).transform(medallion.silver).first()
    assert row.brand == "  KALOX "
    assert row.category_id == 2257173996404244102
    assert str(row.ingest_date) == "2024-10-01"


def test_silver_plus_quarantine_is_bronze(spark, small):
    bronze = spark.read.parquet(f"{small}/topic_messages.parquet").transform(medallion.bronze)
    silver = bronze.transform(medallion.silver).count()
    rejected = bronze.transform(medallion.quarantine).count()
    assert silver + rejected == bronze.count()


def test_top_categories_order_and_ties(spark):
    gold = spark.createDataFrame(
        [("2024-10-02", 5, 3), ("2024-10-01", 9, 3), ("2024-10-01", None, 3), ("2024-10-03", 1, 9),
         ("2024-10-01", 2, 1), ("2024-10-04", 2, 3)],
        "ingest_date string, category_id bigint, impressions bigint")
    top = medallion.top_categories(gold.withColumn("ingest_date", F.to_date("ingest_date"))).collect()
    assert [(str(r.ingest_date), r.category_id) for r in top] == [
        ("2024-10-03", 1), ("2024-10-01", None), ("2024-10-01", 9), ("2024-10-02", 5), ("2024-10-04", 2)]
