"""Streaming jobs over the broker messages, clickstream exports and the case change feed.

Each job follows its source table as a file stream, runs until it has caught up
(``availableNow``), and returns what its sink holds. Sinks and checkpoints live in a fresh folder
under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import changes as ch
from lakeshore.operators import medallion
from lakeshore.plans.cases import CASE_KEYS
from lakeshore.session import scratch_path, table_path
from lakeshore.sources.tables import read_stream
from lakeshore.streaming import pipelines, runner, stateful

UTC = dt.timezone.utc


def _stream(spark: SparkSession, folder: str, name: str, **options: str) -> DataFrame:
    path = table_path(folder, name)
    return read_stream(spark, path, spark.read.parquet(path).schema, **options)


def _batch_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    if pipelines._exists(spark, path):
        return runner.read_batches(spark, path)
    return spark.createDataFrame([], schema)


def bronze_land_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every broker message landed unparsed by a checkpointed stream, partitioned by UTC date."""
    work = scratch_path(spark, "bronze")
    pipelines.land_bronze(_stream(spark, folder, "topic_messages"), f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").select(*medallion.BRONZE_COLUMNS)


def silver_stream(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Bronze then silver as two streams; returns (silver rows, quarantined rows)."""
    work = scratch_path(spark, "medallion")
    messages = _stream(spark, folder, "topic_messages")
    pipelines.land_bronze(messages, f"{work}/bronze", f"{work}/cp-bronze")
    bronze = read_stream(spark, f"{work}/bronze", spark.read.parquet(f"{work}/bronze").schema)
    pipelines.clean_to_silver(bronze, f"{work}/silver", f"{work}/quarantine", f"{work}/cp-silver")
    landed = spark.read.parquet(f"{work}/bronze")
    return (_batch_rows(spark, f"{work}/silver", medallion.silver(landed).schema),
            _batch_rows(spark, f"{work}/quarantine", medallion.quarantine(landed).schema))


def medallion_top_categories_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship with bronze and silver run as streams and gold computed from the silver table."""
    silver, _ = silver_stream(spark, folder)
    return silver.transform(medallion.gold_daily_category_metrics).transform(medallion.top_categories)


def typed_message_ingest(spark: SparkSession, folder: str, fail_fast: bool = True) -> DataFrame:
    """Broker messages to typed rows partitioned by event type, exactly once; a malformed one stops the job."""
    work = scratch_path(spark, "typed")
    pipelines.typed_ingest(_stream(spark, folder, "topic_messages"), f"{work}/table", f"{work}/checkpoint",
                           fail_fast)
    return pipelines.read_typed(spark, f"{work}/table")


def valid_message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the well-formed broker messages; malformed ones are skipped."""
    return typed_message_ingest(spark, folder, fail_fast=False)


def stream_dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Broker messages without redelivered copies (earliest copy kept)."""
    work = scratch_path(spark, "dedupe")
    messages = _stream(spark, folder, "topic_messages")
    pipelines.dedupe_redeliveries(messages, f"{work}/table", f"{work}/checkpoint")
    return pipelines.read_first_arrivals(spark, f"{work}/table", messages.columns)


def _silver_of_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(spark, folder, "topic_messages").transform(medallion.bronze).transform(medallion.silver)


def hourly_event_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Events per event-time hour and type from a stream with four days of allowed lateness."""
    work = scratch_path(spark, "hourly")
    pipelines.hourly_counts(_silver_of_stream(spark, folder), f"{work}/table", f"{work}/checkpoint")
    return pipelines.latest_window_counts(spark, f"{work}/table")


def stream_watermark(spark: SparkSession, folder: str, backlog_share: float = 0.8) -> DataFrame:
    """Replay the oldest silver rows in event-time order, then take the others as they arrived; counts per minute.

    Under a ten-second watermark, rows that arrive late drop; their number is stored beside the counts."""
    from lakeshore.plans.clickstream import silver_rows, written

    work = scratch_path(spark, "watermark")
    silver = written(silver_rows(spark, folder), "silver")
    arrived = F.unix_micros("ingest_timestamp")
    now = silver.agg(F.percentile_approx(arrived, backlog_share, 10_000)).first()[0] or 0
    return pipelines.replay_in_event_time_order(spark, silver.where(arrived <= now), work, live=silver.where(arrived > now))


def stream_append(spark: SparkSession, folder: str) -> DataFrame:
    """The events copied by a checkpointed file stream."""
    work = scratch_path(spark, "append")
    pipelines.copy_stream(_stream(spark, folder, "shop_events"), f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table")


def stream_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the events as a stream, then stream that copy into a table of purchases only."""
    work = scratch_path(spark, "chain")
    events = _stream(spark, folder, "shop_events")
    pipelines.copy_stream(events, f"{work}/copy", f"{work}/cp-copy")
    copy = read_stream(spark, f"{work}/copy", events.schema)
    pipelines.copy_stream(copy.where(F.col("event_type") == F.lit("purchase")), f"{work}/purchases",
                          f"{work}/cp-purchases")
    return spark.read.parquet(f"{work}/purchases")


def stream_stamp_time(spark: SparkSession, folder: str, clock: dt.datetime | None = None) -> DataFrame:
    """The events copied by a stream, each stamped with its micro-batch time."""
    work = scratch_path(spark, "stamp")
    pipelines.stamp_time(_stream(spark, folder, "shop_events"), f"{work}/table", f"{work}/checkpoint", clock)
    return spark.read.parquet(f"{work}/table")


REPLICATE_OPTIONS = {"columns", "partition_column", "poll_interval"}


def stream_replicate(spark: SparkSession, folder: str,
                     columns: tuple[str, ...] = ("event_time", "event_type", "brand", "price"),
                     partition_column: str = "event_type", poll_interval: str = "2 seconds",
                     **options) -> DataFrame:
    """Continuously copy chosen columns into a table partitioned by type, polling every two seconds."""
    if options:
        raise ValueError(f"unknown options: {sorted(options)}")
    events = _stream(spark, folder, "shop_events")
    unknown = [c for c in list(columns) + [partition_column] if c not in events.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    work = scratch_path(spark, "replicate")
    pipelines.copy_stream(events.select(*columns), f"{work}/table", f"{work}/checkpoint",
                          partition_by=[partition_column], processing_time=poll_interval)
    return spark.read.parquet(f"{work}/table").select(*columns)


def stream_change_feed(spark: SparkSession, folder: str, starting_version: int = 0) -> DataFrame:
    """Change rows streamed from ``starting_version`` on."""
    work = scratch_path(spark, "feed")
    changes = _stream(spark, folder, "case_changes")
    pipelines.copy_stream(changes.where(F.col(ch.VERSION) >= F.lit(starting_version)), f"{work}/table",
                          f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").select(*changes.columns)


def stream_from_timestamp(spark: SparkSession, folder: str,
                          starting_timestamp: dt.datetime = dt.datetime(2021, 7, 1, tzinfo=UTC)) -> DataFrame:
    """Change rows streamed from the first commit at or after ``starting_timestamp``."""
    work = scratch_path(spark, "feed-ts")
    changes = _stream(spark, folder, "case_changes")
    pipelines.copy_stream(changes.where(F.col(ch.COMMIT_TS) >= F.lit(starting_timestamp)), f"{work}/table",
                          f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").select(*changes.columns)


def stream_ignore_deletes(changes: DataFrame, starting_version: int = 0, ending_version: int | None = None) -> DataFrame:
    """Inserted rows of a change stream's version range, passing over deletes.

    The job fails at the first version that updates rows."""
    spark = changes.sparkSession
    work = scratch_path(spark, "ignore-deletes")
    pipelines.ignore_deletes(changes, f"{work}/table", f"{work}/checkpoint", starting_version, ending_version)
    return _batch_rows(spark, f"{work}/table", changes.select(*ch.data_columns(changes)).schema)


def stream_ignore_changes(spark: SparkSession, folder: str, starting_version: int = 0) -> DataFrame:
    """Inserted and rewritten rows streamed past updates and deletes."""
    work = scratch_path(spark, "ignore-changes")
    pipelines.ignore_changes(_stream(spark, folder, "case_changes"), f"{work}/table", f"{work}/checkpoint",
                             starting_version)
    return spark.read.parquet(f"{work}/table")


def stream_skip_change_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted rows of versions that only insert, streamed with their version."""
    work = scratch_path(spark, "skip-commits")
    history = spark.read.parquet(table_path(folder, "case_changes"))
    pipelines.skip_change_commits(_stream(spark, folder, "case_changes"), history, f"{work}/table",
                                  f"{work}/checkpoint")
    return _batch_rows(spark, f"{work}/table", history.select(*ch.data_columns(history), ch.VERSION).schema)


def change_fanout_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Each micro-batch of the change feed written to two sinks, replay-safe."""
    work = scratch_path(spark, "fanout")
    changes = _stream(spark, folder, "case_changes")
    pipelines.fanout(changes, f"{work}/all_changes", f"{work}/deletes", f"{work}/checkpoint")
    cols = changes.columns
    all_rows = runner.read_batches(spark, f"{work}/all_changes").select(F.lit("all_changes").alias("sink"), *cols)
    deletes = _batch_rows(spark, f"{work}/deletes", changes.schema).select(F.lit("deletes").alias("sink"), *cols)
    return all_rows.unionByName(deletes)


def case_change_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed, batch by batch, into the county cases read with typed dates.

    The table is partitioned by report month, generated from the date key, so a batch rewrites only
    the months its changes fall in.
    """
    from lakeshore.plans.cases import dated_cases

    work = scratch_path(spark, "upsert")
    root = pipelines.upsert_stream(_stream(spark, folder, "case_changes"), f"{work}/table",
                                   dated_cases(spark, folder), f"{work}/checkpoint", CASE_KEYS,
                                   ["cases", "deaths"], partition_by="report_month",
                                   partition_expr=F.date_format("date", "yyyy-MM"))
    return pipelines.read_upserted(spark, root, ["date", "county", "state", "fips", "cases", "deaths"])


def user_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of users: runs of events at most 30 minutes apart, also those still open at the end."""
    work = scratch_path(spark, "visits")
    stateful.write_visits(_silver_of_stream(spark, folder), f"{work}/table", f"{work}/checkpoint")
    return stateful.read_visits(spark, f"{work}/table", f"{work}/checkpoint")


def state_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Counties, cases and deaths per state and day, kept current from the change feed."""
    work = scratch_path(spark, "totals")
    by = ["state", "date"]
    stateful.keep_totals(_stream(spark, folder, "case_changes"), f"{work}/table", f"{work}/checkpoint", by,
                         ["county", "fips"], ["cases", "deaths"])
    return stateful.read_totals(spark, f"{work}/table", by).withColumnRenamed("rows", "counties")


BRONZE_LAND_MESSAGES_SQL = """
SELECT key, value, topic, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS event_date FROM topic_messages
"""
STREAM_DEDUPE_REDELIVERIES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset", topic) AS rn
  FROM topic_messages) WHERE rn = 1
"""
STREAM_APPEND_SQL = "SELECT * FROM shop_events"
STREAM_CHAIN_SQL = "SELECT * FROM shop_events WHERE event_type = 'purchase'"
STREAM_REPLICATE_SQL = "SELECT event_time, event_type, brand, price FROM shop_events"
STREAM_CHANGE_FEED_SQL = "SELECT * FROM case_changes WHERE _commit_version >= 0"
STREAM_FROM_TIMESTAMP_SQL = "SELECT * FROM case_changes WHERE _commit_timestamp >= TIMESTAMPTZ '2021-07-01 00:00:00+00'"
STREAM_IGNORE_CHANGES_SQL = """
SELECT date, county, state, fips, cases, deaths FROM case_changes WHERE _change_type IN ('insert', 'update_postimage')
"""
STREAM_SKIP_CHANGE_COMMITS_SQL = """
SELECT date, county, state, fips, cases, deaths, _commit_version FROM case_changes
WHERE _change_type = 'insert'
  AND _commit_version NOT IN (SELECT _commit_version FROM case_changes WHERE _change_type <> 'insert')
"""
CHANGE_FANOUT_IDEMPOTENT_SQL = """
SELECT 'all_changes' AS sink, * FROM case_changes
UNION ALL SELECT 'deletes' AS sink, * FROM case_changes WHERE _change_type = 'delete'
"""


def _hourly_sql() -> str:
    from lakeshore.plans.clickstream import SILVER_CLEAN_MESSAGES_SQL

    return "WITH silver AS (" + SILVER_CLEAN_MESSAGES_SQL + """),
timed AS (
  SELECT event_type, CASE
    WHEN regexp_matches(event_time, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z$')
      THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_matches(event_time, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}$')
      THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
        - to_minutes(CAST((CASE WHEN substr(event_time, 20, 1) = '-' THEN -1 ELSE 1 END)
            * (CAST(substr(event_time, 21, 2) AS INTEGER) * 60 + CAST(substr(event_time, 24, 2) AS INTEGER)) AS BIGINT))
    WHEN regexp_matches(event_time, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC$')
      THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S')
    END AS t
  FROM silver)
SELECT date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end, event_type,
  count(*) AS events
FROM timed WHERE t IS NOT NULL GROUP BY 1, 2, 3
"""


HOURLY_EVENT_COUNTS_STREAM_SQL = _hourly_sql()


def _typed_sql() -> str:
    from lakeshore.plans.clickstream import SILVER_CLEAN_MESSAGES_SQL

    return ("WITH silver AS (" + SILVER_CLEAN_MESSAGES_SQL + """)
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM silver""")


TYPED_MESSAGE_INGEST_SQL = _typed_sql()
