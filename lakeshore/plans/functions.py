"""Jobs that exercise the scalar functions the pipelines rely on, over the given tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.cases import county_cases
from lakeshore.plans.taxi import taxi_trips
from lakeshore.session import table_path


def fn_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Report dates read from text: strict ``to_date`` of the ISO text and a tolerant parse of
    other layouts, which gives null instead of failing."""
    return county_cases(spark, folder).select(
        "date", F.to_date("date").alias("report_date"),
        F.try_to_date("date", "yyyy/MM/dd").alias("slashed_date"))


FN_TO_DATE_SQL = """
SELECT date, CAST(date AS DATE) AS report_date, TRY_CAST(try_strptime(date, '%Y/%m/%d') AS DATE) AS slashed_date
FROM county_cases
"""


def fn_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and day of each report date."""
    d = F.to_date("date")
    return county_cases(spark, folder).select("date", F.year(d).alias("year"), F.month(d).alias("month"),
                                              F.dayofmonth(d).alias("day"))


FN_DATE_PARTS_SQL = """
SELECT date, CAST(year(CAST(date AS DATE)) AS INTEGER) AS year, CAST(month(CAST(date AS DATE)) AS INTEGER) AS month,
  CAST(day(CAST(date AS DATE)) AS INTEGER) AS day FROM county_cases
"""


def fn_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Broker message fields cast: key bytes to text, partition number to text, broker time to
    microseconds since the epoch, and offset to a decimal."""
    messages = spark.read.parquet(table_path(folder, "topic_messages"))
    return messages.select(F.col("key").cast("string").alias("key_text"),
                           F.col("partition").cast("string").alias("partition_text"),
                           F.unix_micros("timestamp").alias("timestamp_micros"),
                           F.col("offset").cast("decimal(20,0)").alias("offset_decimal"))


FN_CAST_SQL = """
SELECT decode(key) AS key_text, CAST("partition" AS VARCHAR) AS partition_text,
  epoch_us("timestamp") AS timestamp_micros, CAST("offset" AS DECIMAL(20,0)) AS offset_decimal
FROM topic_messages
"""


def fn_bits_and_strings(spark: SparkSession, folder: str, width: int = 9) -> DataFrame:
    """Zone numbers as binary digits, left-padded to ``width``, joined with a separator, and the
    digits read back as base-2 numbers."""
    pairs = taxi_trips(spark, folder).select("PULocationID", "DOLocationID").distinct()
    pu = F.lpad(F.bin("PULocationID"), width, "0")
    do = F.lpad(F.bin("DOLocationID"), width, "0")
    return pairs.select("PULocationID", "DOLocationID", pu.alias("pu_bits"), do.alias("do_bits"),
                        F.concat_ws("|", pu, do).alias("joined"),
                        F.conv(pu, 2, 10).cast("bigint").alias("pu_back"))


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Clickstream events written with one folder per event type, read back with the partition column."""
    from lakeshore.plans.shop import shop_events
    from lakeshore.session import scratch_path
    from lakeshore.sources import writes

    events = shop_events(spark, folder)
    target = scratch_path(spark, "partitioned")
    writes.write_table(events, target, partition_by=["event_type"])
    return spark.read.parquet(target).select(*events.columns)


WRITE_PARTITIONED_SQL = "SELECT * FROM shop_events"


def filter_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """Reports matching =, <, >, AND, IN and IS NULL predicates: Unknown-county rows without fips,
    or rows of two states with 10 to 1000 cases."""
    c = county_cases(spark, folder)
    unknown = (F.col("county") == "Unknown") & F.col("fips").isNull()
    ranged = F.col("state").isin("Corbrook", "Dungate") & (F.col("cases") > 10) & (F.col("cases") < 1000)
    return c.where(unknown | ranged)


FILTER_PREDICATES_SQL = """
SELECT * FROM county_cases
WHERE (county = 'Unknown' AND fips IS NULL) OR (state IN ('Corbrook', 'Dungate') AND cases > 10 AND cases < 1000)
"""


def flatten_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Commit records parsed into a struct and lifted to top-level columns (``commitInfo.*``)."""
    from lakeshore.operators.audit import parse_log

    parsed = parse_log(spark.read.parquet(table_path(folder, "commit_log")))
    return (parsed.where(F.col("commitInfo").isNotNull())
            .select("table_root", "version", "commitInfo.*")
            .select("table_root", "version", "timestamp", "userName", "operation", "readVersion",
                    "isolationLevel", "isBlindAppend", "userMetadata"))


FLATTEN_STRUCT_SQL = """
SELECT regexp_extract(log_file, '^(.*)/_log/[^/]*$', 1) AS table_root,
  CAST(regexp_extract(log_file, '/_log/0*(\\d+)\\.json$', 1) AS BIGINT) AS version,
  CAST(json_extract_string(action, '$.commitInfo.timestamp') AS BIGINT) AS "timestamp",
  json_extract_string(action, '$.commitInfo.userName') AS userName,
  json_extract_string(action, '$.commitInfo.operation') AS operation,
  CAST(json_extract_string(action, '$.commitInfo.readVersion') AS BIGINT) AS readVersion,
  json_extract_string(action, '$.commitInfo.isolationLevel') AS isolationLevel,
  CAST(json_extract_string(action, '$.commitInfo.isBlindAppend') AS BOOLEAN) AS isBlindAppend,
  json_extract_string(action, '$.commitInfo.userMetadata') AS userMetadata
FROM commit_log WHERE json_keys(action)[1] = 'commitInfo'
"""
