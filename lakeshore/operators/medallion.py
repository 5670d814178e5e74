"""Bronze, silver and gold steps of the clickstream pipeline.

Each step is a plain ``DataFrame -> DataFrame`` function, so the same code runs on a batch read
and on a stream (``df.transform(bronze).transform(silver)``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.clickstream import FIELD_NAMES, parse_payload, payload_text, rejection_reason
from lakeshore.functions.dates import utc_date

BRONZE_COLUMNS = ["key", "value", "topic", "timestamp", "event_date"]
GOLD_COLUMNS = ["ingest_date", "category_id", "impressions", "min_price", "max_price", "avg_price"]


def bronze(messages: DataFrame) -> DataFrame:
    """Land broker messages unparsed: key, value, topic, broker time and its UTC date."""
    return messages.select("key", "value", "topic", "timestamp",
                           utc_date("timestamp").alias("event_date"))


def spread_for_parsing(rows: DataFrame) -> DataFrame:
    """Give the CPU-heavy parse about one task per core.

    A batch read of a few large files (or of one file with a single row group) yields fewer input
    partitions than cores; those rows are dealt round-robin across the cores first. Batch inputs with
    partitions for three quarters of the cores are left as they are: Spark packs many files into
    nearly as many partitions as cores, and one more task isn't worth a shuffle of all messages. A stream is always dealt out:
    a broker source gives one task per topic partition, far fewer than a cluster's cores.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming:
        return rows.repartition(cores)
    if 4 * rows.rdd.getNumPartitions() < 3 * cores:
        return rows.repartition(cores)
    return rows


def classify(bronze_rows: DataFrame) -> DataFrame:
    """Bronze rows plus the decoded text, the parsed payload and the rejection reason (null if kept).

    The payload is parsed once per row in a projection; the reason is then produced by a one-row
    generator over that projection. A filter on the reason therefore stays above the parse: the
    optimizer can neither push it below the shuffle that spreads the rows nor copy the JSON parse
    into every reference to it.
    """
    bronze_rows = spread_for_parsing(bronze_rows)
    cols = bronze_rows.columns
    parsed = bronze_rows.select(*cols, payload_text("value").alias("_text"))
    parsed = parsed.select(*cols, "_text", parse_payload(F.col("_text")).alias("_parsed"))
    reason = rejection_reason(F.col("value"), F.col("_text"), F.col("_parsed"))
    one = F.array(F.struct(F.col("_text").alias("_text"), F.col("_parsed.payload").alias("_payload"),
                           reason.alias("_reason")))
    return parsed.select(*cols, F.inline(one))


def without_accepted_text(classified: DataFrame) -> DataFrame:
    """Classified rows to be stored: only rejected ones keep their text, which no later step takes from the others."""
    return classified.withColumn("_text", F.when(F.col("_reason").isNotNull(), F.col("_text")))


def silver_from_classified(classified: DataFrame) -> DataFrame:
    """Accepted rows, flattened, with ingest date and broker time."""
    return (classified.where(F.col("_reason").isNull())
            .select(F.col("event_date").alias("ingest_date"),
                    F.col("timestamp").alias("ingest_timestamp"),
                    *[F.col("_payload")[n].alias(n) for n in FIELD_NAMES]))


def quarantine_from_classified(classified: DataFrame) -> DataFrame:
    """Rejected rows with their raw text and the reason."""
    return (classified.where(F.col("_reason").isNotNull())
            .select("topic", "timestamp", "event_date",
                    F.col("_text").alias("raw_text"), F.col("_reason").alias("reason")))


def silver(bronze_rows: DataFrame) -> DataFrame:
    """Parse, drop rejected payloads and flatten the clickstream fields."""
    return silver_from_classified(classify(bronze_rows))


def quarantine(bronze_rows: DataFrame) -> DataFrame:
    """The bronze rows that :func:`silver` rejects, with raw text and reason."""
    return quarantine_from_classified(classify(bronze_rows))


def gold_daily_category_metrics(silver_rows: DataFrame) -> DataFrame:
    """Rows, least, greatest and mean price per ingest date and category.

    A two-phase hash aggregate: each task pre-aggregates its rows, so a hot category costs one
    partial row per task in the shuffle.
    """
    price = F.col("price")
    return (silver_rows.groupBy("ingest_date", "category_id")
            .agg(F.count("product_id").alias("impressions"),
                 F.min(price).alias("min_price"),
                 F.max(price).alias("max_price"),
                 F.avg(price.cast("double")).alias("avg_price")))


def top_categories(gold: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest (ingest date, category) pairs; ties broken by date, then category (nulls first)."""
    return (gold.orderBy(F.col("impressions").desc(), F.col("ingest_date").asc(),
                         F.col("category_id").asc_nulls_first())
            .limit(k))


def medallion_top_categories(messages: DataFrame, k: int = 5) -> DataFrame:
    """Raw broker messages through bronze, silver and gold to the top k pairs."""
    return (messages.transform(bronze).transform(silver)
            .transform(gold_daily_category_metrics).transform(lambda g: top_categories(g, k)))
