"""Jobs over clickstream exports (``shop_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators import quality, relational
from lakeshore.sources import files, writes
from lakeshore.session import scratch_path, table_path, unique_name


def shop_events(spark: SparkSession, folder: str) -> DataFrame:
    """The clickstream export table of ``folder``."""
    return spark.read.parquet(table_path(folder, "shop_events"))


def count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct sessions and users."""
    return shop_events(spark, folder).agg(F.countDistinct("user_session").alias("sessions"),
                                          F.countDistinct("user_id").alias("users"))


COUNT_DISTINCT_SQL = "SELECT count(DISTINCT user_session) AS sessions, count(DISTINCT user_id) AS users FROM shop_events"

DEFAULT_FILTER = [("event_type", "=", "cart"), ("price", ">=", 100), ("price", "<=", 500)]


def filter_tuples(spark: SparkSession, folder: str, conditions=None) -> DataFrame:
    """Events matching ``(column, op, value)`` conditions (default: carts priced 100 to 500)."""
    return relational.filter_tuples(shop_events(spark, folder), DEFAULT_FILTER if conditions is None else conditions)


FILTER_TUPLES_SQL = "SELECT * FROM shop_events WHERE event_type = 'cart' AND price >= 100 AND price <= 500"


def sample_rows(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A repeatable Bernoulli sample of the events."""
    return relational.sample_rows(shop_events(spark, folder), fraction, seed)


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session: the earliest event, then lowest product and price, then the rest."""
    return relational.dedupe_by_key(shop_events(spark, folder), ["user_session"],
                                    ["event_time", "product_id", "price"])


DEDUPE_BY_KEY_SQL = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session FROM (
  SELECT *, row_number() OVER (PARTITION BY user_session ORDER BY event_time NULLS FIRST, product_id NULLS FIRST,
    price NULLS FIRST, event_type NULLS FIRST, category_id NULLS FIRST, category_code NULLS FIRST,
    brand NULLS FIRST, user_id NULLS FIRST) AS rn
  FROM shop_events) WHERE rn = 1
"""


def create_as_select(spark: SparkSession, folder: str) -> DataFrame:
    """CTAS: priced events with the event date taken from the first ten characters of the time."""
    name = unique_name("priced_events")
    view = unique_name("shop_events_src")
    shop_events(spark, folder).createOrReplaceTempView(view)
    spark.sql(f"""CREATE TABLE {name} USING parquet LOCATION '{scratch_path(spark, "ctas")}' AS
                  SELECT to_date(substr(event_time, 1, 10)) AS event_date, event_type, product_id, price
                  FROM {view} WHERE price > 0""")
    return spark.table(name)


CREATE_AS_SELECT_SQL = """
SELECT CAST(substr(event_time, 1, 10) AS DATE) AS event_date, event_type, product_id, price
FROM shop_events WHERE price > 0
"""


def not_null_constraint(spark: SparkSession, folder: str,
                        required: tuple[str, ...] = ("event_time", "user_session", "brand")) -> DataFrame:
    """Null counts of the required columns; the write goes ahead only when all are zero."""
    rows = shop_events(spark, folder)
    counts = quality.null_counts(rows, list(required))
    if any(r.null_rows > 0 for r in counts.collect()):
        return counts
    writes.write_table(rows, scratch_path(spark, "required"))
    return counts


NOT_NULL_CONSTRAINT_SQL = """
SELECT 'event_time' AS column_name, count(*) FILTER (WHERE event_time IS NULL) AS null_rows FROM shop_events
UNION ALL SELECT 'user_session', count(*) FILTER (WHERE user_session IS NULL) FROM shop_events
UNION ALL SELECT 'brand', count(*) FILTER (WHERE brand IS NULL) FROM shop_events
"""


def write_sized_files(spark: SparkSession, folder: str, max_rows_per_file: int | None = 50_000,
                      file_count: int | None = None) -> DataFrame:
    """Events written with at most ``max_rows_per_file`` rows per file (or ``file_count`` files), read back."""
    target = scratch_path(spark, "sized")
    writes.write_table(shop_events(spark, folder), target, max_rows_per_file=max_rows_per_file,
                       file_count=file_count)
    return spark.read.parquet(target)


def scan_partition(spark: SparkSession, folder: str, value: str = "purchase",
                   columns: tuple[str, ...] = ("event_time", "brand", "price")) -> DataFrame:
    """Write the events partitioned by type, then read one partition's chosen columns.

    The filter on the partition column prunes folders at planning time (``PartitionFilters``), and
    the projection limits the Parquet ``ReadSchema`` to the chosen columns.
    """
    target = scratch_path(spark, "by-type")
    writes.write_table(shop_events(spark, folder), target, partition_by=["event_type"])
    return files.scan_partition(spark, target, {"event_type": value}, list(columns))


SCAN_PARTITION_SQL = "SELECT event_time, brand, price FROM shop_events WHERE event_type = 'purchase'"


def bloom_indexed_write(spark: SparkSession, folder: str, column: str = "user_session") -> DataFrame:
    """Events written with a Parquet Bloom filter on ``column``, read back."""
    from lakeshore.operators import layout

    target = scratch_path(spark, "bloom")
    layout.bloom_indexed_write(shop_events(spark, folder), target, column)
    return spark.read.parquet(target)


def cluster_by(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster on category, recluster on user, then drop the keys; the rows never change."""
    from lakeshore.operators import layout

    name = unique_name("events_clustered")
    rows = shop_events(spark, folder)
    layout.cluster_table(spark, rows, name, scratch_path(spark, "cluster"), ["category_id"])
    layout.cluster_table(spark, spark.table(name), name, scratch_path(spark, "recluster"), ["user_id"])
    layout.cluster_table(spark, spark.table(name), name, scratch_path(spark, "unclustered"), [])
    return spark.table(name)



def recluster_appended_events(spark: SparkSession, folder: str, cutoff: str = "2024-11-15") -> DataFrame:
    """Cluster the older events on the user, append the newer ones, and sort again only the files that overlap most."""
    from lakeshore.operators import layout
    from lakeshore.sources import tables

    root = scratch_path(spark, "clustered")
    events = shop_events(spark, folder)
    size = tables.files_needed(spark, table_path(folder, "shop_events"))
    older = events.where(F.col("event_time") < cutoff)
    older.repartitionByRange(8 * size, "user_id").sortWithinPartitions("user_id").write.parquet(root)
    events.where(F.col("event_time") >= cutoff).repartition(2 * size).write.mode("append").parquet(root)
    layout.recluster(spark, root, ["user_id"])
    return tables.read_live(spark, root)


RECLUSTER_APPENDED_EVENTS_SQL = "SELECT * FROM shop_events"


def shop_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per category the users who view, then put something in the cart, then buy."""
    steps = shop_events(spark, folder).groupBy("category_id", "user_id", "event_type", "event_time").agg(F.lit(1).alias("_one"))
    at = lambda kind: F.when(F.col("event_type") == F.lit(kind), F.col("event_time"))
    user = Window.partitionBy("category_id", "user_id")
    viewed = steps.withColumn("_viewed", F.min(at("view")).over(user)).where(F.col("_viewed").isNotNull())
    # The first cart after the first view leaves the most time for a purchase.
    users = viewed.groupBy("category_id", "user_id").agg(
        F.min(F.when(at("cart") >= F.col("_viewed"), F.col("event_time"))).alias("carted"), F.max(at("purchase")).alias("bought"))
    funnel = users.groupBy("category_id").agg(F.count("*").alias("viewers"), F.count("carted").alias("carters"),
                                              F.count_if(F.col("bought") >= F.col("carted")).alias("buyers"))
    return funnel.withColumn("conversion", F.col("buyers") / F.col("viewers"))


SHOP_FUNNEL_SQL = """
SELECT v.category_id, count(DISTINCT v.user_id) AS viewers, count(DISTINCT c.user_id) AS carters,
  count(DISTINCT p.user_id) AS buyers, count(DISTINCT p.user_id) / count(DISTINCT v.user_id) AS conversion
FROM (SELECT * FROM shop_events WHERE event_type = 'view') v
LEFT JOIN (SELECT * FROM shop_events WHERE event_type = 'cart') c
  ON c.category_id = v.category_id AND c.user_id = v.user_id AND c.event_time >= v.event_time
LEFT JOIN (SELECT * FROM shop_events WHERE event_type = 'purchase') p
  ON p.category_id = c.category_id AND p.user_id = c.user_id AND p.event_time >= c.event_time
GROUP BY v.category_id
"""


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read Parquet by path through SQL: the file is exposed as a view and queried by name."""
    view = unique_name("shop_events_view")
    spark.read.parquet(table_path(folder, "shop_events")).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


SCAN_PARQUET_SQL = "SELECT * FROM shop_events"


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select, rename, derive and drop columns in one projection (pruned at the Parquet scan)."""
    return (shop_events(spark, folder)
            .select(F.col("event_time").alias("event_at"), "event_type", "product_id", "price", "user_id",
                    F.to_date(F.substring("event_time", 1, 10)).alias("event_date"),
                    (F.col("event_type") == F.lit("purchase")).alias("is_purchase")))


PROJECT_COLUMNS_SQL = """
SELECT event_time AS event_at, event_type, product_id, price, user_id,
  CAST(substr(event_time, 1, 10) AS DATE) AS event_date, event_type = 'purchase' AS is_purchase
FROM shop_events
"""


WRITE_SIZED_FILES_SQL = "SELECT * FROM shop_events"
BLOOM_INDEXED_WRITE_SQL = "SELECT * FROM shop_events"
CLUSTER_BY_SQL = "SELECT * FROM shop_events"
