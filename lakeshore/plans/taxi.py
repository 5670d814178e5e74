"""Jobs over taxi trips: aggregates, codecs, generated partitions, statistics and Z-order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.dates import utc_date
from lakeshore.operators import layout, quality, relational
from lakeshore.sources import catalog, tables, writes
from lakeshore.session import scratch_path, table_path, unique_name

DROPOFF_DATE = "tpep_dropoff_date"


def taxi_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The taxi trips table of ``folder``."""
    return spark.read.parquet(table_path(folder, "taxi_trips"))


def global_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Trip count, largest total amount and latest dropoff."""
    return taxi_trips(spark, folder).agg(F.count(F.lit(1)).alias("trips"),
                                         F.max("total_amount").alias("max_total_amount"),
                                         F.max("tpep_dropoff_datetime").alias("max_dropoff"))


GLOBAL_AGGREGATE_SQL = """
SELECT count(*) AS trips, max(total_amount) AS max_total_amount, max(tpep_dropoff_datetime) AS max_dropoff
FROM taxi_trips
"""


def cross_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every (vendor, payment type) pair."""
    trips = taxi_trips(spark, folder)
    return relational.cross_join(trips.select("VendorID").distinct(), trips.select("payment_type").distinct())


CROSS_JOIN_SQL = """
SELECT v.VendorID, p.payment_type FROM (SELECT DISTINCT VendorID FROM taxi_trips) v,
  (SELECT DISTINCT payment_type FROM taxi_trips) p
"""


def write_compressed(spark: SparkSession, folder: str, codec: str = "zstd") -> DataFrame:
    """Trips written with ``codec`` compression, read back."""
    target = scratch_path(spark, f"taxi-{codec}")
    writes.write_compressed(taxi_trips(spark, folder), target, codec)
    return spark.read.parquet(target)


def with_dropoff_date(trips: DataFrame) -> DataFrame:
    """Add the generated column: the UTC calendar date of the dropoff time (checked if supplied)."""
    return quality.with_generated(trips, DROPOFF_DATE, utc_date("tpep_dropoff_datetime"))


def dropoff_partitioned_table(spark: SparkSession, folder: str) -> str:
    """Trips as a catalog table partitioned by the generated dropoff date; returns its name."""
    name = unique_name("taxi")
    rows = writes.spread(with_dropoff_date(taxi_trips(spark, folder)), [DROPOFF_DATE])
    catalog.save_as_table(rows, name, scratch_path(spark, "taxi-by-dropoff"), partition_by=[DROPOFF_DATE])
    return name


def taxi_partition_by_dropoff_date(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with their generated dropoff date, as a table partitioned by it."""
    name = dropoff_partitioned_table(spark, folder)
    return spark.table(name)


def purge_partitions_before(spark: SparkSession, name: str, column: str, cutoff: dt.date) -> int:
    """Drop every partition of ``name`` whose ``column`` value lies before ``cutoff``."""
    stale = [p for p in catalog.list_partitions(spark, name)
             if p[column] != "__HIVE_DEFAULT_PARTITION__" and dt.date.fromisoformat(p[column]) < cutoff]
    catalog.purge_partitions(spark, name, stale)
    return len(stale)


def taxi_purge_stray_dates(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """Remove whole dropoff-date partitions before ``cutoff``; other partitions' files stay as they are."""
    name = dropoff_partitioned_table(spark, folder)
    purge_partitions_before(spark, name, DROPOFF_DATE, cutoff)
    return spark.table(name)


def zorder_key(spark: SparkSession, folder: str, width: int = 9) -> DataFrame:
    """Z-order value and dense equal-width bin of every pickup/dropoff zone pair."""
    pairs = taxi_trips(spark, folder).select("PULocationID", "DOLocationID").distinct()
    return layout.zorder_bins(pairs, "PULocationID", "DOLocationID", width)


def stats_table(spark: SparkSession, folder: str, files: int | None = None) -> str:
    """Trips clustered by pickup zone, by default in as many files as they fill, with per-file statistics."""
    root = scratch_path(spark, "taxi-stats")
    trips = taxi_trips(spark, folder)
    files = files or tables.files_needed(spark, table_path(folder, "taxi_trips"))
    trips.repartitionByRange(files, "PULocationID", F.xxhash64(*trips.columns)).write.parquet(root)
    layout.collect_file_stats(spark, root)
    return root


def collect_file_stats(spark: SparkSession, folder: str, n: int = 32) -> DataFrame:
    """Per-file statistics of the first ``n`` columns of a written trips table."""
    root = scratch_path(spark, "taxi-stats")
    writes.write_table(taxi_trips(spark, folder), root, file_count=tables.files_needed(spark, table_path(folder, "taxi_trips")))
    return layout.stats_long(layout.collect_file_stats(spark, root, n))


DEFAULT_SKIP_FILTER = [("PULocationID", "=", 1), ("trip_distance", ">", 10)]


def skip_files(spark: SparkSession, folder: str, conditions=None) -> DataFrame:
    """Trips matching filter tuples, reading only files whose statistics allow a match.

    The numbers of files opened and skipped are stored beside the table, in ``<table>-report``."""
    root = stats_table(spark, folder)
    report = layout.skip_files(spark, root, conditions or DEFAULT_SKIP_FILTER)
    counts = spark.createDataFrame([(report.files_opened, report.files_skipped)], "files_opened int, files_skipped int")
    counts.write.parquet(f"{root}-report")
    return report.rows


SKIP_FILES_SQL = "SELECT * FROM taxi_trips WHERE PULocationID = 1 AND trip_distance > 10"


def zorder_rewrite(spark: SparkSession, folder: str, files: int | None = None) -> DataFrame:
    """Trips rewritten in Z-order of pickup and dropoff zone; see :func:`zorder_any_columns`."""
    return zorder_any_columns(spark, folder, ("PULocationID", "DOLocationID"), files)


def zorder_any_columns(spark: SparkSession, folder: str,
                       columns: tuple[str, ...] = ("tpep_pickup_datetime", "RatecodeID", "store_and_fwd_flag"), files: int | None = None) -> DataFrame:
    """Trips rewritten in Z-order of any columns.

    How many files a search for one trip opens before and after is stored beside the table, in ``<table>-report``."""
    trips, target = taxi_trips(spark, folder), scratch_path(spark, "taxi-zorder-any")
    unknown = [c for c in columns if c not in trips.columns or columns.count(c) > 1]
    if unknown or not columns:
        raise ValueError(f"unknown or repeated columns: {unknown}")
    files = files or max(8, tables.files_needed(spark, table_path(folder, "taxi_trips")))
    at_random = scratch_path(spark, "taxi-random")
    trips.repartition(files).write.parquet(at_random)
    layout.zorder_rewrite(spark, trips, columns, target, files)
    known = trips.select(*columns).dropna().first()
    point = known.asDict() if known else {}
    opened = [layout.files_touching(layout.collect_file_stats(spark, root), point) for root in (at_random, target)]
    spark.createDataFrame([tuple(opened)], "files_before int, files_after int").write.parquet(f"{target}-report")
    return tables.read_live(spark, target)


ZORDER_ANY_COLUMNS_SQL = "SELECT * FROM taxi_trips"


def taxi_peak_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor and hour the greatest number of trips under way at once, and when that was first so.

    Trips are cut at the hours they reach into, so every hour is counted by itself and a busy vendor's trips are
    spread over many tasks."""
    hour = 3_600_000_000
    trips = taxi_trips(spark, folder).distinct().select(
        "VendorID", F.unix_micros("tpep_pickup_datetime").alias("a"), F.unix_micros("tpep_dropoff_datetime").alias("b")).where("a < b")
    hours = trips.withColumn("h", F.explode(F.sequence(F.floor(F.col("a") / hour), F.floor((F.col("b") - 1) / hour))))
    begin, end = F.greatest("a", F.col("h") * hour), F.col("h") * hour + hour
    steps = hours.select("VendorID", "h", (F.col("a") >= F.col("h") * hour).cast("int").alias("_new"), F.explode(F.array_compact(F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("more")), F.when(F.col("b") < end, F.struct(F.col("b").alias("at"), F.lit(-1).alias("more")))))).alias("_s"))
    moments = steps.groupBy("VendorID", "h", "_s.at").agg(F.sum("_s.more").alias("more"), F.sum(F.when(F.col("_s.more") == 1, F.col("_new"))).alias("new"))
    under_way = F.sum("more").over(Window.partitionBy("VendorID", "h").orderBy("at"))
    busiest = moments.withColumn("n", under_way).groupBy("VendorID", "h").agg(
        F.coalesce(F.sum("new"), F.lit(0)).alias("started"), F.max("n").alias("peak"), F.min_by("at", F.struct(-F.col("n"), F.col("at"))).alias("at"))
    return busiest.select("VendorID", F.timestamp_micros(F.col("h") * hour).alias("hour"), "started", "peak", F.timestamp_micros("at").alias("peak_time"))


TAXI_PEAK_TRIPS_SQL = """
WITH trips AS (SELECT DISTINCT * FROM taxi_trips WHERE tpep_pickup_datetime < tpep_dropoff_datetime),
t AS (SELECT VendorID, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM trips),
hours AS (SELECT *, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour FROM t),
starts AS (SELECT DISTINCT VendorID, hour, greatest(a, hour) AS at FROM hours),
busy AS (SELECT s.VendorID, s.hour, s.at, count(*) AS n FROM starts s JOIN hours h
  ON h.VendorID = s.VendorID AND h.hour = s.hour AND h.a <= s.at AND h.b > s.at GROUP BY ALL),
started AS (SELECT VendorID, hour, count(*) FILTER (WHERE a >= hour) AS started FROM hours GROUP BY ALL)
SELECT b.VendorID, b.hour, any_value(s.started) AS started, max(b.n) AS peak, arg_min(b.at, (-b.n, b.at)) AS peak_time
FROM busy b JOIN started s ON s.VendorID = b.VendorID AND s.hour = b.hour GROUP BY b.VendorID, b.hour
"""


def _interleave_sql(a: str, b: str, width: int) -> str:
    """SQL for the Z-order value of two columns (each term parenthesised: SQL gives the bit
    operators one precedence)."""
    terms = []
    for i in range(width):
        terms.append(f"((({a} >> {i}) & 1) << {2 * i + 1})")
        terms.append(f"((({b} >> {i}) & 1) << {2 * i})")
    return " | ".join(terms)


ZORDER_KEY_SQL = f"""
WITH p AS (SELECT DISTINCT PULocationID, DOLocationID FROM taxi_trips),
z AS (SELECT PULocationID, DOLocationID, CAST({_interleave_sql("PULocationID", "DOLocationID", 9)} AS BIGINT) AS z_value
      FROM p),
b AS (SELECT min(z_value) AS lo, max(z_value) AS hi FROM z),
k AS (SELECT z.*, CASE WHEN b.hi = b.lo THEN 1
             ELSE greatest(1, CAST(ceil(10.0 * (z_value - b.lo) / (b.hi - b.lo)) AS INTEGER)) END AS k FROM z, b)
SELECT PULocationID, DOLocationID, z_value, CAST(dense_rank() OVER (ORDER BY k) AS INTEGER) AS zbin FROM k
"""


WRITE_COMPRESSED_SQL = "SELECT * FROM taxi_trips"
ZORDER_REWRITE_SQL = "SELECT * FROM taxi_trips"
TAXI_PARTITION_BY_DROPOFF_DATE_SQL = """
SELECT *, CAST(timezone('UTC', tpep_dropoff_datetime) AS DATE) AS tpep_dropoff_date FROM taxi_trips
"""
TAXI_PURGE_STRAY_DATES_SQL = ("SELECT * FROM (" + TAXI_PARTITION_BY_DROPOFF_DATE_SQL
                              + ") WHERE tpep_dropoff_date >= DATE '2024-03-01'")
