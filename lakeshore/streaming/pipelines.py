"""Streaming jobs. Each takes a streaming DataFrame (or a source path), output paths and a checkpoint.

The same batch transforms of :mod:`lakeshore.operators` run inside the streams; stateful
bookkeeping that must survive restarts lives either in Spark's state store (watermarked
aggregations) or in sinks keyed by micro-batch id, so a replayed batch replaces its own output.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeshore.functions.clickstream import FIELD_NAMES
from lakeshore.functions.dates import parse_event_instant
from lakeshore.operators import changes as ch
from lakeshore.operators import medallion
from lakeshore.sources import writes
from lakeshore.sources.tables import read_live
from lakeshore.streaming import runner


def _exists(spark: SparkSession, path: str) -> bool:
    from lakeshore.sources.catalog import location_has_data
    return location_has_data(spark, path)


# --------------------------------------------------------------------------- broker messages

def land_bronze(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Land every message unparsed, partitioned by UTC date; resumes from ``checkpoint``."""
    runner.run_until_caught_up(runner.to_parquet(messages.transform(medallion.bronze), path, checkpoint,
                                                 partition_by=["event_date"]))


def clean_to_silver(bronze_stream: DataFrame, silver_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Split each bronze micro-batch into silver rows and quarantined rejects (both idempotent).

    Between the two writes only what they take is kept: single fields, and the text of rejected messages alone.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = medallion.without_accepted_text(medallion.classify(batch)).select(
            "topic", "timestamp", "event_date", "_text", "_reason", "_payload.*").persist()
        classified = kept.withColumn("_payload", F.struct(*FIELD_NAMES))
        runner.write_batch(medallion.silver_from_classified(classified), silver_path, batch_id)
        runner.write_batch(medallion.quarantine_from_classified(classified), quarantine_path, batch_id)
        kept.unpersist()
    runner.run_until_caught_up(runner.for_each_batch(bronze_stream, handle, checkpoint))


EXACT_TYPE = "event_type_sent"


def typed_ingest(messages: DataFrame, path: str, checkpoint: str, fail_fast: bool = True) -> None:
    """Broker JSON to typed clickstream rows partitioned by event type, exactly once.

    With ``fail_fast`` a rejected payload raises inside the micro-batch, so the batch is never
    committed and the query stops with the error; otherwise rejected payloads are skipped.
    """
    classified = medallion.classify(messages.transform(medallion.bronze))
    reason = F.col("_reason")
    if fail_fast:
        stop = F.when(reason.isNotNull(), F.raise_error(F.concat(
            F.lit("rejected payload ("), reason, F.lit(") on topic "), F.col("topic"))))
        checked = classified.where(F.coalesce(stop.cast("boolean"), F.lit(True)))
    else:
        checked = classified.where(reason.isNull())
    # A folder name can't tell an empty event type from a missing one, so the text itself stays in the files.
    rows = checked.select(*[F.col("_payload")[n].alias(n) for n in FIELD_NAMES], F.col("_payload.event_type").alias(EXACT_TYPE))
    runner.run_until_caught_up(runner.to_parquet(rows, path, checkpoint, partition_by=["event_type"]))


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    """The rows written by :func:`typed_ingest`, event types exactly as they were sent."""
    return spark.read.parquet(path).withColumn("event_type", F.col(EXACT_TYPE)).select(*FIELD_NAMES)


def message_digest() -> Column:
    """SHA-256 of (key, value) with null markers: the identity of a message's copies."""
    def part(c: str):
        return F.coalesce(F.concat(F.lit(b"\x01"), F.col(c)), F.lit(b"\x00"))
    return F.sha2(F.concat(part("key"), F.lit(b"|"), part("value")), 256)


DEDUPE_ORDER = ["timestamp", "partition", "offset", "topic"]


def dedupe_redeliveries(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Keep the first arrival of each (key, value): earliest time, then partition, then offset.

    Copies are grouped by a SHA-256 digest of key and value. A streaming ``min_by`` aggregation
    keeps the earliest copy per digest in Spark's state store (JVM side, spilled by the state store
    provider); in update mode each micro-batch emits only the digests whose earliest copy changed,
    written under its batch id. :func:`read_first_arrivals` takes the earliest emitted copy per
    digest, so the result is exact however far apart copies arrive, and each batch costs work in
    proportion to its own rows.
    """
    cols = messages.columns
    order = F.struct(*[F.col(c) for c in DEDUPE_ORDER])
    best = (messages.withColumn("_digest", message_digest())
            .groupBy("_digest").agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_m"))
            .select("_digest", "_m.*"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(batch, path, batch_id)
    runner.run_until_caught_up(runner.for_each_batch(best, handle, checkpoint, output_mode="update"))


def read_first_arrivals(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The deduplicated messages written by :func:`dedupe_redeliveries`."""
    rows = spark.read.parquet(path)
    order = F.struct(*[F.col(c) for c in DEDUPE_ORDER])
    return (rows.groupBy("_digest").agg(F.min_by(F.struct(*[F.col(c) for c in columns]), order).alias("_m"))
            .select("_m.*"))


def hourly_counts(silver_stream: DataFrame, path: str, checkpoint: str, lateness: str = "4 days") -> None:
    """Events per hour of event time and type; rows up to ``lateness`` behind still count.

    A watermarked windowed count in update mode: each micro-batch emits the new totals of the
    windows it touched, written under its batch id; the latest total per window is the answer.
    """
    instant = parse_event_instant("event_time")
    counted = (silver_stream.withColumn("_t", instant).where(F.col("_t").isNotNull())
               .withWatermark("_t", lateness)
               .groupBy(F.window("_t", "1 hour"), "event_type").count()
               .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                       "event_type", F.col("count").alias("events")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(batch, path, batch_id)
    runner.run_until_caught_up(runner.for_each_batch(counted, handle, checkpoint, output_mode="update"))


def latest_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """The latest total per window and type among the update batches."""
    rows = spark.read.parquet(path)
    keys = ["window_start", "event_type"]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct("window_end", "events"), runner.BATCH_COLUMN).alias("_l"))
            .select("window_start", "_l.window_end", "event_type", "_l.events"))


def minute_counts(stream: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """Events per minute of event time and type under a ``delay`` watermark (append mode).

    Rows more than ``delay`` behind the greatest event time of earlier micro-batches are dropped by
    the stateful aggregation; a window is written once the watermark passes its end.
    """
    return (stream.withColumn("event_ts", parse_event_instant("event_time"))
            .where(F.col("event_ts").isNotNull()).withWatermark("event_ts", delay)
            .groupBy(F.window("event_ts", "1 minute"), "event_type").count()
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "event_type", F.col("count").alias("events")))


def in_steps(rows: DataFrame, order: Column, steps: int, path: str) -> Iterator[DataFrame]:
    """The rows in ``steps`` parts of about equal size, one after another by ``order``; each is stored once."""
    spark = rows.sparkSession
    shares = [i / steps for i in range(1, steps)]
    cuts = rows.select(F.percentile_approx(F.unix_micros(order), shares, 10_000)).first()[0] if shares else []
    step = F.size(F.filter(F.lit(sorted(set(cuts or []))).cast("array<bigint>"), lambda cut: cut < F.unix_micros(order)))
    rows.withColumn("step", step).write.partitionBy("step").parquet(path)
    for found in sorted(r.step for r in spark.read.parquet(path).select("step").distinct().collect()):
        yield spark.read.schema(rows.schema).parquet(f"{path}/step={found}")


def replay_in_event_time_order(spark: SparkSession, backlog: DataFrame, work: str, chunks: int = 4,
                               delay: str = "10 seconds", live: DataFrame | None = None, arrival: str = "ingest_timestamp",
                               live_chunks: int = 8) -> DataFrame:
    """Replay a backlog through :func:`minute_counts` in event-time order, then follow ``live`` rows as they arrive.

    Every chunk becomes one file, and the stream takes one file for each micro-batch, so the watermark advances
    chunk by chunk; take more chunks for a longer backlog. No row of the backlog is late. Live rows come by
    their ``arrival`` time, and those drop whose window lay behind the watermark already one micro-batch earlier
    (Spark lets others in). A last row, too far ahead for its own
    window to close, moves the watermark past all others, so the windows still open at the end are written
    too. Rows without a readable event time are not counted. Returns the counts written; the numbers of counted
    and dropped rows are stored in ``<work>/report``.
    """
    schema = backlog.schema
    files = f"{work}/arrivals"
    parts = [(backlog, None, chunks)] + ([(live, F.col(arrival), live_chunks)] if live is not None else [])
    for i, (rows, order, steps) in enumerate(parts):
        timed = rows.withColumn("_ts", parse_event_instant("event_time")).where(F.col("_ts").isNotNull())
        for part in in_steps(timed, F.col("_ts") if order is None else order, steps, f"{work}/staged-{i}"):
            part.coalesce(1).write.mode("append").parquet(files)
    if not _exists(spark, files):
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, event_type string, events bigint")
    readable, latest = spark.read.parquet(files).agg(F.count("*"), F.max("_ts")).first()
    ahead = F.lit(latest).cast("timestamp") + F.expr("interval 61 seconds") + F.lit(delay).cast("interval")
    closing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields}
    closing["event_time"] = F.date_format(F.to_utc_timestamp(ahead, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    spark.range(1).coalesce(1).select(*[c.alias(name) for name, c in closing.items()]).write.mode("append").parquet(files)
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(files)
    runner.run_until_caught_up(runner.to_parquet(minute_counts(source, delay), f"{work}/counts", f"{work}/checkpoint"))
    counts = spark.read.parquet(f"{work}/counts")
    counted = F.coalesce(F.sum("events"), F.lit(0))
    counts.agg(counted.alias("counted"), (F.lit(readable) - counted).alias("dropped")).write.parquet(f"{work}/report")
    return counts


# --------------------------------------------------------------------------- change feeds

def copy_stream(stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
                processing_time: str | None = None) -> None:
    """Copy a stream to Parquet; with ``processing_time`` poll until caught up, then stop."""
    query = runner.to_parquet(stream, path, checkpoint, partition_by, processing_time)
    if processing_time:
        query.processAllAvailable()
        query.stop()
        if query.exception() is not None:
            raise query.exception()
    else:
        runner.run_until_caught_up(query)


def ignore_deletes(changes: DataFrame, path: str, checkpoint: str, starting_version: int = 0,
                   ending_version: int | None = None) -> None:
    """Stream inserted rows, passing over deletes; stop at the first version that updates rows.

    Rows of versions before the first update are written; nothing from that version on.
    """
    in_range = ch.changes_by_version(changes, starting_version, ending_version)
    data = ch.data_columns(changes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        first_update = batch.where(F.col(ch.CHANGE_TYPE).isin(ch.PRE, ch.POST)).agg(F.min(ch.VERSION)).first()[0]
        inserts = batch.where(F.col(ch.CHANGE_TYPE) == F.lit(ch.INSERT))
        if first_update is not None:
            inserts = inserts.where(F.col(ch.VERSION) < F.lit(first_update))
        runner.write_batch(inserts.select(*data), path, batch_id)
        if first_update is not None:
            raise RuntimeError(f"version {first_update} updates existing rows; the stream stops here")
    runner.run_until_caught_up(runner.for_each_batch(in_range, handle, checkpoint))


def ignore_changes(changes: DataFrame, path: str, checkpoint: str, starting_version: int = 0) -> None:
    """Stream inserts and after-images from ``starting_version``; deletes and before-images give nothing."""
    rows = (changes.where((F.col(ch.VERSION) >= F.lit(starting_version))
                          & F.col(ch.CHANGE_TYPE).isin(ch.INSERT, ch.POST))
            .select(*ch.data_columns(changes)))
    runner.run_until_caught_up(runner.to_parquet(rows, path, checkpoint))


def skip_change_commits(changes: DataFrame, history: DataFrame, path: str, checkpoint: str) -> None:
    """Stream inserts of versions that only insert; whole versions with any other change are skipped.

    Whether a version changes rows is judged on the change table (``history``), so a version split
    across micro-batches is judged the same way in each. A batch reads the history of its own range
    of versions only.
    """
    data = ch.data_columns(changes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min(ch.VERSION), F.max(ch.VERSION)).first()
        changing = (history.where(F.col(ch.VERSION).between(first, last) & (F.col(ch.CHANGE_TYPE) != F.lit(ch.INSERT)))
                    .select(ch.VERSION).distinct())
        # one row per changing version: broadcast while that count is bounded, else a shuffle join
        side = F.broadcast(changing) if changing.count() <= 1_000_000 else changing
        kept = (batch.where(F.col(ch.CHANGE_TYPE) == F.lit(ch.INSERT)).join(side, ch.VERSION, "left_anti"))
        runner.write_batch(kept.select(*data, ch.VERSION), path, batch_id)
    runner.run_until_caught_up(runner.for_each_batch(changes, handle, checkpoint))


def fanout(changes: DataFrame, all_path: str, deletes_path: str, checkpoint: str) -> None:
    """Write each micro-batch to two sinks; a retried or replayed batch replaces its own output."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        runner.write_batch(batch, all_path, batch_id)
        runner.write_batch(batch.where(F.col(ch.CHANGE_TYPE) == F.lit(ch.DELETE)), deletes_path, batch_id)
        batch.unpersist()
    runner.run_until_caught_up(runner.for_each_batch(changes, handle, checkpoint))


KEY_VERSION, TOMBSTONE = "_key_version", "_tombstone"


def reduce_batch(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: the latest change of the batch, its version, and whether the batch deleted the key."""
    data = ch.data_columns(batch)
    rows = batch.where(F.col(ch.CHANGE_TYPE) != F.lit(ch.PRE))
    value = F.struct(*[F.col(c) for c in data if c not in keys], F.col(ch.CHANGE_TYPE), F.col(ch.VERSION))
    values = [c for c in data if c not in keys]
    return (rows.groupBy(*keys).agg(F.max_by(value, ch.change_order(values)).alias("_c"),
                                    F.max(F.col(ch.CHANGE_TYPE) == F.lit(ch.DELETE)).alias("_deleted"))
            .select(*[F.col(k) for k in keys], *[F.col("_c")[c].alias(c) for c in data if c not in keys],
                    F.col("_c")[ch.CHANGE_TYPE].alias(ch.CHANGE_TYPE), F.col("_c")[ch.VERSION].alias(ch.VERSION),
                    "_deleted"))


def _on(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str = ""):
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[prefix + k])
    return cond


def upsert_batch(target: DataFrame, batch: DataFrame, keys: Sequence[str], update: Sequence[str]) -> DataFrame:
    """Apply one micro-batch of changes to a versioned target, as if merged in version order.

    Target rows carry the version of the last change applied to their key (``_key_version``) and
    deleted keys stay as tombstones. Per key, among the changes newer than that version: a final
    delete leaves a tombstone; a key deleted earlier and written again ends as one row; otherwise
    matched rows take the new values and an unmatched key is inserted once. A change not newer than
    the key's version changes no values, but a late delete still collapses the key's repeated rows
    to one, as it would have done in version order.

    Two shuffles: one aggregation over target keys and changes decides what happens to each key
    (partial aggregates, so a hot key costs one row per task), and one join applies the decisions.
    """
    data = [c for c in target.columns if c not in (KEY_VERSION, TOMBSTONE)]
    rest = [c for c in data if c not in keys]
    is_delete = F.col(ch.CHANGE_TYPE) == F.lit(ch.DELETE)
    changes = batch.where(F.col(ch.CHANGE_TYPE) != F.lit(ch.PRE)).select(
        *keys, F.lit(None).cast("bigint").alias("_tver"), F.lit(False).alias("_live"),
        F.lit(None).alias("_trow").cast(_struct_of(target, rest)),
        F.struct(*[F.col(c) for c in rest], F.col(ch.CHANGE_TYPE), F.col(ch.VERSION)).alias("_c"),
        ch.change_order(rest).alias("_o"), F.when(is_delete, F.col(ch.VERSION)).alias("_del"))
    targets = target.select(
        *keys, F.col(KEY_VERSION).alias("_tver"), (~F.col(TOMBSTONE)).alias("_live"),
        F.when(~F.col(TOMBSTONE), F.struct(*[F.col(c) for c in rest])).alias("_trow"),
        F.lit(None).cast(changes.schema["_c"].dataType).alias("_c"),
        F.lit(None).cast(changes.schema["_o"].dataType).alias("_o"), F.lit(None).cast("bigint").alias("_del"))
    per_key = targets.unionByName(changes).groupBy(*keys).agg(
        F.max("_tver").alias("seen"), F.max("_live").alias("has_live"),
        F.min_by("_trow", "_trow").alias("rep"), F.max_by("_c", "_o").alias("last"),
        F.max("_del").alias("max_del"), F.min("_del").alias("min_del"))
    seen, last = F.col("seen"), F.col("last")
    fresh = last.isNotNull() & (seen.isNull() | (last[ch.VERSION] > seen))
    deleted_fresh = F.col("max_del").isNotNull() & (seen.isNull() | (F.col("max_del") > seen))
    late_delete = seen.isNotNull() & F.col("min_del").isNotNull() & (F.col("min_del") <= seen)
    live = F.coalesce(F.col("has_live"), F.lit(False))
    action = (F.when(fresh & (last[ch.CHANGE_TYPE] == F.lit(ch.DELETE)), F.lit("tomb"))
              .when(fresh & (deleted_fresh | late_delete | ~live), F.lit("single"))
              .when(fresh, F.lit("update"))
              .when(late_delete & live, F.lit("collapse")))
    decisions = per_key.select(*keys, action.alias("_action"), "last", "rep", "seen").where(
        F.col("_action").isNotNull())
    dec = decisions.select(*[F.col(k).alias("_d_" + k) for k in keys], "_action", "last")
    joined = target.join(dec, _on(target, dec, keys, "_d_"), "left")
    act = F.col("_action")
    kept = joined.where(act.isNull() | (act == F.lit("update")) & ~F.col(TOMBSTONE)).select(
        *[F.when(act == F.lit("update"), F.col("last")[c]).otherwise(F.col(c)).alias(c) if c in update
          else F.col(c) for c in data],
        F.when(act == F.lit("update"), F.col("last")[ch.VERSION]).otherwise(F.col(KEY_VERSION)).alias(KEY_VERSION),
        F.col(TOMBSTONE))
    fresh_rows = decisions.where(act.isin("single", "tomb", "collapse")).select(
        *[F.col(c) if c in keys else
          F.when(act == F.lit("single"), F.col("last")[c]).when(act == F.lit("collapse"), F.col("rep")[c])
          .cast(target.schema[c].dataType).alias(c) for c in data],
        F.when(act == F.lit("collapse"), F.col("seen")).otherwise(F.col("last")[ch.VERSION]).alias(KEY_VERSION),
        (act == F.lit("tomb")).alias(TOMBSTONE))
    return kept.unionByName(fresh_rows)


def _struct_of(target: DataFrame, cols: Sequence[str]):
    """The struct type of ``cols`` of ``target``."""
    from pyspark.sql.types import StructType
    return StructType([target.schema[c] for c in cols])


def upsert_stream(changes: DataFrame, target_root: str, initial: DataFrame, checkpoint: str,
                  keys: Sequence[str], update: Sequence[str], partition_by: str,
                  partition_expr: Column | None = None) -> str:
    """Merge a change stream into a table partitioned by ``partition_by``.

    ``partition_by`` is one of the keys, or the name of a column generated by ``partition_expr``
    from key columns only (for example the month of a date key), so every change of a key falls in
    the key's own partition.

    Each micro-batch rewrites only the partitions its changes touch. Their new contents are first
    written to ``_staging/<feed>/batch=<id>`` (a feed is one checkpoint) with a completion marker, then swapped in by Spark's dynamic
    partition overwrite; the target is never overwritten from a plan that reads it, and a replayed
    batch redoes the swap from its staged rows. Each key's applied version and tombstones make a
    late or repeated change a no-op. Read the result with :func:`read_upserted`.
    """
    if partition_by not in keys and partition_expr is None:
        raise ValueError("the partition column must be one of the keys or generated from them")
    spark = changes.sparkSession
    feed = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]  # batch numbers start anew with each checkpoint
    if partition_by in keys and isinstance(initial.schema[partition_by].dataType, StringType):
        # Folder names don't keep empty text, so the key stays in the files and the folders get a column of their own.
        partition_by, partition_expr = f"{partition_by}_folder", F.nullif(F.col(partition_by), F.lit(""))
    part_keys = list(keys) if partition_by in keys else list(keys) + [partition_by]

    def with_part(df: DataFrame) -> DataFrame:
        return df if partition_by in keys else df.withColumn(partition_by, partition_expr)

    if not _exists(spark, target_root):
        first = with_part(initial).withColumn(KEY_VERSION, F.lit(None).cast("bigint")).withColumn(TOMBSTONE, F.lit(False))
        writes.write_table(first, target_root, partition_by=[partition_by])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = with_part(batch)
        staging = f"{target_root}/_staging/{feed}/batch={batch_id}"
        marker = f"{target_root}/_staging/{feed}/done={batch_id}"
        if not _exists(spark, marker):
            touched = [r[0] for r in batch.select(partition_by).distinct().collect()]
            current = read_live(spark, target_root)
            hit = F.col(partition_by).isin([t for t in touched if t is not None])
            current = current.where(hit | F.col(partition_by).isNull() if None in touched else hit)
            upsert_batch(current, batch, part_keys, update).write.mode("overwrite").parquet(staging)
            spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(marker)
        staged = spark.read.parquet(staging)
        (writes.spread(staged, [partition_by]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_by).parquet(target_root))
    runner.run_until_caught_up(runner.for_each_batch(changes, handle, checkpoint))
    return target_root


def read_upserted(spark: SparkSession, target_root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current rows of a table maintained by :func:`upsert_stream` (tombstones left out)."""
    rows = read_live(spark, target_root).where(~F.col(TOMBSTONE)).drop(KEY_VERSION, TOMBSTONE)
    return rows.select(*columns) if columns else rows.select(*[c for c in rows.columns if not c.endswith("_folder")])


def stamp_time(stream: DataFrame, path: str, checkpoint: str, clock: dt.datetime | None = None) -> None:
    """Copy a stream adding ``processed_at``: the micro-batch time, or a fixed ``clock``."""
    stamp = F.lit(clock).cast("timestamp") if clock else F.current_timestamp()
    runner.run_until_caught_up(runner.to_parquet(stream.withColumn("processed_at", stamp), path, checkpoint))


# --------------------------------------------------------------------------- JSON-lines files

def json_file_layers(spark: SparkSession, landing: str, work: str, files_per_trigger: int = 7) -> DataFrame:
    """Pick up new JSON-lines files and feed bronze, silver and a recomputed gold table.

    Files arrive in ``landing/file_date=<date>/``. Bronze is a text stream of the lines with their
    ``file_date`` and the file's modification time; silver parses bronze as a second stream with
    the clickstream rules; after every silver micro-batch gold is recomputed in full from silver.
    Files already seen are never read again (each stream's checkpoint records them).
    Returns the final gold table.
    """
    lines = spark.readStream.format("text").option("maxFilesPerTrigger", str(files_per_trigger)).load(landing)
    bronze = lines.select(F.col("value").cast("binary").alias("value"),
                          F.col("_metadata.file_modification_time").alias("timestamp"),
                          F.to_date(F.regexp_extract(F.col("_metadata.file_path"), r"file_date=(\d{4}-\d{2}-\d{2})", 1))
                          .alias("event_date"))
    runner.run_until_caught_up(runner.to_parquet(bronze, f"{work}/bronze", f"{work}/cp-bronze"))
    bronze_stream = spark.readStream.schema(spark.read.parquet(f"{work}/bronze").schema) \
        .option("maxFilesPerTrigger", str(files_per_trigger)).parquet(f"{work}/bronze")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = medallion.silver(batch.select(F.lit(None).cast("binary").alias("key"), "value",
                                             F.lit(None).cast("string").alias("topic"), "timestamp", "event_date"))
        runner.write_batch(rows, f"{work}/silver", batch_id)
        silver_now = runner.read_batches(spark, f"{work}/silver")
        silver_now.transform(medallion.gold_daily_category_metrics).write.mode("overwrite") \
            .parquet(f"{work}/gold/after={batch_id}")
    runner.run_until_caught_up(runner.for_each_batch(bronze_stream, handle, f"{work}/cp-silver"))
    return spark.read.parquet(latest_gold(spark, f"{work}/gold"))


def latest_gold(spark: SparkSession, root: str) -> str:
    """Folder of the newest gold table written by :func:`json_file_layers`."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.parquet").load(root) \
        .select(F.regexp_extract("path", r"/after=(\d+)/", 1).cast("long").alias("b")).agg(F.max("b")).first()[0]
    return f"{root}/after={found}"
