"""Clones of a versioned table that share its data.

A clone stores where its source's change table lies, the version it was taken at, and nothing else until it is
changed. Reading it combines the source's changes up to that version with the clone's own; later changes of the
source are never read, and the clone's never reach the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import changes as ch
from lakeshore.sources.catalog import location_has_data
from lakeshore.sources.tables import side_table

PIN_DIR, OWN_DIR = "_clone", "changes"
PIN_SCHEMA = "source string, source_version bigint"


def clone(spark: SparkSession, source: str, version: int, target: str) -> None:
    """Make ``target`` a clone of the change table at ``source`` as of ``version``; no row is copied.

    A target that already holds a table, or is the source, is refused, as is a version that doesn't exist."""
    if target.rstrip("/") == source.rstrip("/"):
        raise ValueError("a table cannot be cloned onto itself")
    if location_has_data(spark, target) or side_table(spark, target, PIN_DIR, PIN_SCHEMA) is not None:
        raise ValueError(f"clone target {target} already holds rows")
    last = ch.latest_version(spark.read.parquet(source))
    if last is None or not 0 <= version <= last:
        raise ValueError(f"version {version} does not exist (latest is {last})")
    pin = spark.createDataFrame([(source, version)], PIN_SCHEMA)
    pin.coalesce(1).write.parquet(f"{target.rstrip('/')}/{PIN_DIR}")


def clone_changes(spark: SparkSession, target: str) -> DataFrame:
    """The clone's whole change table: the source's part up to the pinned version, then its own."""
    pin = spark.read.parquet(f"{target.rstrip('/')}/{PIN_DIR}").first()
    shared = spark.read.parquet(pin.source).where(F.col(ch.VERSION) <= F.lit(pin.source_version))
    own = f"{target.rstrip('/')}/{OWN_DIR}"
    if not location_has_data(spark, own):
        return shared
    return shared.unionByName(spark.read.schema(shared.schema).parquet(own))


def commit_to_clone(spark: SparkSession, target: str, rows: DataFrame) -> int:
    """Append change rows (data columns, change type and commit time) to the clone as its next version."""
    history = clone_changes(spark, target)
    pinned = spark.read.parquet(f"{target.rstrip('/')}/{PIN_DIR}").first().source_version
    version = max(ch.latest_version(history) or 0, pinned) + 1
    (rows.withColumn(ch.VERSION, F.lit(version).cast("bigint")).select(*history.columns)
     .write.mode("append").parquet(f"{target.rstrip('/')}/{OWN_DIR}"))
    return version


def read_clone(spark: SparkSession, target: str, keys: Sequence[str], version: int | None = None) -> DataFrame:
    """The clone's rows, now or at one of its versions."""
    history = clone_changes(spark, target)
    if version is not None:
        history = history.where(F.col(ch.VERSION) <= F.lit(version))
    latest = ch.latest_changes(history, keys)
    return latest.where(F.col(ch.CHANGE_TYPE) != F.lit(ch.DELETE)).select(*ch.data_columns(history))
