"""Versions and change data over a change table.

A change table holds the data columns plus ``_change_type`` (insert, delete, update_preimage,
update_postimage), ``_commit_version`` and ``_commit_timestamp``. Any version of the table is a
query over it: the latest change per key up to that version, minus deletes. Partitioning the change
table by ``_commit_version`` lets the version filters prune whole folders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_TYPE = "_change_type"
VERSION = "_commit_version"
COMMIT_TS = "_commit_timestamp"
META_COLUMNS = [CHANGE_TYPE, VERSION, COMMIT_TS]
INSERT, DELETE, PRE, POST = "insert", "delete", "update_preimage", "update_postimage"
REPEAT_CHUNK = 10_000


def change_order(values: Sequence[str] = ()) -> Column:
    """Order of changes: by version, and inside one version insert, then update, then delete.

    A version can update a row and then delete it; the delete carries the updated values and is
    the change that stands. Two changes of one kind for one key in one version are ordered by
    their ``values`` (nulls lowest), so the pick never depends on row order.
    """
    rank = (F.when(F.col(CHANGE_TYPE) == F.lit(DELETE), F.lit(3))
            .when(F.col(CHANGE_TYPE) == F.lit(POST), F.lit(2)).otherwise(F.lit(1)))
    return F.struct(F.col(VERSION), rank, *[F.col(c) for c in values])


def data_columns(changes: DataFrame) -> list[str]:
    return [c for c in changes.columns if c not in META_COLUMNS]


def latest_version(changes: DataFrame) -> int | None:
    """The greatest committed version, or None for an empty history."""
    return changes.agg(F.max(VERSION)).first()[0]


def version_at(changes: DataFrame, when: dt.datetime) -> int:
    """Greatest version committed at or before ``when``; a time before the first commit is an error."""
    row = changes.where(F.col(COMMIT_TS) <= F.lit(when)).agg(F.max(VERSION)).first()
    if row[0] is None:
        raise ValueError(f"{when} is before the first commit")
    return int(row[0])


def latest_changes(changes: DataFrame, keys: Sequence[str], up_to: int | None = None,
                   from_version: int | None = None) -> DataFrame:
    """The last change per key (before-images ignored), as data columns plus change type and version.

    ``max_by`` is a partial aggregate: every task keeps one candidate per key, so hot keys and
    exact repeats cost nothing extra in the shuffle.
    """
    cols = data_columns(changes)
    rows = changes.where(F.col(CHANGE_TYPE) != F.lit(PRE))
    if up_to is not None:
        rows = rows.where(F.col(VERSION) <= F.lit(up_to))
    if from_version is not None:
        rows = rows.where(F.col(VERSION) >= F.lit(from_version))
    values = [c for c in cols if c not in keys]
    value = F.struct(*[F.col(c) for c in values], F.col(CHANGE_TYPE), F.col(VERSION))
    picked = rows.groupBy(*keys).agg(F.max_by(value, change_order(values)).alias("_c"))
    return picked.select(*[F.col(c) if c in keys else F.col("_c")[c].alias(c) for c in cols],
                         F.col("_c")[CHANGE_TYPE].alias(CHANGE_TYPE), F.col("_c")[VERSION].alias(VERSION))


def state_at(changes: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """Rows of the table as they stood at ``version`` (no range check)."""
    latest = latest_changes(changes, keys, up_to=version)
    return latest.where(F.col(CHANGE_TYPE) != F.lit(DELETE)).select(*data_columns(changes))


def as_of_version(changes: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """Rows at ``version``; a version above the latest is an error."""
    last = latest_version(changes)
    if last is None or version > last or version < 0:
        raise ValueError(f"version {version} does not exist (latest is {last})")
    return state_at(changes, keys, version)


def as_of_timestamp(changes: DataFrame, keys: Sequence[str], when: dt.datetime) -> DataFrame:
    """Rows at the greatest version committed at or before ``when``."""
    return state_at(changes, keys, version_at(changes, when))


def changes_by_version(changes: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """Change rows with ``start <= version <= end`` (no end: up to the latest)."""
    if end is not None and start > end:
        raise ValueError(f"start version {start} is above end version {end}")
    cond = F.col(VERSION) >= F.lit(start)
    if end is not None:
        cond = cond & (F.col(VERSION) <= F.lit(end))
    return changes.where(cond)


def changes_by_timestamp(changes: DataFrame, start: dt.datetime, end: dt.datetime | None = None) -> DataFrame:
    """Change rows committed in ``[start, end]`` (no end: up to the latest)."""
    if end is not None and start > end:
        raise ValueError(f"start time {start} is after end time {end}")
    cond = F.col(COMMIT_TS) >= F.lit(start)
    if end is not None:
        cond = cond & (F.col(COMMIT_TS) <= F.lit(end))
    return changes.where(cond)


def capture_changes(old: DataFrame, new: DataFrame, change_type: str = CHANGE_TYPE) -> DataFrame:
    """Change rows turning the bag ``old`` into the bag ``new`` (no key; repeats counted).

    Both sides are tagged +1/-1 and grouped on all columns in one shuffle with map-side
    pre-aggregation; a row with m old and n new copies gives |n - m| inserts or deletes.
    """
    cols = old.columns
    tagged = (old.select(*cols, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
              .unionByName(new.select(*cols, F.lit(0).alias("_old"), F.lit(1).alias("_new"))))
    counted = tagged.groupBy(*cols).agg(F.sum("_old").alias("_m"), F.sum("_new").alias("_n"))
    diff = counted.where(F.col("_m") != F.col("_n"))
    kind = F.when(F.col("_n") > F.col("_m"), F.lit(INSERT)).otherwise(F.lit(DELETE))
    gap = F.abs(F.col("_n") - F.col("_m"))
    # A row repeated many times is generated in chunks dealt across tasks, not in one task.
    chunk = F.lit(REPEAT_CHUNK)
    chunks = (diff.select(*cols, kind.alias(change_type), gap.alias("_gap"))
              .select("*", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_gap") / chunk).cast("long") - 1)).alias("_i")))
    spread = int(diff.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.where(F.col("_gap") <= chunk).unionByName(
        chunks.where(F.col("_gap") > chunk).repartition(spread))
    size = F.least(chunk, F.col("_gap") - F.col("_i") * chunk).cast("int")
    return chunks.select(*cols, change_type, F.explode(F.array_repeat(F.lit(1), size)).alias("_x")).drop("_x")


def restore_changes(changes: DataFrame, keys: Sequence[str], to: int | dt.datetime,
                    commit_time: dt.datetime) -> DataFrame:
    """Change rows that turn the latest state into the state at ``to``, a version or a time, as version L + 1.

    Both states come from one aggregation over the history: per key, the last change overall and the
    last change at or before that version.
    """
    version = version_at(changes, to) if isinstance(to, dt.datetime) else to
    last = latest_version(changes)
    if last is None or version > last or version < 0:
        raise ValueError(f"version {version} does not exist (latest is {last})")
    cols = data_columns(changes)
    values = [c for c in cols if c not in keys]
    rows = changes.where(F.col(CHANGE_TYPE) != F.lit(PRE))
    value = F.struct(*[F.col(c) for c in values], F.col(CHANGE_TYPE))
    old_enough = F.col(VERSION) <= F.lit(version)
    per_key = rows.groupBy(*keys).agg(
        F.max_by(value, change_order(values)).alias("_now"),
        F.max_by(F.when(old_enough, value), F.when(old_enough, change_order(values))).alias("_then"))
    now_live = F.col("_now").isNotNull() & (F.col("_now")[CHANGE_TYPE] != F.lit(DELETE))
    then_live = F.col("_then").isNotNull() & (F.col("_then")[CHANGE_TYPE] != F.lit(DELETE))
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col("_now")[c].eqNullSafe(F.col("_then")[c])

    def image(side: str, kind: str):
        return F.struct(*[F.col(k) for k in keys], *[F.col(side)[c].alias(c) for c in values],
                        F.lit(kind).alias(CHANGE_TYPE))

    out = F.when(now_live & then_live & differs, F.array(image("_now", PRE), image("_then", POST))) \
        .when(now_live & ~then_live, F.array(image("_now", DELETE))) \
        .when(~now_live & then_live, F.array(image("_then", INSERT)))
    exploded = per_key.select(F.explode(out).alias("_r")).select("_r.*")
    return exploded.select(*cols, CHANGE_TYPE, F.lit(last + 1).cast("bigint").alias(VERSION),
                           F.lit(commit_time).cast("timestamp").alias(COMMIT_TS))


def pending_summary(changes: DataFrame, last_seen: int) -> DataFrame:
    """One row: last seen version, current version, whether stale and how many changes are pending."""
    return changes.agg(
        F.lit(last_seen).cast("bigint").alias("last_seen"),
        F.max(VERSION).cast("bigint").alias("current_version"),
        F.coalesce(F.max(VERSION) > F.lit(last_seen), F.lit(False)).alias("stale"),
        F.count(F.when(F.col(VERSION) > F.lit(last_seen), F.lit(1))).alias("pending_changes"))


def apply_changes(state: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring a keyed state up to date with newer change rows: latest change per key wins."""
    latest = latest_changes(changes, keys)
    cols = state.columns
    untouched = state.join(latest.select(*keys), [state[k].eqNullSafe(latest[k]) for k in keys], "left_anti") \
        if keys else state
    fresh = latest.where(F.col(CHANGE_TYPE) != F.lit(DELETE)).select(*cols)
    return untouched.select(*cols).unionByName(fresh)
