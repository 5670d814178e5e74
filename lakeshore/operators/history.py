"""What a change feed says about a table's past: how long rows held their values, and changes that don't fit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators import changes as ch


def _net_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and version the change that stands: the keys, the version, and ``_row`` (null if deleted).

    A partial aggregate: however often a key's changes repeat, a task sends on one row for each version."""
    values = [c for c in ch.data_columns(changes) if c not in keys]
    rows = changes.where(F.col(ch.CHANGE_TYPE) != F.lit(ch.PRE))
    last = F.max_by(F.struct(*values, ch.CHANGE_TYPE), ch.change_order(values))
    return rows.groupBy(*keys, ch.VERSION).agg(last.alias("_c")).select(
        *keys, ch.VERSION, F.when(F.col("_c")[ch.CHANGE_TYPE] != F.lit(ch.DELETE), F.struct(*[F.col("_c")[v].alias(v) for v in values])).alias("_row"))


def value_periods(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each period over which a key was present with the same values.

    ``valid_from_version`` is the period's first version and ``valid_to_version`` the first one after it,
    null while the values still hold; ``valid_from`` and ``valid_to`` are the commit times of these
    versions. The rows with ``valid_from_version <= v`` and ``valid_to_version`` null or above ``v`` are
    the table at version ``v``.
    """
    by_key = Window.partitionBy(*keys).orderBy(ch.VERSION)
    steps = _net_changes(changes, keys).withColumn("_before", F.lag("_row").over(by_key))
    steps = steps.where(~F.col("_row").eqNullSafe(F.col("_before")))
    steps = steps.withColumn("_next", F.lead(ch.VERSION).over(by_key)).where(F.col("_row").isNotNull())
    commits = changes.groupBy(ch.VERSION).agg(F.min(ch.COMMIT_TS).alias("_at"))
    first = commits.select(F.col(ch.VERSION).alias("valid_from_version"), F.col("_at").alias("valid_from"))
    then = commits.select(F.col(ch.VERSION).alias("valid_to_version"), F.col("_at").alias("valid_to"))
    data = [F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in ch.data_columns(changes)]
    periods = steps.select(*data, F.col(ch.VERSION).alias("valid_from_version"), F.col("_next").alias("valid_to_version"))
    return (periods.join(first, "valid_from_version").join(then, "valid_to_version", "left")
            .select(*ch.data_columns(changes), "valid_from_version", "valid_to_version", "valid_from", "valid_to"))


def check_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct change rows with ``reason``: null where the row fits the state before its version.

    An insert fits where its key was absent. A before-image or delete fits where the key had its values, or
    gets them from another row of the same version; besides, an update needs both of its rows. ``was_there``
    tells whether the key was present before the version.
    """
    values = [c for c in ch.data_columns(changes) if c not in keys]
    by_key = Window.partitionBy(*keys).orderBy(ch.VERSION)
    earlier, together = by_key.rangeBetween(Window.unboundedPreceding, -1), by_key.rangeBetween(0, 0)
    kind, row = F.col(ch.CHANGE_TYPE), F.struct(*values)
    last = F.max_by(F.struct(kind.alias("kind"), row.alias("row")), F.when(kind != F.lit(ch.PRE), ch.change_order(values))).over(earlier)
    known = changes.distinct().select(
        "*", last.alias("_last"), F.collect_set(F.when(kind.isin(ch.INSERT, ch.POST), row)).over(together).alias("_written"),
        F.max(kind == F.lit(ch.PRE)).over(together).alias("_pre"), F.max(kind == F.lit(ch.POST)).over(together).alias("_post"))
    there = F.coalesce(F.col("_last.kind") != F.lit(ch.DELETE), F.lit(False))
    holds = (there & row.eqNullSafe(F.col("_last.row"))) | F.exists("_written", lambda other: other.eqNullSafe(row))
    reason = (F.when((kind == F.lit(ch.INSERT)) & there, F.lit("inserts a key that was there"))
              .when(kind.isin(ch.PRE, ch.DELETE) & ~holds, F.lit("names values that the key did not have"))
              .when(kind.isin(ch.PRE, ch.POST) & ~(F.col("_pre") & F.col("_post")), F.lit("is half of an update")))
    return known.select(*changes.columns, reason.alias("reason"), there.alias("was_there"))


def summarise_commits(checked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per version of :func:`check_changes` rows: changes by kind, rows present afterwards, rows that don't fit."""
    values = [c for c in ch.data_columns(checked) if c not in (*keys, "reason", "was_there")]
    kind = F.col(ch.CHANGE_TYPE)
    stands = F.max_by(kind, F.when(kind != F.lit(ch.PRE), ch.change_order(values)))
    per_key = checked.groupBy(ch.VERSION, *keys).agg(
        F.count_if(kind == F.lit(ch.INSERT)).alias("inserts"), F.count_if(kind == F.lit(ch.POST)).alias("updates"),
        F.count_if(kind == F.lit(ch.DELETE)).alias("deletes"), F.count("reason").alias("broken"),
        F.max("was_there").cast("int").alias("_was"), stands.alias("_stands"))
    now = F.when(F.col("_stands").isNull(), F.col("_was")).otherwise((F.col("_stands") != F.lit(ch.DELETE)).cast("int"))
    counts = ["inserts", "updates", "deletes", "broken"]
    commits = per_key.groupBy(ch.VERSION).agg(*[F.sum(c).alias(c) for c in counts], F.sum(now - F.col("_was")).alias("_more"))
    # One row for each version is left, so a single task can add them up.
    after = F.sum("_more").over(Window.partitionBy(F.lit(0)).orderBy(ch.VERSION))
    return commits.select(ch.VERSION, *counts[:3], after.alias("rows_after"), "broken")
