"""Row changes as transforms: update, delete and merge return the new rows; the caller writes them.

Parquet tables have no ``UPDATE``, ``DELETE`` or ``MERGE``, so each is a lazy plan over the old
rows. Keys are matched null-safely (``<=>``), which Spark still plans as a hash-partitioned join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on matching rows; every assignment reads the values from before the update."""
    hit = F.coalesce(predicate, F.lit(False))
    unknown = set(assignments) - set(df.columns)
    if unknown:
        raise ValueError(f"unknown columns {sorted(unknown)}")
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
                       else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Remove the rows where the predicate is true; without a predicate remove every row."""
    if predicate is None:
        return df.where(F.lit(False))
    return df.where(~predicate | predicate.isNull())


@dataclass(frozen=True)
class Clause:
    """One clause of a merge; expressions read ``target.<column>`` and ``source.<column>``.

    ``action`` is update or delete (for target rows with a source match) or insert (for source rows
    without one). ``when`` narrows it further. ``values`` maps target columns to expressions; without
    it every column comes from the source. Columns that ``values`` leaves out stay as they are in an
    update and are null in an insert.
    """

    action: str
    values: Mapping[str, Column] | None = None
    when: Column | None = None

    def __post_init__(self) -> None:
        if self.action not in ("update", "delete", "insert"):
            raise ValueError(f"unknown merge action {self.action!r}")


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when several source rows share one key (a merge would be ambiguous)."""
    repeated = source.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"merge source holds several rows for key {repeated[0].asDict()}")


def _same_keys(left: str, right: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(f"{left}.`{k}`").eqNullSafe(F.col(f"{right}.`{k}`")) for k in keys]


def _with_clause(rows: DataFrame, clauses: Sequence[Clause]) -> DataFrame:
    """Add ``_clause``, the number of the first clause whose condition holds; null where none does."""
    holds = [F.when(F.lit(True) if c.when is None else c.when, F.lit(i)) for i, c in enumerate(clauses)]
    return rows.withColumn("_clause", F.coalesce(*holds, F.lit(None).cast("int")))


def _clause_values(target: DataFrame, clauses: Sequence[Clause], otherwise: Callable[[str], Column]) -> list[Column]:
    """Each target column as its clause sets it, in the target's type."""
    out = []
    for field in target.schema.fields:
        value = otherwise(field.name)
        for i, clause in enumerate(clauses):
            if clause.action == "delete" or clause.values is not None and field.name not in clause.values:
                continue
            new = F.col(f"source.`{field.name}`") if clause.values is None else clause.values[field.name]
            value = F.when(F.col("_clause") == i, new.cast(field.dataType)).otherwise(value)
        out.append(value.alias(field.name))
    return out


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str], clauses: Sequence[Clause],
          check_keys: bool = True) -> DataFrame:
    """The target after a merge: for each row the first clause that applies acts, other rows stay.

    Keys match null-safely. A source with several rows for one key is refused; ``check_keys=False``
    saves that pass where the source is known to have one row for each key. A left join keeps a hot
    target key splittable by adaptive skew handling (a full outer join is not); source rows to insert
    are found against the target's keys that the source has too.
    """
    unknown = {c for clause in clauses for c in clause.values or ()} - set(target.columns)
    if unknown:
        raise ValueError(f"unknown columns {sorted(unknown)}")
    if check_keys:
        assert_unique_keys(source, keys)
    matching = [c for c in clauses if c.action != "insert"]
    inserting = [c for c in clauses if c.action == "insert"]
    present = source.withColumn("_present", F.lit(True)).alias("source")
    joined = target.alias("target").join(present, _same_keys("target", "source", keys), "left")
    hit = F.col("source._present").isNotNull()
    chosen = _with_clause(joined, [replace(c, when=hit if c.when is None else hit & c.when) for c in matching])
    deletes = [i for i, c in enumerate(matching) if c.action == "delete"]
    if deletes:
        chosen = chosen.where(F.col("_clause").isNull() | ~F.col("_clause").isin(deletes))
    merged = chosen.select(*_clause_values(target, matching, lambda c: F.col(f"target.`{c}`")))
    if not inserting:
        return merged
    # Only target keys that the source has matter; a small source is sent to the target's tasks for this.
    known = target.alias("target").join(source.select(*keys).alias("source"), _same_keys("target", "source", keys), "left_semi")
    known = known.select(*keys).distinct().alias("known")
    fresh = source.alias("source").join(known, _same_keys("source", "known", keys), "left_anti")
    fresh = _with_clause(fresh, inserting).where("_clause is not null")
    return merged.unionByName(fresh.select(*_clause_values(target, inserting, lambda c: F.lit(None))))


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 update_columns: Sequence[str] | None = None, check_keys: bool = True) -> DataFrame:
    """Update matched target rows from the source, insert unmatched source rows, keep the rest."""
    columns = update_columns or [c for c in target.columns if c not in keys]
    update = Clause("update", {c: F.col(f"source.`{c}`") for c in columns})
    return merge(target, source, keys, [update, Clause("insert")], check_keys)


def merge_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                  update_columns: Sequence[str], change_type: str = "_change_type",
                  delete_value: str = "delete", check_keys: bool = True) -> DataFrame:
    """Merge a source of one change per key.

    1. matched and the change is a delete: remove every target row of the key;
    2. matched: set ``update_columns`` on every target row of the key;
    3. not matched and not a delete: insert one row with all values.
    An unmatched delete does nothing.
    """
    is_delete = F.col(f"source.`{change_type}`").eqNullSafe(F.lit(delete_value))
    return merge(target, changes, keys, [
        Clause("delete", when=is_delete),
        Clause("update", {c: F.col(f"source.`{c}`") for c in update_columns}),
        Clause("insert", when=~is_delete)], check_keys)
