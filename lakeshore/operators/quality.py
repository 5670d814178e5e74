"""Schema enforcement and evolution, required columns, check rules and generated columns.

Every check is one aggregate pass over the incoming rows and runs before anything is written, so a
refused write leaves the target as it was.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class WriteRefused(ValueError):
    """Raised when incoming rows break the target's schema or constraints."""


def unknown_columns(target: StructType, incoming: StructType) -> list[str]:
    names = {f.name.lower() for f in target.fields}
    return [f.name for f in incoming.fields if f.name.lower() not in names]


def enforce_schema(target: StructType, incoming: DataFrame, mode: str = "strict") -> DataFrame:
    """Shape ``incoming`` to the target schema.

    ``strict`` refuses unknown columns, naming them; ``keep`` drops them. Either way columns are
    matched by name and cast to the target types; a value that does not fit fails under ANSI casts.
    """
    if mode not in ("strict", "keep"):
        raise ValueError("mode must be strict or keep")
    extra = unknown_columns(target, incoming.schema)
    if extra and mode == "strict":
        raise WriteRefused(f"append brings unknown columns: {', '.join(extra)}")
    present = {f.name.lower(): f.name for f in incoming.schema.fields}
    cols = []
    for f in target.fields:
        source = present.get(f.name.lower())
        value = F.col(source).cast(f.dataType) if source else F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    return incoming.select(*cols)


def append_evolving(incoming: DataFrame, root: str) -> DataFrame:
    """Append rows to the Parquet table at ``root`` and let them add columns; give the table as it is then.

    Only the new rows are written. New columns go after the old ones, and earlier files read null in
    them. Old columns keep their types, in strict casts; columns that the rows lack are null.
    """
    spark = incoming.sparkSession
    before = spark.read.parquet(root).schema
    new = set(unknown_columns(before, incoming.schema))
    wider = StructType(before.fields + [f for f in incoming.schema.fields if f.name in new])
    enforce_schema(wider, incoming).write.mode("append").parquet(root)
    return spark.read.schema(wider).parquet(root)


def add_columns(schema: StructType, new: Mapping[str, str]) -> StructType:
    """The schema with ``new`` columns appended; a name that exists in any letter case fails."""
    existing = {f.name.lower() for f in schema.fields}
    clash = [n for n in new if n.lower() in existing]
    if clash:
        raise WriteRefused(f"columns already exist: {', '.join(clash)}")
    out = StructType(schema.fields[:])
    for name, dtype in new.items():
        out = out.add(name, dtype)
    return out


def null_counts(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """One row per required column with the number of rows holding null there (one pass)."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in required])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in required])
    return counts.select(F.explode(pairs).alias("_p")).select("_p.*")


def check_not_null(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Null counts per required column; raises :class:`WriteRefused` when any is above zero."""
    counts = null_counts(df, required)
    bad = {r.column_name: r.null_rows for r in counts.collect() if r.null_rows > 0}
    if bad:
        raise WriteRefused(f"null values in required columns: {bad}")
    return counts


def violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per (rule, breaking row): a rule breaks when it is false or null.

    All rules are judged in the same pass; a row breaking two rules appears twice.
    """
    names = F.array(*[F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules.items()])
    return (df.select(F.explode(F.filter(names, lambda x: x.isNotNull())).alias("rule_name"), *df.columns))


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> None:
    """Raise :class:`WriteRefused` if any row breaks a rule; the message names the rules and counts."""
    found = violations(df, rules).groupBy("rule_name").count().collect()
    if found:
        raise WriteRefused("rules broken: " + ", ".join(f"{r.rule_name} ({r['count']} rows)" for r in found))


def with_generated(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add generated column ``name``; a supplied value must equal the generating expression."""
    if name in df.columns:
        wrong = df.where(~F.col(name).eqNullSafe(expr)).limit(1).collect()
        if wrong:
            raise WriteRefused(f"supplied {name} disagrees with its generating expression")
        return df.withColumn(name, expr)
    return df.withColumn(name, expr)
