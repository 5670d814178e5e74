"""CSV import and export, partition-pruned reads, shared-name reads and column mapping."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAPPING_FILE = "_column_mapping"


def scan_csv(spark: SparkSession, path: str, schema: StructType | str, comment: str = "#",
             empty_as_null: Sequence[str] | None = None) -> DataFrame:
    """Read CSV files with a header line, skipping comment lines, into the declared schema.

    An unquoted empty field reads as null and a quoted empty field (``""``) as an empty string, so
    a file written by :func:`sink_csv` reads back exactly, padding and line breaks inside quotes
    included (so each file is read by one task); ``empty_as_null`` also turns empty
    strings of those columns into null.
    """
    rows = (spark.read.schema(schema).option("header", "true").option("comment", comment)
            .option("nullValue", "\u0000").option("mode", "FAILFAST").option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    for c in empty_as_null or []:
        rows = rows.withColumn(c, F.when(F.col(c) != F.lit(""), F.col(c)))
    return rows


def sink_csv(df: DataFrame, path: str) -> None:
    """Write CSV with one header line per file and no row-number column; nulls as empty fields."""
    (df.write.mode("errorifexists").option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def scan_partition(spark: SparkSession, root: str, partition: Mapping[str, str],
                   columns: Sequence[str]) -> DataFrame:
    """Read the chosen columns of the chosen partition only (pruned folders, pruned columns)."""
    rows = spark.read.parquet(root)
    cond = F.lit(True)
    for col, value in partition.items():
        cond = cond & (F.col(col) == F.lit(value))
    return rows.where(cond).select(*columns)


def resolve_shared(shares: Mapping[str, str], name: str) -> str:
    """Location of a ``share.schema.table`` name from the caller's map; an unknown name is an error."""
    if name not in shares:
        raise KeyError(f"unknown shared table {name!r}")
    return shares[name]


def scan_shared_table(spark: SparkSession, shares: Mapping[str, str], name: str,
                      columns: Sequence[str] | None = None, where=None) -> DataFrame:
    rows = spark.read.parquet(resolve_shared(shares, name))
    if where is not None:
        rows = rows.where(where)
    return rows.select(*columns) if columns else rows


def write_mapped(df: DataFrame, path: str) -> dict[str, str]:
    """Store ``df`` under physical names ``col_0 .. col_n`` and save the physical-to-logical map."""
    mapping = {f"col_{i}": c for i, c in enumerate(df.columns)}
    df.select(*[F.col(c).alias(p) for p, c in mapping.items()]).write.mode("errorifexists").parquet(path)
    save_mapping(df.sparkSession, path, mapping)
    return mapping


def save_mapping(spark: SparkSession, path: str, mapping: Mapping[str, str]) -> None:
    spark.createDataFrame([(json.dumps(dict(mapping)),)], "mapping string").coalesce(1) \
        .write.mode("append").parquet(f"{path.rstrip('/')}/{MAPPING_FILE}")


def load_mapping(spark: SparkSession, path: str) -> dict[str, str]:
    """The latest physical-to-logical column map saved for ``path``."""
    rows = (spark.read.parquet(f"{path.rstrip('/')}/{MAPPING_FILE}")
            .select("mapping", F.col("_metadata.file_modification_time").alias("t"))
            .orderBy(F.col("t").desc()).limit(1).collect())
    return json.loads(rows[0].mapping)


def rename_logical(spark: SparkSession, path: str, old: str, new: str) -> dict[str, str]:
    """Rename a logical column by saving a new map; the data files are not touched."""
    mapping = load_mapping(spark, path)
    if new in mapping.values():
        raise ValueError(f"column {new!r} exists")
    updated = {p: (new if logical == old else logical) for p, logical in mapping.items()}
    save_mapping(spark, path, updated)
    return updated


def read_mapped(spark: SparkSession, path: str, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Read stored columns under their logical names."""
    mapping = mapping or load_mapping(spark, path)
    return spark.read.parquet(path).select(*[F.col(p).alias(logical) for p, logical in mapping.items()])
