"""Soft deletes: mark rows in a side table, hide them on read, and purge them by rewriting files.

A mark is the full path of a data file and the row's position in it (``_metadata.row_index``), kept
in ``_marks`` under the table root. Marking rewrites no data file. A purge rewrites only files that
carry marks; the replaced files are recorded in ``_removed`` and their marks stop applying.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources import tables

MARKS_DIR = "_marks"
POSITION = ["file_path", "row_index"]


def _positioned(rows: DataFrame) -> DataFrame:
    return rows.select("*", F.col("_metadata.file_path").alias("file_path"),
                       F.col("_metadata.row_index").alias("row_index"))


def read_marks(spark: SparkSession, root: str) -> DataFrame:
    """Marks that still apply: those on live files, each position once."""
    path = f"{root.rstrip('/')}/{MARKS_DIR}"
    try:
        marks = spark.read.parquet(path).select(*POSITION)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return spark.createDataFrame([], "file_path string, row_index bigint")
        raise
    return tables.without_removed(spark, root, marks).distinct()


def soft_delete(spark: SparkSession, root: str, predicate: Column) -> int:
    """Mark the live rows where ``predicate`` is true; returns the number of rows marked."""
    rows = _positioned(tables.read_live(spark, root)).where(predicate)
    delete_id = uuid.uuid4().hex
    marks_path = f"{root.rstrip('/')}/{MARKS_DIR}"
    rows.select(*POSITION).withColumn("delete_id", F.lit(delete_id)).write.mode("append").parquet(marks_path)
    return spark.read.parquet(marks_path).where(F.col("delete_id") == F.lit(delete_id)).count()


def has_marks(spark: SparkSession, root: str) -> bool:
    return not read_marks(spark, root).isEmpty()


def read_visible(spark: SparkSession, root: str, text: Sequence[str] = ()) -> DataFrame:
    """Merge on read: live rows minus marked positions (a hash anti join on path and position).

    Columns in ``text`` are read as text."""
    rows = tables.read_live(spark, root, text)
    cols = rows.columns
    return (_positioned(rows).join(read_marks(spark, root), POSITION, "left_anti").select(*cols))


def marked_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows that carry a mark, each once."""
    rows = tables.read_live(spark, root)
    cols = rows.columns
    return _positioned(rows).join(read_marks(spark, root), POSITION, "left_semi").select(*cols)


def purge(spark: SparkSession, root: str, partition_by: Sequence[str] | None = None) -> int:
    """Rewrite each file that carries marks without its marked rows; returns files rewritten.

    Files without marks are untouched. Survivors of a rewritten file go to a new file in the same
    partition, and one last step replaces the old files by the new ones, whose statistics are then
    collected. After a stop before that step the marks still apply.
    """
    from lakeshore.operators import layout

    marks = read_marks(spark, root)
    files = [r[0] for r in marks.select(tables.plain_path(F.col("file_path"))).distinct().collect()]
    if not files:
        return 0
    parts = tables.partition_columns(spark, root) if partition_by is None else list(partition_by)
    rows = tables.read_files(spark, root, files, text=parts)
    survivors = _positioned(rows).join(marks, POSITION, "left_anti").select(*rows.columns)
    rewrite = tables.begin_rewrite(spark, root)
    survivors.write.mode("append").options(**tables.rewrite_options(rewrite)).partitionBy(*parts).parquet(root)
    tables.finish_rewrite(spark, root, rewrite, files)
    new_files = [r.file_path for r in tables.live_listing(spark, root).where(F.col("file_path").contains(rewrite)).collect()]
    if new_files:
        layout.file_stats_wide(tables.read_files(spark, root, new_files)).write.mode("append").parquet(f"{root.rstrip('/')}/{layout.STATS_DIR}")
    return len(files)
