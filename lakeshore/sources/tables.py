"""Readers for Parquet tables held as a folder (or a single file) and their stream sources.

A table here is a Parquet location. Jobs that replace individual files in place record the replaced
files and their own in a ``_removed`` side table under the root; Spark's readers skip names starting
with ``_``, and :func:`read_live` reads the files that count.
"""

from __future__ import annotations

import json
import math
import os
import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

REMOVED_DIR, SCHEMA_DIR, REWRITE_PREFIX = "_removed", "_schema", "rewrite-"
JOURNAL_SCHEMA = "file_path string, rewrite string"


def norm_path(path: str) -> str:
    """One plain spelling for each file name that Spark gives URL-encoded; ``file:///x`` becomes ``file:/x``."""
    return unquote("file:/" + path[len("file:///"):] if path.startswith("file:///") else path)


def plain_path(path: Column) -> Column:
    """:func:`norm_path` as a column expression."""
    return F.url_decode(F.replace(F.regexp_replace(path, "^file:///", "file:/"), F.lit("+"), F.lit("%2B")))


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(local)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read Parquet by folder, file or glob; an explicit schema skips footer inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_stream(spark: SparkSession, path: str, schema: StructType | str | None = None,
                **options: str) -> DataFrame:
    """Open a Parquet location as a file stream.

    A file stream source needs a folder; a single file is followed through its parent folder with a
    glob filter on its name, so that later files of the same name pattern are picked up too.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    if _is_local_file(path):
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def side_table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame | None:
    """A side table under ``root``, or None if it doesn't exist yet."""
    try:
        return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


# --------------------------------------------------------------------------- declared schemas

def declare_schema(spark: SparkSession, root: str, schema: StructType) -> None:
    """Store the table's schema beside its files.

    Parquet files don't hold partition columns, and Spark guesses their types from the folder names: the texts
    ``01`` and ``1`` would both come back as the number 1."""
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(f"{root.rstrip('/')}/{SCHEMA_DIR}")


def table_schema(spark: SparkSession, root: str, text: Sequence[str] = ()) -> StructType:
    """The declared schema, else the one that Spark infers; the columns in ``text`` are read as text.

    A job that moves rows between files reads partition columns as text, which keeps every folder name."""
    try:
        stored = spark.read.text(f"{root.rstrip('/')}/{SCHEMA_DIR}").first()
        schema = StructType.fromJson(json.loads(stored[0]))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        schema = spark.read.parquet(root).schema
    return StructType([StructField(f.name, StringType()) if f.name in text else f for f in schema.fields])


# --------------------------------------------------------------------------- rewrites in place

def begin_rewrite(spark: SparkSession, root: str) -> str:
    """Announce a rewrite of some files of a table; returns its id.

    Write its new files with :func:`rewrite_options`. They count only after :func:`finish_rewrite`, whose single
    small file replaces the old files by the new ones for all readers at once. If the job stops before that,
    the table is as it was, and the job can simply be run again."""
    rewrite = uuid.uuid4().hex
    _note(spark, root, spark.createDataFrame([(None, rewrite)], JOURNAL_SCHEMA))
    return rewrite


def rewrite_options(rewrite: str) -> dict[str, str]:
    """Writer options that put the rewrite's id into the names of its files."""
    return {"mapreduce.output.basename": REWRITE_PREFIX + rewrite}


def finish_rewrite(spark: SparkSession, root: str, rewrite: str, replaced: Sequence[str]) -> None:
    """Make the rewrite's files count instead of the ``replaced`` ones (plain names, see :func:`norm_path`)."""
    _note(spark, root, spark.createDataFrame([(p, rewrite) for p in replaced], JOURNAL_SCHEMA))


def _note(spark: SparkSession, root: str, rows: DataFrame) -> None:
    rows.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{REMOVED_DIR}")


def _journal(spark: SparkSession, root: str) -> DataFrame | None:
    return side_table(spark, root, REMOVED_DIR, JOURNAL_SCHEMA)


def without_removed(spark: SparkSession, root: str, rows: DataFrame, column: str = "file_path",
                    encoded: bool = True) -> DataFrame:
    """``rows`` minus those whose ``column`` names a replaced file (a hash anti join, no driver list).

    ``encoded``: the names are URL-encoded, as in Spark's file metadata."""
    journal = _journal(spark, root)
    if journal is None:
        return rows
    gone = journal.where("file_path is not null").select(F.col("file_path").alias("_gone_path")).distinct()
    return rows.join(gone, (plain_path(F.col(column)) if encoded else F.regexp_replace(column, "^file:///", "file:/"))
                     == F.col("_gone_path"), "left_anti")


def live_listing(spark: SparkSession, root: str) -> DataFrame:
    """The table's current data files as rows of plain ``file_path`` and ``file_size``; no file is opened."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet").load(root).select("path", "length"))
    listed = listed.where(~F.col("path").rlike(r"/_[^/=]*/"))
    journal = _journal(spark, root)
    if journal is not None:
        listed = without_removed(spark, root, listed, "path", encoded=False)
        done = journal.where("file_path is not null").select(F.col("rewrite").alias("_done")).distinct()
        rewrite = F.regexp_extract("path", rf"/{REWRITE_PREFIX}([0-9a-f]+)-[^/]*$", 1)
        listed = listed.join(done, rewrite == F.col("_done"), "left").where((rewrite == "") | F.col("_done").isNotNull())
    return listed.select(F.regexp_replace("path", "^file:///", "file:/").alias("file_path"), F.col("length").alias("file_size"))


def live_files(spark: SparkSession, root: str) -> list[str]:
    """Names of the table's current data files."""
    return [r.file_path for r in live_listing(spark, root).select("file_path").collect()]


def read_files(spark: SparkSession, root: str, files: Sequence[str], text: Sequence[str] = ()) -> DataFrame:
    """Rows of some files of a table, partition columns included; columns in ``text`` as text."""
    schema = table_schema(spark, root, text)
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*files).select(*schema.fieldNames())


def read_live(spark: SparkSession, root: str, text: Sequence[str] = ()) -> DataFrame:
    """Read the current rows of ``root``, partition columns included, skipping replaced files."""
    if _journal(spark, root) is not None:
        return read_files(spark, root, live_files(spark, root), text)
    schema = table_schema(spark, root, text)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def partition_columns(spark: SparkSession, root: str) -> list[str]:
    """The columns that the table's folders are named after."""
    first = live_listing(spark, root).select("file_path").first()
    below = first.file_path.split(root.split("://")[-1].removeprefix("file:").rstrip("/"), 1)[-1] if first else ""
    return re.findall(r"/([^/=]+)=(?=[^/]*/)", below)


def files_needed(spark: SparkSession, path: str, target_bytes: int = 128 << 20) -> int:
    """How many files of ``target_bytes`` the data at ``path`` fills."""
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).agg(F.sum("length")).first()[0]
    return max(1, math.ceil((stored or 0) / target_bytes))
