"""Catalog tables over Parquet: create, insert, copy, replace, adopt and drop partitions.

Tables are external (``LOCATION``) so their files live in the caller's storage. A rewrite goes to a
new location and the table is then pointed at it, so readers see the old rows until the new ones
are complete.
"""

from __future__ import annotations

import datetime as dt
import decimal
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeshore.sources.writes import spread


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value) -> str:
    """A SQL literal for a Python value (used to write literal rows into ``INSERT ... VALUES``)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, decimal.Decimal)):
        return str(value)
    if isinstance(value, float):
        return repr(value) + "D"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def location_has_data(spark: SparkSession, location: str) -> bool:
    try:
        return len(spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                   .load(location).select("path").limit(1).collect()) > 0
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def create_table(spark: SparkSession, name: str, schema: StructType, location: str,
                 partition_by: Sequence[str] = (), properties: Mapping[str, str] | None = None) -> None:
    """Declare an external Parquet table; column comments come from the schema's field metadata.

    Declaring over an existing name or over a location that already holds files is an error.
    """
    if table_exists(spark, name):
        raise ValueError(f"table {name} already exists")
    if location_has_data(spark, location):
        raise ValueError(f"location {location} already holds a table")
    cols = []
    for f in schema.fields:
        col = f"{quote_ident(f.name)} {f.dataType.simpleString()}"
        if not f.nullable:
            col += " NOT NULL"
        comment = f.metadata.get("comment")
        if comment:
            col += f" COMMENT {sql_literal(comment)}"
        cols.append(col)
    stmt = f"CREATE TABLE {name} ({', '.join(cols)}) USING parquet"
    if partition_by:
        stmt += f" PARTITIONED BY ({', '.join(quote_ident(c) for c in partition_by)})"
    stmt += f" LOCATION {sql_literal(location)}"
    if properties:
        props = ", ".join(f"{sql_literal(k)} = {sql_literal(v)}" for k, v in properties.items())
        stmt += f" TBLPROPERTIES ({props})"
    spark.sql(stmt)


def insert_values(spark: SparkSession, name: str, columns: Sequence[str], rows: Sequence[Sequence]) -> None:
    """``INSERT INTO name (columns) VALUES ...`` with the given literal rows."""
    if not rows:
        return
    values = ", ".join("(" + ", ".join(sql_literal(v) for v in row) + ")" for row in rows)
    cols = ", ".join(quote_ident(c) for c in columns)
    spark.sql(f"INSERT INTO {name} ({cols}) VALUES {values}")


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """User-set table properties (Spark's own bookkeeping keys left out)."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {r.key: r.value for r in rows if not r.key.startswith(("spark.sql.", "transient_lastDdlTime"))}


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(f"table {name} has no location")


def save_as_table(df: DataFrame, name: str, location: str, mode: str = "errorifexists",
                  partition_by: Sequence[str] = (), properties: Mapping[str, str] | None = None) -> None:
    """``saveAsTable`` at an explicit location; ``mode`` error fails on an existing table, ignore keeps it.

    A partitioned table is written as files first and then registered with one
    ``RECOVER PARTITIONS``, which lists the folders in parallel instead of adding partitions one
    by one.
    """
    spark = df.sparkSession
    if partition_by and mode in ("errorifexists", "error", "ignore"):
        if table_exists(spark, name):
            if mode == "ignore":
                return
            raise ValueError(f"table {name} already exists")
        ordered = df.select(*[c for c in df.columns if c not in partition_by], *partition_by)
        ordered.write.format("parquet").mode("errorifexists").partitionBy(*partition_by).save(location)
        _register_existing(spark, name, ordered.schema, location, partition_by)
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        spark.catalog.refreshTable(name)
    else:
        writer = df.write.format("parquet").mode(mode).option("path", location)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(name)
    if properties and spark.catalog.tableExists(name):
        set_properties(spark, name, properties)


def set_properties(spark: SparkSession, name: str, properties: Mapping[str, str]) -> None:
    props = ", ".join(f"{sql_literal(k)} = {sql_literal(v)}" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")


def unset_properties(spark: SparkSession, name: str, keys: Sequence[str]) -> None:
    keys_sql = ", ".join(sql_literal(k) for k in keys)
    spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ({keys_sql})")


def full_name(spark: SparkSession, name: str) -> tuple[str, str]:
    """Database and table of a name, in lower case; a bare name is in the current database."""
    parts = name.replace("`", "").lower().split(".")
    return (parts[-2] if len(parts) > 1 else spark.catalog.currentDatabase().lower(), parts[-1])


def copy_table(spark: SparkSession, source: str, target: str, location: str) -> None:
    """Full copy with the same partition columns and table properties; copying onto itself fails."""
    if full_name(spark, source) == full_name(spark, target):
        raise ValueError("a table cannot be copied onto itself")
    if location.rstrip("/") == table_location(spark, source).rstrip("/"):
        raise ValueError("the copy's location is the source's location")
    parts = partition_columns(spark, source)
    rows = spark.table(source)
    if parts:
        rows = spread(rows, parts)
    save_as_table(rows, target, location, partition_by=parts, properties=table_properties(spark, source))


def repoint(spark: SparkSession, name: str, df: DataFrame, new_location: str) -> None:
    """Write ``df`` to a new location, register it as a table of its own, then give it the name.

    A stop before the names change leaves the table as it was. The old files stay where they are.
    """
    parts = partition_columns(spark, name)
    fresh, retired = f"{name}_{uuid.uuid4().hex[:8]}", f"{name}_{uuid.uuid4().hex[:8]}"
    save_as_table(df, fresh, new_location, partition_by=parts, properties=table_properties(spark, name))
    spark.sql(f"ALTER TABLE {name} RENAME TO {retired}")
    try:
        spark.sql(f"ALTER TABLE {fresh} RENAME TO {name}")
    except Exception:
        spark.sql(f"ALTER TABLE {retired} RENAME TO {name}")
        raise
    spark.sql(f"DROP TABLE {retired}")
    spark.catalog.refreshTable(name)


def _unescape(value: str) -> str:
    from urllib.parse import unquote
    return unquote(value)


def list_partitions(spark: SparkSession, name: str) -> list[dict[str, str]]:
    """Registered partitions as dicts of column to value text."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        out.append({k: _unescape(v) for k, v in (p.split("=", 1) for p in row[0].split("/"))})
    return out


def drop_partitions(spark: SparkSession, name: str, partitions: Sequence[Mapping[str, str]]) -> None:
    """Remove whole partitions from the table in one statement."""
    if not partitions:
        return
    specs = ", ".join("PARTITION (" + ", ".join(f"{quote_ident(k)} = {sql_literal(v)}" for k, v in p.items()) + ")"
                      for p in partitions)
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")
    spark.catalog.refreshTable(name)


def purge_partitions(spark: SparkSession, name: str, partitions: Sequence[Mapping[str, str]]) -> None:
    """Overwrite whole partitions with no rows and drop them, so that a later recovery can't find them."""
    parts = partition_columns(spark, name)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(name).schema if f.name not in parts)
    for p in partitions:
        spec = ", ".join(f"{quote_ident(k)} = {sql_literal(v)}" for k, v in p.items())
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {nothing} WHERE false")
    drop_partitions(spark, name, partitions)


def adopt_parquet(spark: SparkSession, name: str, location: str, schema: StructType,
                  partition_by: Sequence[str]) -> DataFrame:
    """Register existing partitioned Parquet files as a table without rewriting them."""
    _register_existing(spark, name, schema, location, partition_by)
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _register_existing(spark: SparkSession, name: str, schema: StructType, location: str,
                       partition_by: Sequence[str]) -> None:
    if table_exists(spark, name):
        raise ValueError(f"table {name} already exists")
    cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" + ("" if f.nullable else " NOT NULL")
                     for f in schema.fields)
    parts = ", ".join(quote_ident(c) for c in partition_by)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({parts}) LOCATION {sql_literal(location)}")
