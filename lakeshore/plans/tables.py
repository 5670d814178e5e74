"""Jobs that create, load, copy and replace tables of county case reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakeshore.operators import changes as ch
from lakeshore.operators import clones, quality
from lakeshore.plans.cases import CASE_KEYS, case_changes, county_cases
from lakeshore.sources import catalog, writes
from lakeshore.session import scratch_path, table_path, unique_name


def load_cases_partitioned(spark: SparkSession, cases: DataFrame, name: str, location: str) -> DataFrame:
    """Write reports as a table partitioned by a required report date.

    ``date`` text is read as ``yyyy-MM-dd``; a null or unreadable date fails the whole write with
    the number of bad rows, before anything is written.
    """
    typed = cases.withColumn("date", F.try_to_date("date", "yyyy-MM-dd"))
    bad = typed.where(F.col("date").isNull()).count()
    if bad:
        raise quality.WriteRefused(f"{bad} rows have a null or unreadable date")
    if catalog.table_exists(spark, name):
        raise ValueError(f"table {name} already exists")
    ordered = typed.select(*[c for c in typed.columns if c != "date"], "date")
    writes.spread(ordered, ["date"]).write.mode("errorifexists").partitionBy("date").parquet(location)
    schema = StructType([StructField(f.name, f.dataType, f.name != "date") for f in ordered.schema.fields])
    catalog.adopt_parquet(spark, name, location, schema, ["date"])
    return spark.table(name).select(*cases.columns)


def cases_table(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """County cases loaded as a date-partitioned catalog table; returns its name and rows."""
    name = unique_name("cases")
    rows = load_cases_partitioned(spark, county_cases(spark, folder), name, scratch_path(spark, "cases"))
    return name, rows


def cases_load_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """County cases loaded as a table partitioned by a required report date."""
    return cases_table(spark, folder)[1]


def overwrite_table(spark: SparkSession, folder: str, since: str = "2021-01-01") -> DataFrame:
    """Overwrite the partitioned table with its own rows dated on or after ``since``.

    The new rows go to a new location first and the table is then pointed at it, so a failure part
    way leaves the old rows readable and the input is never deleted while it is being read.
    """
    name, _ = cases_table(spark, folder)
    kept = spark.table(name).where(F.col("date") >= F.lit(since).cast("date"))
    catalog.repoint(spark, name, kept, scratch_path(spark, "cases-overwrite"))
    return spark.table(name).select("date", "county", "state", "fips", "cases", "deaths")


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a reports table by the distinct (state, county, fips) triples, with the new schema."""
    name = unique_name("cases")
    catalog.save_as_table(county_cases(spark, folder), name, scratch_path(spark, "cases"))
    triples = spark.table(name).select("state", "county", "fips").distinct()
    location = scratch_path(spark, "cases-replaced")
    triples.write.format("parquet").save(location)
    spark.sql(f"DROP TABLE {name}")
    catalog.save_as_table(spark.read.parquet(location), name, scratch_path(spark, "cases-replaced-table"))
    return spark.table(name)


def write_if_absent(spark: SparkSession, folder: str, mode: str = "error") -> DataFrame:
    """Create a table from the reports, then try to create it again from taxi trips.

    ``error`` raises on the second write; ``ignore`` leaves the existing table untouched.
    """
    from lakeshore.plans.taxi import taxi_trips

    name = unique_name("cases")
    catalog.save_as_table(county_cases(spark, folder), name, scratch_path(spark, "cases"))
    catalog.save_as_table(taxi_trips(spark, folder), name, scratch_path(spark, "taxi"), mode=mode)
    return spark.table(name)


def open_or_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create a table, then open it by a second create that leaves an existing table as it is."""
    return write_if_absent(spark, folder, mode="ignore")


def append_select(spark: SparkSession, folder: str, cutoff: str = "2020-06-01") -> DataFrame:
    """Create a table from reports before ``cutoff``, then append the later reports twice."""
    name = unique_name("cases")
    cases = county_cases(spark, folder)
    catalog.save_as_table(cases.where(F.col("date") < cutoff), name, scratch_path(spark, "cases"))
    later = cases.where(F.col("date") >= cutoff)
    for _ in range(2):
        later.write.insertInto(name)
    return spark.table(name)


APPEND_SELECT_SQL = """
SELECT * FROM county_cases WHERE date < '2020-06-01'
UNION ALL SELECT * FROM county_cases WHERE date >= '2020-06-01'
UNION ALL SELECT * FROM county_cases WHERE date >= '2020-06-01'
"""


def copy_table(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the partitioned reports table with its partitioning and properties."""
    name, _ = cases_table(spark, folder)
    catalog.set_properties(spark, name, {"data_owner": "health-data", "quality": "silver"})
    target = unique_name("cases_copy")
    catalog.copy_table(spark, name, target, scratch_path(spark, "cases-copy"))
    return spark.table(target).select("date", "county", "state", "fips", "cases", "deaths")


def clone_at_version(spark: SparkSession, folder: str, version: int = 20, target: str | None = None) -> DataFrame:
    """A table of its own that starts from the source's state at ``version`` and shares the source's files.

    Later changes of either never reach the other."""
    target = target or scratch_path(spark, "clone")
    clones.clone(spark, table_path(folder, "case_changes"), version, target)
    return clones.read_clone(spark, target, CASE_KEYS)


def refresh_if_stale(spark: SparkSession, folder: str, last_seen: int = 30) -> DataFrame:
    """Summary of staleness; when stale, a local copy held at ``last_seen`` is brought up to date.

    Local copies are kept as ``version=<n>`` folders; a refresh writes the next one and never
    rewrites the copy it reads.
    """
    changes = case_changes(spark, folder)
    summary = ch.pending_summary(changes, last_seen)
    row = summary.first()
    local = scratch_path(spark, "local-copy")
    ch.state_at(changes, CASE_KEYS, last_seen).write.parquet(f"{local}/version={last_seen}")
    if row.stale:
        refresh_local_copy(spark, changes, local, last_seen, row.current_version)
    return summary


def refresh_local_copy(spark: SparkSession, changes: DataFrame, local: str, last_seen: int,
                       current: int) -> DataFrame:
    """Apply the changes after ``last_seen`` to a local copy, writing the copy for ``current``."""
    held = spark.read.parquet(f"{local}/version={last_seen}")
    pending = changes.where(F.col(ch.VERSION) > F.lit(last_seen))
    ch.apply_changes(held, pending, CASE_KEYS).write.parquet(f"{local}/version={current}")
    return spark.read.parquet(f"{local}/version={current}")


def projected_copy_at_version(spark: SparkSession, folder: str, version: int | None = 40,
                              when: dt.datetime | None = None,
                              columns: tuple[str, ...] = ("date", "state", "fips", "cases"),
                              partition_by: str = "state", **options) -> DataFrame:
    """Copy chosen columns of the state at a version (or time) into a table partitioned by a column."""
    if options:
        raise ValueError(f"unknown options: {sorted(options)}")
    changes = case_changes(spark, folder)
    known = ch.data_columns(changes)
    unknown = [c for c in list(columns) + [partition_by] if c not in known]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    if when is not None:
        version = ch.version_at(changes, when)
    state = ch.as_of_version(changes, CASE_KEYS, version)
    target = scratch_path(spark, "projected")
    writes.write_table(state.select(*columns), target, partition_by=[partition_by])
    return spark.read.parquet(target).select(*columns)


def ingest_json_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Append the records of every valid request body; rejected requests go to a reject table."""
    from lakeshore.sources import ingest

    work = scratch_path(spark, "ingest")
    requests = spark.read.parquet(table_path(folder, "ingest_requests"))
    ingest.ingest_json_arrays(requests, f"{work}/records", f"{work}/rejects")
    return spark.read.parquet(f"{work}/records")


CASES_LOAD_PARTITIONED_SQL = """
SELECT CAST(date AS DATE) AS date, county, state, fips, cases, deaths FROM county_cases
"""
OVERWRITE_TABLE_SQL = CASES_LOAD_PARTITIONED_SQL + " WHERE CAST(date AS DATE) >= DATE '2021-01-01'"
WRITE_IF_ABSENT_SQL = "SELECT * FROM county_cases"
COPY_TABLE_SQL = CASES_LOAD_PARTITIONED_SQL


def _state_sql(version: int) -> str:
    from lakeshore.plans.cases import _STATE_AT_SQL
    return _STATE_AT_SQL.format(v=version)


CLONE_AT_VERSION_SQL = _state_sql(20)
PROJECTED_COPY_AT_VERSION_SQL = "SELECT date, state, fips, cases FROM (" + _state_sql(40) + ")"


# Acceptance rules for request bodies in SQL: method exactly POST; a JSON array of at least one
# object; each object has only the keys id and name, id a 32-bit integer, name text or null.
INGEST_JSON_ARRAYS_SQL = """
WITH req AS (SELECT DISTINCT * FROM ingest_requests),
shaped AS (
  SELECT request_id, body FROM req
  WHERE http_method = 'POST' AND body IS NOT NULL AND coalesce(json_valid(body), false)
    AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0),
elems AS (
  SELECT request_id, i + 1 AS position, json_extract(body, '$[' || i || ']') AS e
  FROM shaped, range(CAST(json_array_length(body) AS BIGINT)) t(i)),
checked AS (
  SELECT request_id, position, e,
    json_type(e) = 'OBJECT'
    AND len(list_filter(json_keys(e), lambda k: k NOT IN ('id', 'name'))) = 0
    AND coalesce(json_type(e, '$.id') IN ('BIGINT', 'UBIGINT'), false)
    AND TRY_CAST(json_extract_string(e, '$.id') AS INTEGER) IS NOT NULL
    AND coalesce(json_type(e, '$.name') IN ('VARCHAR', 'NULL'), true) AS ok
  FROM elems),
accepted AS (SELECT request_id FROM checked GROUP BY request_id HAVING bool_and(ok))
SELECT c.request_id, CAST(c.position AS INTEGER) AS position,
  CAST(json_extract_string(c.e, '$.id') AS INTEGER) AS id, json_extract_string(c.e, '$.name') AS name
FROM checked c JOIN accepted a ON c.request_id = a.request_id
"""


REFRESH_IF_STALE_SQL = """
SELECT CAST(30 AS BIGINT) AS last_seen, max(_commit_version) AS current_version,
  coalesce(max(_commit_version) > 30, false) AS stale,
  count(*) FILTER (WHERE _commit_version > 30) AS pending_changes FROM case_changes
"""

REPLACE_TABLE_SQL = "SELECT DISTINCT state, county, fips FROM county_cases"
