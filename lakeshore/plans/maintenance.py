"""Jobs that maintain county case tables: statistics, soft deletes, constraints, exports, repairs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import layout, quality, softdelete
from lakeshore.plans.cases import county_cases
from lakeshore.sources import catalog, files, tables, writes
from lakeshore.session import scratch_path, table_path

CASE_SCHEMA = "date string, county string, state string, fips int, cases int, deaths int"


def written_copy(spark: SparkSession, folder: str, file_count: int | None = None) -> str:
    """County cases written as a table, by default in as many files as they fill, with statistics; returns the root."""
    root = scratch_path(spark, "cases-copy")
    writes.write_table(county_cases(spark, folder), root, file_count=file_count or tables.files_needed(spark, table_path(folder, "county_cases")))
    layout.collect_file_stats(spark, root)
    return root


def two_deletes(spark: SparkSession, folder: str) -> str:
    """A written copy with two soft deletes: deaths above 500, then zero cases."""
    root = written_copy(spark, folder)
    softdelete.soft_delete(spark, root, F.col("deaths") > 500)
    softdelete.soft_delete(spark, root, F.col("cases") == 0)
    return root


def soft_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Rows marked by two soft deletes (deaths above 500, then zero cases) on a written copy."""
    return softdelete.marked_rows(spark, two_deletes(spark, folder))


SOFT_DELETE_SQL = "SELECT * FROM county_cases WHERE coalesce(deaths > 500, false) OR coalesce(cases = 0, false)"


def merge_on_read(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the written copy that no soft delete marked."""
    return softdelete.read_visible(spark, two_deletes(spark, folder))


MERGE_ON_READ_SQL = "SELECT * FROM county_cases WHERE NOT (coalesce(deaths > 500, false) OR coalesce(cases = 0, false))"


def purge_soft_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """The written copy after rewriting only the files that carry marks."""
    root = two_deletes(spark, folder)
    softdelete.purge(spark, root)
    return tables.read_live(spark, root)


def cases_from_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row count and case range from statistics; falls back to a scan while soft deletes exist."""
    if softdelete.has_marks(spark, root):
        visible = softdelete.read_visible(spark, root)
        return visible.agg(F.count(F.lit(1)).alias("rows"), F.min("cases").alias("min_cases"),
                           F.max("cases").alias("max_cases"))
    return layout.aggregate_from_stats(layout.collect_file_stats(spark, root), "cases")


def aggregate_from_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and case range answered from per-file statistics."""
    return cases_from_stats(spark, written_copy(spark, folder))


AGGREGATE_FROM_STATS_SQL = "SELECT count(*) AS rows, min(cases) AS min_cases, max(cases) AS max_cases FROM county_cases"

CASE_RULES_SQL = {"cases_nonneg": "cases >= 0", "deaths_le_cases": "deaths <= cases"}


def case_rules() -> dict[str, Column]:
    """The check rules on county reports as column expressions."""
    return {name: F.expr(rule) for name, rule in CASE_RULES_SQL.items()}


def check_constraint(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking ``cases >= 0`` or ``deaths <= cases`` (null breaks); the write happens only without any."""
    rows = county_cases(spark, folder)
    broken = quality.violations(rows, case_rules())
    if broken.isEmpty():
        writes.write_table(rows, scratch_path(spark, "checked"))
    return broken


CHECK_CONSTRAINT_SQL = """
SELECT 'cases_nonneg' AS rule_name, * FROM county_cases WHERE NOT coalesce(cases >= 0, false)
UNION ALL
SELECT 'deaths_le_cases' AS rule_name, * FROM county_cases WHERE NOT coalesce(deaths <= cases, false)
"""


def map_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Store the reports under physical names col_0..col_5 and read them by logical name."""
    root = scratch_path(spark, "mapped")
    files.write_mapped(county_cases(spark, folder), root)
    return files.read_mapped(spark, root)


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the reports as CSV with a header, then read the files back with the same schema."""
    root = scratch_path(spark, "cases-csv")
    files.sink_csv(county_cases(spark, folder), root)
    return files.scan_csv(spark, root, CASE_SCHEMA)


def scan_shared_table(spark: SparkSession, folder: str, name: str = "health_share.public.county_cases",
                      state: str = "Corbrook", shares: Mapping[str, str] | None = None) -> DataFrame:
    """Resolve a shared name through a name map, then project date, county, cases and filter a state."""
    shares = shares or {"health_share.public.county_cases": table_path(folder, "county_cases")}
    return files.scan_shared_table(spark, shares, name, ["date", "county", "cases"],
                                   where=F.col("state") == F.lit(state))


SCAN_SHARED_TABLE_SQL = "SELECT date, county, cases FROM county_cases WHERE state = 'Corbrook'"


def replace_slice(spark: SparkSession, name: str, column: str, low, high, recovery: DataFrame) -> DataFrame:
    """Replace the partitions of ``name`` with ``low <= column <= high`` by the recovery rows.

    A recovery row outside the slice fails the job before anything changes. Partitions of the slice
    that receive rows are overwritten by Spark's dynamic partition overwrite; slice partitions
    without recovery rows are dropped; partitions outside the slice are not touched.
    """
    in_slice = (F.col(column) >= F.lit(low)) & (F.col(column) <= F.lit(high))
    outside = recovery.where(~F.coalesce(in_slice, F.lit(False))).count()
    if outside:
        raise quality.WriteRefused(f"{outside} recovery rows lie outside the slice")
    target_cols = spark.table(name).columns
    staged = recovery.select(*target_cols).checkpoint(eager=True)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        parts = catalog.partition_columns(spark, name)
        ordered = staged.select(*[c for c in target_cols if c not in parts], *parts)
        writes.spread(ordered, parts).write.mode("overwrite").insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    listed = catalog.list_partitions(spark, name)
    if listed:
        types = spark.table(name).schema
        found = spark.createDataFrame([(i, *[p[c] for c in parts]) for i, p in enumerate(listed)],
                                      "i int, " + ", ".join(f"`{c}` string" for c in parts))
        found = found.select("i", *[F.nullif(F.col(c), F.lit("__HIVE_DEFAULT_PARTITION__")).cast(types[c].dataType).alias(c)
                                    for c in parts])
        refilled = staged.select(*[F.col(c).alias("_" + c) for c in parts]).distinct()
        same = [F.col(c).eqNullSafe(F.col("_" + c)) for c in parts]
        emptied = found.where(in_slice).join(refilled, same, "left_anti").select("i").collect()
        catalog.purge_partitions(spark, name, [listed[r.i] for r in emptied])
    return spark.table(name)


def auto_compact(spark: SparkSession, folder: str, target_bytes: int = 24 * 1024 * 1024,
                 min_small_files: int = 50) -> DataFrame:
    """Append the change feed version by version to a table partitioned by state, compacting as it goes."""
    from lakeshore.operators.changes import VERSION
    from lakeshore.plans.cases import case_changes

    changes = case_changes(spark, folder)
    root = scratch_path(spark, "auto-compact")
    versions = [r[0] for r in changes.select(VERSION).distinct().orderBy(VERSION).collect()]
    for v in versions:
        layout.append_with_auto_compact(spark, changes.where(F.col(VERSION) == v), root, ["state"],
                                        target_bytes, min_small_files)
    return tables.read_live(spark, root).select(*changes.columns)


def reorder_columns(spark: SparkSession, folder: str, indexed: int = 2) -> DataFrame:
    """Move cases first and deaths after it; statistics written afterwards cover the new first columns."""
    from lakeshore.operators.relational import move_column

    moved = county_cases(spark, folder).transform(lambda d: move_column(d, "cases", first=True)) \
        .transform(lambda d: move_column(d, "deaths", after="cases"))
    root = scratch_path(spark, "reordered")
    writes.write_table(moved, root)
    layout.collect_file_stats(spark, root, n=indexed)
    return spark.read.parquet(root)


REORDER_COLUMNS_SQL = "SELECT cases, deaths, date, county, state, fips FROM county_cases"


PURGE_SOFT_DELETES_SQL = MERGE_ON_READ_SQL
MAP_COLUMNS_SQL = "SELECT * FROM county_cases"
SINK_CSV_SQL = "SELECT * FROM county_cases"
AUTO_COMPACT_SQL = "SELECT * FROM case_changes"
