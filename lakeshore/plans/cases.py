"""Jobs over county case reports and their change feed: reads, row changes, versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import changes as ch
from lakeshore.operators import history, mutate, relational, series
from lakeshore.session import scratch_path, table_path, unique_name

CASE_KEYS = ["fips", "date", "county", "state"]
CASE_COLUMNS = ["date", "county", "state", "fips", "cases", "deaths"]
UTC = dt.timezone.utc


def county_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The county case reports of ``folder``."""
    return spark.read.parquet(table_path(folder, "county_cases"))


def dated_cases(spark: SparkSession, folder: str) -> DataFrame:
    """County cases with ``date`` read as a date."""
    return county_cases(spark, folder).withColumn("date", F.to_date("date"))


def case_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed of the county cases table in ``folder``."""
    return spark.read.parquet(table_path(folder, "case_changes"))


def _ordered_keys(descending_date: bool):
    first = F.col("date").desc_nulls_first() if descending_date else F.col("date").asc_nulls_first()
    return [first] + [F.col(c).asc_nulls_first() for c in ["state", "county", "fips", "cases", "deaths"]]


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with more than 1000 cases per state, busiest first."""
    return (county_cases(spark, folder).where(F.col("cases") > 1000)
            .groupBy("state").agg(F.count(F.lit(1)).alias("reports"))
            .orderBy(F.col("reports").desc(), F.col("state").asc()))


GROUP_COUNT_SQL = """
SELECT state, count(*) AS reports FROM county_cases WHERE cases > 1000
GROUP BY state ORDER BY reports DESC, state ASC
"""


def group_count_distinct(spark: SparkSession, folder: str, month_day: str = "03-01") -> DataFrame:
    """Distinct counties (non-null fips) per year among the reports of one calendar day."""
    month, day = (int(p) for p in month_day.split("-"))
    d = F.to_date("date")
    return (county_cases(spark, folder).where((F.month(d) == month) & (F.dayofmonth(d) == day))
            .groupBy(F.year(d).alias("year")).agg(F.countDistinct("fips").alias("counties")))


GROUP_COUNT_DISTINCT_SQL = """
SELECT CAST(year(CAST(date AS DATE)) AS INTEGER) AS year, count(DISTINCT fips) AS counties
FROM county_cases WHERE strftime(CAST(date AS DATE), '%m-%d') = '03-01' GROUP BY 1
"""


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with exact repeats removed (whole-row comparison, nulls equal)."""
    return county_cases(spark, folder).distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM county_cases"


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All reports, newest date first, then by the other columns ascending, nulls first."""
    return county_cases(spark, folder).orderBy(*_ordered_keys(descending_date=True))


SORT_ROWS_SQL = """
SELECT * FROM county_cases ORDER BY date DESC NULLS FIRST, state ASC NULLS FIRST, county ASC NULLS FIRST,
 fips ASC NULLS FIRST, cases ASC NULLS FIRST, deaths ASC NULLS FIRST
"""


def limit_rows(spark: SparkSession, folder: str, n: int = 50, skip: int = 100) -> DataFrame:
    """Reports ``skip + 1`` to ``skip + n`` in date, state, county, fips, cases, deaths order."""
    return relational.limit_rows(county_cases(spark, folder), _ordered_keys(False), n=n, skip=skip)


LIMIT_ROWS_SQL = """
SELECT * FROM county_cases ORDER BY date ASC NULLS FIRST, state ASC NULLS FIRST, county ASC NULLS FIRST,
 fips ASC NULLS FIRST, cases ASC NULLS FIRST, deaths ASC NULLS FIRST LIMIT 50 OFFSET 100
"""


def update_where(spark: SparkSession, folder: str) -> DataFrame:
    """Where fips is divisible by 5: cases + 1 and deaths + cases, both from the old values."""
    return mutate.update_where(county_cases(spark, folder), F.col("fips") % 5 == 0,
                               {"cases": F.col("cases") + 1, "deaths": F.col("deaths") + F.col("cases")})


UPDATE_WHERE_SQL = """
SELECT date, county, state, fips,
  CASE WHEN fips % 5 = 0 THEN cases + 1 ELSE cases END AS cases,
  CASE WHEN fips % 5 = 0 THEN deaths + cases ELSE deaths END AS deaths
FROM county_cases
"""


def delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """Reports left after deleting those with more than 100 deaths (null deaths stay)."""
    return mutate.delete_where(county_cases(spark, folder), F.col("deaths") > 100)


DELETE_WHERE_SQL = "SELECT * FROM county_cases WHERE NOT coalesce(deaths > 100, false)"


def rows_as_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each report as one compact JSON object."""
    return relational.rows_as_json(county_cases(spark, folder))


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest state of the change feed into the reports (key null-safe on fips)."""
    changes = case_changes(spark, folder)
    source = ch.as_of_version(changes, CASE_KEYS, ch.latest_version(changes))
    return mutate.merge_upsert(dated_cases(spark, folder), source, CASE_KEYS, ["cases", "deaths"])


def merge_conditional(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the last change per key: delete on a delete, else update, else insert."""
    latest = ch.latest_changes(case_changes(spark, folder), CASE_KEYS)
    return mutate.merge_changes(dated_cases(spark, folder), latest, CASE_KEYS, ["cases", "deaths"], check_keys=False)


_STATE_AT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fips, date, county, state ORDER BY _commit_version DESC,
    CASE _change_type WHEN 'delete' THEN 3 WHEN 'update_postimage' THEN 2 ELSE 1 END DESC,
    cases DESC NULLS LAST, deaths DESC NULLS LAST) AS rn
  FROM case_changes WHERE _change_type <> 'update_preimage' AND _commit_version <= {v})
SELECT date, county, state, fips, cases, deaths FROM ranked WHERE rn = 1 AND _change_type <> 'delete'
"""


def as_of_version(spark: SparkSession, folder: str, version: int = 30) -> DataFrame:
    """The cases table as it stood at ``version``, rebuilt from its change feed."""
    return ch.as_of_version(case_changes(spark, folder), CASE_KEYS, version)


AS_OF_VERSION_SQL = _STATE_AT_SQL.format(v=30)


def as_of_timestamp(spark: SparkSession, folder: str,
                    when: dt.datetime = dt.datetime(2021, 6, 21, 12, 0, tzinfo=UTC)) -> DataFrame:
    """The cases table as it stood at the last commit at or before ``when``."""
    return ch.as_of_timestamp(case_changes(spark, folder), CASE_KEYS, when)


AS_OF_TIMESTAMP_SQL = _STATE_AT_SQL.format(
    v="(SELECT max(_commit_version) FROM case_changes WHERE _commit_timestamp <= TIMESTAMPTZ '2021-06-21 12:00:00+00')")


def changes_by_version(spark: SparkSession, folder: str, start: int = 10, end: int | None = 20) -> DataFrame:
    """Change rows of versions ``start`` to ``end`` (inclusive)."""
    return ch.changes_by_version(case_changes(spark, folder), start, end)


CHANGES_BY_VERSION_SQL = "SELECT * FROM case_changes WHERE _commit_version BETWEEN 10 AND 20"


def changes_by_timestamp(spark: SparkSession, folder: str,
                         start: dt.datetime = dt.datetime(2021, 6, 11, tzinfo=UTC),
                         end: dt.datetime | None = dt.datetime(2021, 6, 21, tzinfo=UTC)) -> DataFrame:
    """Change rows committed between ``start`` and ``end`` (inclusive)."""
    return ch.changes_by_timestamp(case_changes(spark, folder), start, end)


CHANGES_BY_TIMESTAMP_SQL = """
SELECT * FROM case_changes WHERE _commit_timestamp >= TIMESTAMPTZ '2021-06-11 00:00:00+00'
  AND _commit_timestamp <= TIMESTAMPTZ '2021-06-21 00:00:00+00'
"""


def restore_table(spark: SparkSession, folder: str, to: int | dt.datetime = 20,
                  commit_time: dt.datetime | None = None) -> DataFrame:
    """Return the table to a version or a time by appending the change rows that do it as a new version.

    The new version's files go to a folder of their own beside the history, which is not copied; its
    rows are returned. Without a commit time it is stamped one day after the latest commit.
    """
    changes = case_changes(spark, folder)
    if commit_time is None:
        commit_time = changes.agg(F.max(ch.COMMIT_TS)).first()[0] + dt.timedelta(days=1)
    added = scratch_path(spark, "restored-version")
    ch.restore_changes(changes, CASE_KEYS, to, commit_time).write.parquet(added)
    history = spark.read.schema(changes.schema).parquet(table_path(folder, "case_changes"), added)
    return ch.changes_by_version(history, ch.latest_version(changes) + 1)


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read current rows by table name: the reports registered as a view and read with ``spark.table``."""
    name = unique_name("county_cases_view")
    county_cases(spark, folder).createOrReplaceTempView(name)
    return spark.table(name)


SCAN_TABLE_SQL = "SELECT * FROM county_cases"


_MERGE_BASE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fips, date, county, state ORDER BY _commit_version DESC,
    CASE _change_type WHEN 'delete' THEN 3 WHEN 'update_postimage' THEN 2 ELSE 1 END DESC,
    cases DESC NULLS LAST, deaths DESC NULLS LAST) AS rn
  FROM case_changes WHERE _change_type <> 'update_preimage'),
last_change AS (SELECT * FROM ranked WHERE rn = 1),
tgt AS (SELECT CAST(date AS DATE) AS date, county, state, fips, cases, deaths FROM county_cases)
"""

MERGE_UPSERT_SQL = _MERGE_BASE_SQL + """,
src AS (SELECT date, county, state, fips, cases, deaths FROM last_change WHERE _change_type <> 'delete')
SELECT t.date, t.county, t.state, t.fips,
  CASE WHEN s.county IS NOT NULL THEN s.cases ELSE t.cases END AS cases,
  CASE WHEN s.county IS NOT NULL THEN s.deaths ELSE t.deaths END AS deaths
FROM tgt t LEFT JOIN src s
  ON t.date = s.date AND t.county = s.county AND t.state = s.state AND t.fips IS NOT DISTINCT FROM s.fips
UNION ALL
SELECT s.date, s.county, s.state, s.fips, s.cases, s.deaths FROM src s
WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.date = s.date AND t.county = s.county AND t.state = s.state
                  AND t.fips IS NOT DISTINCT FROM s.fips)
"""

MERGE_CONDITIONAL_SQL = _MERGE_BASE_SQL + """
SELECT t.date, t.county, t.state, t.fips,
  CASE WHEN s.county IS NOT NULL THEN s.cases ELSE t.cases END AS cases,
  CASE WHEN s.county IS NOT NULL THEN s.deaths ELSE t.deaths END AS deaths
FROM tgt t LEFT JOIN last_change s
  ON t.date = s.date AND t.county = s.county AND t.state = s.state AND t.fips IS NOT DISTINCT FROM s.fips
WHERE s.county IS NULL OR s._change_type <> 'delete'
UNION ALL
SELECT s.date, s.county, s.state, s.fips, s.cases, s.deaths FROM last_change s
WHERE s._change_type <> 'delete' AND NOT EXISTS (
  SELECT 1 FROM tgt t WHERE t.date = s.date AND t.county = s.county AND t.state = s.state
  AND t.fips IS NOT DISTINCT FROM s.fips)
"""


def _state_sql(name: str, bound: str) -> str:
    return f"""{name} AS (
  SELECT date, county, state, fips, cases, deaths FROM (
    SELECT *, row_number() OVER (PARTITION BY fips, date, county, state ORDER BY _commit_version DESC,
      CASE _change_type WHEN 'delete' THEN 3 WHEN 'update_postimage' THEN 2 ELSE 1 END DESC,
    cases DESC NULLS LAST, deaths DESC NULLS LAST) AS rn
    FROM case_changes WHERE _change_type <> 'update_preimage' AND _commit_version <= {bound})
  WHERE rn = 1 AND _change_type <> 'delete')"""


_SAME_KEY = ("a.date = b.date AND a.county = b.county AND a.state = b.state "
             "AND a.fips IS NOT DISTINCT FROM b.fips")

RESTORE_TABLE_SQL = f"""
WITH {_state_sql("now_state", "(SELECT max(_commit_version) FROM case_changes)")},
{_state_sql("then_state", "20")},
head AS (SELECT max(_commit_version) + 1 AS v, max(_commit_timestamp) + INTERVAL 1 DAY AS t FROM case_changes)
SELECT a.*, 'update_preimage' AS _change_type, head.v AS _commit_version, head.t AS _commit_timestamp
FROM now_state a JOIN then_state b ON {_SAME_KEY}, head
WHERE a.cases IS DISTINCT FROM b.cases OR a.deaths IS DISTINCT FROM b.deaths
UNION ALL
SELECT b.*, 'update_postimage', head.v, head.t
FROM now_state a JOIN then_state b ON {_SAME_KEY}, head
WHERE a.cases IS DISTINCT FROM b.cases OR a.deaths IS DISTINCT FROM b.deaths
UNION ALL
SELECT a.*, 'delete', head.v, head.t FROM now_state a, head
WHERE NOT EXISTS (SELECT 1 FROM then_state b WHERE {_SAME_KEY})
UNION ALL
SELECT b.*, 'insert', head.v, head.t FROM then_state b, head
WHERE NOT EXISTS (SELECT 1 FROM now_state a WHERE {_SAME_KEY})
"""


def restore_to_time(spark: SparkSession, folder: str, when: dt.datetime = dt.datetime(2021, 6, 21, tzinfo=UTC),
                    commit_time: dt.datetime = dt.datetime(2021, 8, 1, tzinfo=UTC)) -> DataFrame:
    """The change rows that return the cases table to how it stood at a time, appended as its next version."""
    return restore_table(spark, folder, when, commit_time)


def case_history_periods(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each county row held its values, by version and commit time."""
    return history.value_periods(case_changes(spark, folder), CASE_KEYS)


def change_feed_check(spark: SparkSession, folder: str) -> DataFrame:
    """What each commit of the change feed did; rows that don't fit the state before are written to a table."""
    checked = history.check_changes(case_changes(spark, folder), CASE_KEYS)
    path = scratch_path(spark, "checked-changes")
    checked.write.partitionBy("reason").parquet(path)
    return history.summarise_commits(spark.read.schema(checked.schema).parquet(path), CASE_KEYS)


def state_case_trend(spark: SparkSession, folder: str) -> DataFrame:
    """A gap-free daily series of cases per state from the counties' patchy reports.

    Reports whose date can't be read are written to a table of their own."""
    reports = county_cases(spark, folder).withColumn("_day", series.calendar_date("date"))
    reports.where(F.col("_day").isNull()).drop("_day").write.parquet(scratch_path(spark, "undated-reports"))
    dated = reports.where(F.col("_day").isNotNull()).select("state", "county", "fips", F.col("_day").alias("date"), "cases")
    return series.daily_totals(dated, "state", ["county", "fips"], "date", "cases").withColumnRenamed("members", "counties")
