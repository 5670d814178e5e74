"""Periods, commit checks, daily series and running totals against plain Python over whole tables."""

import collections
import datetime as dt

import pytest

from lakeshore.operators import changes as ch
from lakeshore.operators import history, series
from lakeshore.plans import cases, streams
from lakeshore.sources.tables import read_stream

KEYS = cases.CASE_KEYS
SCHEMA = "date date, county string, state string, fips int, cases int, deaths int, _change_type string, _commit_version bigint, _commit_timestamp timestamp"
RANK = {"insert": 1, "update_postimage": 2, "delete": 3}


def low(value):
    return (value is not None, value or 0)


def states(rows):
    """The table after each version: {key: (cases, deaths)}, by replaying the feed in plain Python."""
    state, out = {}, {}
    for version in sorted({r._commit_version for r in rows}):
        now = [r for r in rows if r._commit_version == version and r._change_type != ch.PRE]
        for r in sorted(now, key=lambda r: (RANK[r._change_type], low(r.cases), low(r.deaths))):
            key = tuple(r[k] for k in KEYS)
            if r._change_type == ch.DELETE:
                state.pop(key, None)
            else:
                state[key] = (r.cases, r.deaths)
        out[version] = dict(state)
    return out


@pytest.fixture(scope="module")
def odd_changes(spark):
    """Made up for the tests: a key without a county code, repeats, a return after a delete, and faults."""
    t = [dt.datetime(2021, 6, 1 + v, tzinfo=dt.timezone.utc) for v in range(6)]
    a, b = (dt.date(2020, 3, 1), "A", "S", 1), (dt.date(2020, 3, 2), "B", "S", None)
    rows = [(*a, 5, None, "insert", 0, t[0]), (*a, 5, None, "insert", 0, t[0]), (*b, 7, 0, "insert", 1, t[1]),
            (*a, 5, None, "update_preimage", 1, t[1]), (*a, 5, None, "update_postimage", 1, t[1]),
            (*a, 5, None, "delete", 2, t[2]), (*a, 5, None, "insert", 4, t[4]), (*b, 8, 0, "update_preimage", 4, t[4]),
            (*b, 9, 0, "update_postimage", 4, t[4]), (*b, 9, 0, "insert", 5, t[5]), (*a, 6, 1, "update_postimage", 5, t[5])]
    return spark.createDataFrame(rows, SCHEMA)


def test_periods_give_back_every_version(spark, small, odd_changes):
    for changes in (cases.case_changes(spark, small), odd_changes):
        periods = history.value_periods(changes, KEYS).collect()
        rows = changes.collect()
        times = collections.defaultdict(list)
        for r in rows:
            times[r._commit_version].append(r._commit_timestamp)
        for version, state in states(rows).items():
            held = [p for p in periods if p.valid_from_version <= version and (p.valid_to_version is None or p.valid_to_version > version)]
            assert len(held) == len(state)
            assert {tuple(p[k] for k in KEYS): (p.cases, p.deaths) for p in held} == state
        for p in periods:
            assert p.valid_from == min(times[p.valid_from_version])
            assert p.valid_to == (min(times[p.valid_to_version]) if p.valid_to_version is not None else None)


def test_unchanged_values_start_no_period(odd_changes):
    got = [(p.county, p.valid_from_version, p.valid_to_version) for p in history.value_periods(odd_changes, KEYS).collect()]
    assert sorted(got, key=str) == [("A", 0, 2), ("A", 4, 5), ("A", 5, None), ("B", 1, 4), ("B", 4, None)]


def commit_report(rows):
    rows, after = set(rows), states(rows)
    versions, out = sorted(after), {}
    for i, version in enumerate(versions):
        before, now = after[versions[i - 1]] if i else {}, [r for r in rows if r._commit_version == version]
        broken = 0
        for r in now:
            key, values = tuple(r[k] for k in KEYS), (r.cases, r.deaths)
            mine = [x for x in now if tuple(x[k] for k in KEYS) == key]
            kinds = {x._change_type for x in mine}
            written = {(x.cases, x.deaths) for x in mine if x._change_type in (ch.INSERT, ch.POST)}
            fits = {ch.INSERT: key not in before, ch.POST: ch.PRE in kinds,
                    ch.DELETE: before.get(key) == values or values in written,
                    ch.PRE: (before.get(key) == values or values in written) and ch.POST in kinds}
            broken += not fits[r._change_type]
        count = collections.Counter(r._change_type for r in now)
        out[version] = (count[ch.INSERT], count[ch.POST], count[ch.DELETE], len(after[version]), broken)
    return out


def test_commit_check_matches_plain_python(spark, small, odd_changes):
    got = {r[0]: tuple(r)[1:] for r in cases.change_feed_check(spark, small).collect()}
    assert got == commit_report(cases.case_changes(spark, small).collect())
    checked = history.check_changes(odd_changes, KEYS)
    got = {r[0]: tuple(r)[1:] for r in history.summarise_commits(checked, KEYS).collect()}
    assert got == commit_report(odd_changes.collect()) and sum(r[-1] for r in got.values()) == 3


def test_daily_series_matches_a_day_by_day_count(spark, small):
    reports = collections.defaultdict(dict)
    for r in cases.county_cases(spark, small).collect():
        of, day = (r.state, r.county, r.fips), dt.date.fromisoformat(r.date)
        reports[of][day] = max(r.cases, reports[of].get(day, r.cases))
    last, want = max(max(days) for days in reports.values()), {}
    for state in {of[0] for of in reports}:
        mine = [days for of, days in reports.items() if of[0] == state]
        day, totals = min(min(days) for days in mine), [0] * 7
        while day <= last:
            held = [days[max(d for d in days if d <= day)] for days in mine if min(days) <= day]
            totals.append(sum(held))
            want[state, day] = (len(held), totals[-1], totals[-1] - totals[-2], (totals[-1] - totals[-8]) / 7)
            day += dt.timedelta(1)
    got = {(r.state, r.date): (r.counties, r.cases, r.new_cases, r.avg_new_cases) for r in cases.state_case_trend(spark, small).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_only_calendar_dates_are_read(spark):
    texts = ["2020-02-29", "2021-02-29", "2020-2-9", " 2020-02-09", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(series.calendar_date("t").alias("d")).collect()
    assert [r.d for r in rows] == [dt.date(2020, 2, 29)] + [None] * 5


def totals_of(state):
    out = collections.defaultdict(lambda: [0, 0, 0])
    for (_, date, _, name), (n, deaths) in state.items():
        for i, x in enumerate((1, n, deaths or 0)):
            out[name, date][i] += x
    return {k: tuple(v) for k, v in out.items()}


def test_running_totals_equal_the_latest_state(spark, small):
    rows = cases.case_changes(spark, small).collect()
    got = {(r.state, r.date): (r.counties, r.cases, r.deaths) for r in streams.state_totals_stream(spark, small).collect()}
    assert got == totals_of(states(rows)[max(r._commit_version for r in rows)])
