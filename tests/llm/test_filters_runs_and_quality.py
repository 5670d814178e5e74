"""The filter audit, periodic runs and quality scores on small rows made up for the tests."""

import itertools
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import filter_audit
from lakeshore.llm.filter_audit import audit_documents, gallop, union
from lakeshore.llm.periodic_runs import collapse_runs
from lakeshore.llm.quality_classifier import fit_quality, fitted_temperature, pool_documents, probability, score_quality, word_vectors
from lakeshore.llm.queries import document_quality_scores, filter_interactions, periodic_run_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(rows):
    """For each row the letters of the filters that it fails, by the rules in plain words."""
    out = []
    for i, text in rows:
        text = text or ""
        words = WORD.findall(text)
        marks = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search("[#$%&*|]", text),
                 "E": any(j < i and (other or "") == text for j, other in rows)}
        out.append({f for f, fails in marks.items() if fails})
    return out


def audited(rows, labels):
    """Run every order over every part, removing documents one filter at a time."""
    fails, want = failures([(r[0], r[1]) for r in rows]), {}
    parts = [r[3] or "" for r in rows]
    for part in set(parts):
        mine, total = [i for i, p in enumerate(parts) if p == part], dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                removed = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                total[f] += len(removed)
                lost = [sum(labels.get(rows[i][0], (0, 0))[k] for i in removed) for k in (0, 1)]
                want[part, "".join(order), step] = [len(left), len(removed), sum(f in fails[i] for i in mine) - len(removed), sum(fails[i] == {f} for i in mine), *lost]
        for (p, order, step), numbers in want.items():
            if p == part:
                numbers.append(total[order[step - 1]])
    return want


def test_filter_audit_matches_removal_one_by_one(spark, docs, monkeypatch):
    monkeypatch.setattr(filter_audit, "SEGMENT", 5)
    more = [(200 + i, t, "en", "s1", 0) for i, t in enumerate(["A # B", "a " * 70, "a # " * 40, " ".join(map(str, range(60))), " ".join(map(str, range(60))) + " |"] * 2)]
    frame = docs.union(spark.createDataFrame(more, docs.schema))
    labels = {1: (1, 0), 4: (0, 1), 7: (1, 1), 203: (1, 0), 208: (1, 0), 209: (0, 1)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(1, 0, 0), (4, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = audit_documents(frame.withColumn("STEP", F.lit("x")), table).collect()
    want = audited([tuple(r) for r in frame.collect()], labels)
    assert len(got) == len(want) == 3 * 120 * 5
    for r in got:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] == want[r.part, r.filter_order, r.step]


def test_filter_audit_of_nothing(spark, empty):
    assert audit_documents(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_union_of_id_lists(monkeypatch):
    monkeypatch.setattr(filter_audit, "BLOCK", 3)
    random = np.random.default_rng(3)
    for _ in range(300):
        lists = [np.unique(random.integers(low := random.integers(0, 60), low + random.integers(1, 60), random.integers(0, 40))) for _ in range(random.integers(0, 5))]
        assert union(lists).tolist() == sorted(set().union(*map(np.ndarray.tolist, lists)))
        for ids in lists:
            assert all(gallop(ids, b) == np.searchsorted(ids, b) for b in range(0, 125, 7) if len(ids))


def runs_of(words, shortest, repeats):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(shortest, repeats * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.mark.parametrize("shortest", [3, 24])
def test_periodic_runs_match_a_search_of_all_periods(spark, docs, shortest):
    random = np.random.default_rng(shortest)
    texts = []
    for _ in range(150):
        blocks = [list(random.choice(["a", "b", "ab", "é"], random.integers(1, 9))) * random.integers(1, 7) for _ in range(random.integers(1, 6))]
        texts.append("  ".join(w for block in blocks for w in block[: len(block) - random.integers(0, 2)]))
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    given = {r.doc_id: r.text for r in rows.collect()}
    for r in collapse_runs(rows.withColumn("RUNS", F.lit(1)), shortest).collect():
        words = WORD.findall(given[r.doc_id] or "")
        want = runs_of(words, shortest, 3)
        gone = {i for s, n, q in want for i in range(s + q, s + n)}
        assert [tuple(x) for x in r.runs] == want and r.n_words == len(words)
        assert r.text == (given[r.doc_id] if not want else " ".join(w for i, w in enumerate(words) if i not in gone))


def test_periodic_run_report(spark, empty):
    rows = spark.createDataFrame([(1, "x y " * 20 + "z " * 40), (2, None), (3, "p q r s " * 6)], "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_run_report(rows).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (2, 40, 40, 1, 40000)
    import hashlib
    assert got[1].runs_sha256 == hashlib.sha256(b"0,40,2\n40,40,1\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"x y z").hexdigest()
    assert (got[2].n_runs, got[2].start, got[2].exponent_milli) == (0, None, None)
    assert got[2].runs_sha256 == got[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert (got[3].length, got[3].exponent_milli) == (24, 6000)
    assert periodic_run_report(empty).count() == 0


def test_quality_scores_of_unseen_documents(spark, small):
    import pandas as pd
    got = document_quality_scores(spark, small.replace("sf0.001", "sf0.01")).toPandas().set_index("doc_id")
    labels = pd.read_parquet(small.replace("sf0.001", "sf0.01") + "/labels.parquet").set_index("doc_id")
    assert all(out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, out in got.held_out.items())
    unseen = got[got.held_out].join(labels, how="inner")
    assert got.score.between(0, 1).all() and len(got) == 1000
    assert ((unseen.score >= 0.5) == (unseen.quality == 1)).mean() > 0.9
    assert (got.predicted == (got.score >= 0.3)).all()


def test_quality_scores_of_odd_rows(docs, empty):
    vectors = word_vectors(docs)
    pools = pool_documents(docs.withColumn("SCORE", F.lit("x")), vectors)
    rows = pools.withColumn("label", (F.col("doc_id") % 2).cast("int")).withColumn("label", F.when(F.col("doc_id") < 30, F.col("label")))
    model = fit_quality(rows)
    got = score_quality(pools, model).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r.score for r in got}
    assert by_id[10] == by_id[13] == by_id[99]  # an empty text, null, and a row of nulls
    assert by_id[1] == by_id[19]  # equal texts
    assert fit_quality(rows.withColumn("label", F.lit(None).cast("int"))) == 0.5
    assert fit_quality(rows.withColumn("label", F.lit(1))) > 0.8
    assert score_quality(pools, 0.5).where("score = 0.5").count() == len(got)
    assert not word_vectors(empty).any() and score_quality(pool_documents(empty, vectors), model).count() == 0


def test_temperature_undoes_overconfidence():
    random = np.random.default_rng(1)
    output = random.normal(0, 2, 5000)
    labels = (random.random(5000) < probability(output)).astype(float)
    assert 2.5 < fitted_temperature(3 * output, labels) < 3.6


def test_filter_interactions_report_every_order(spark, small):
    got = filter_interactions(spark, small)
    assert got.count() == 600 * spark.read.parquet(small + "/documents.parquet").select("source").distinct().count()
