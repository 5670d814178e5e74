"""Operations whose results can be stated in plain Python, on small odd rows."""

import collections
import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakeshore.llm import histogram_sort, quality_rules
from lakeshore.llm.components import components
from lakeshore.llm.histogram_sort import shard_by_bytes, splitters
from lakeshore.llm.merkle import add_merkle_trees, changed_phrases, likeness
from lakeshore.llm.repeated_passages import remove_repeated_passages
from lakeshore.llm.simhash import drop_near_duplicates, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def first_by_id(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    # Made up: one text holds a third of all rows.
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copy").otherwise(F.repeat(F.lit("ab"), (F.col("id") % 50).cast("int"))).alias("text"), F.lit(1).alias("SHARD"))
    got = shard_by_bytes(rows, 8).toPandas()
    assert len(got) == 3000 and list(got.columns).count("shard") == 1
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * got["size"].max()
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))


def test_parts_of_large_shards_stay_near_the_wanted_size(spark, monkeypatch):
    """A shard of many parts: with a loose tolerance for shards, the cuts between parts stay close."""
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4096b")
    found = []
    monkeypatch.setattr(histogram_sort, "splitters", lambda *a: found.append(a[3]) or splitters(*a))
    try:
        rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 40).cast("int")).alias("text"))
        got = shard_by_bytes(rows, 2, tolerance=0.5).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert found == [1024] and got.groupby("shard").slot.apply(lambda s: sorted(s) == list(range(len(s)))).all()
    assert abs(got.groupby("shard")["size"].sum().diff().iloc[1]) <= 2 * (1024 + 40)


def test_shards_of_odd_and_empty_tables(docs, empty):
    got = shard_by_bytes(docs, 4).collect()
    assert len(got) == docs.count() and {r.size for r in got if r.text is None} == {1}
    assert shard_by_bytes(empty, 4).count() == 0


def left_over(texts, k):
    """The rule in plain words: a window counts as seen if it starts in a text of smaller id."""
    first, out = {}, {}
    for i in sorted(texts):
        words = WORD.findall(texts[i])
        gone = np.zeros(len(words), bool)
        for j in range(len(words) - k + 1):
            if first.setdefault(tuple(words[j : j + k]), i) < i:
                gone[j : j + k] = True
        out[i] = [w for w, g in zip(words, gone) if not g], int(gone.sum()), len(words)
    return out


@pytest.mark.parametrize("k", [3, 13])
def test_repeated_passages_match_the_rule(docs, k):
    want = left_over(first_by_id(docs), k)
    got = remove_repeated_passages(docs.withColumn("N_WORDS", F.lit("x")).withColumn("spans", F.lit(1)), k).collect()
    assert len(got) == docs.count()
    for r in got:
        assert (WORD.findall(r.text or ""), r.n_removed, r.n_words) == want[r.doc_id]
        assert (r.text is None) == (r.doc_id in (13, 99))


def test_repeated_passages_over_random_texts(spark):
    random = np.random.default_rng(5)
    rows = [(int(i), " ".join(random.choice(["a", "b", "c"], random.integers(0, 60)))) for i in random.permutation(80)]
    want = left_over(dict(rows), 6)
    for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 6).collect():
        assert (r.text.split(), r.n_removed) == want[r.doc_id][:2]


def test_no_passages_in_an_empty_table(empty):
    assert remove_repeated_passages(empty).count() == 0


def simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, docs):
    base = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen " * 12
    near = spark.createDataFrame([(1000 + i, base + f"tail{i}", None, None, None) for i in range(40)], docs.schema)
    rows = docs.union(near)
    texts = first_by_id(rows)
    prints = {i: simhash(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] > group[b]:
                    group[a], changed = group[b], True
    got = near_duplicates(rows).collect()
    assert len(got) == rows.count()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{prints[i]:016x}", group[i]) for i in texts}
    kept = drop_near_duplicates(rows)
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_near_duplicates_of_an_empty_table_and_missing_ids(spark, empty):
    assert near_duplicates(empty).count() == 0 and drop_near_duplicates(empty).count() == 0
    lone = spark.createDataFrame([(None, "some text here"), (None, None)], "doc_id long, text string")
    assert near_duplicates(lone).count() == 2 and drop_near_duplicates(lone).count() == 2


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (3, 9), (9, 3), (5, 9)]
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 100) for i in range(101, 161)} | {(5, 3), (9, 3)}


def test_quality_measures_match_the_rule(docs):
    got = {r.doc_id: r for r in quality_rules.measure(docs).collect()}
    for i, text in first_by_id(docs).items():
        words, seen, copied = WORD.findall(text), set(), 0
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        for line in text.split("\n"):
            if WORD.search(line):
                copied += line in seen
                seen.add(line)
        assert got[i][2:7] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), copied, len(inside))


def test_risk_bound_is_the_exact_one():
    assert quality_rules.risk_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100))
    assert quality_rules.risk_bound(5, 100, 0.025) == pytest.approx(0.1128, abs=1e-4)
    assert quality_rules.risk_bound(0, 0, 0.05) == quality_rules.risk_bound(4, 4, 0.05) == 1


def test_rules_reject_junk_and_spare_good_text(spark, empty):
    # Made up: 300 good texts, 100 whose words carry symbols.
    words = F.transform(F.sequence(F.lit(1), F.lit(80)), lambda j: F.concat(F.lit("w"), (F.col("id") * 97 + j * j).cast("string"), F.when(F.col("id") < 300, "").otherwise("%%%")))
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"), F.lit("en").alias("lang"))
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") < 300).cast("int").alias("quality"))
    got = quality_rules.apply_quality_rules(rows, labels)
    assert {(r.doc_id < 300) == r.kept for r in got.collect()} == {True}
    assert quality_rules.apply_quality_rules(rows, labels.limit(0)).where("kept").count() == 400
    assert quality_rules.apply_quality_rules(empty, labels).count() == 0


def test_merkle_roots_and_edits(spark, docs, empty):
    got = add_merkle_trees(docs.withColumn("FINGERPRINT", F.lit(1))).collect()
    prints = {r.text or "": r.fingerprint for r in got}
    assert len(set(prints.values())) == len(prints) == len({(r.text or "", r.fingerprint) for r in got})
    assert add_merkle_trees(empty).count() == 0
    text = "First line, as it was.\nSecond line; it has two parts.\n\nNew section, quite short."
    old, new = (add_merkle_trees(spark.createDataFrame([(1, t), (2, "same")], "doc_id long, text string")) for t in (text, text.replace("two", "three")))
    edits = changed_phrases(old, new).collect()
    assert edits and {(r.doc_id, r.section, r.paragraph) for r in edits} == {(1, 0, 1)}
    both = old.select("doc_id", F.col("fingerprint").alias("a")).join(new.select("doc_id", F.col("fingerprint").alias("b")), "doc_id")
    alike = {r.doc_id: r.x for r in both.select("doc_id", likeness(F.col("a"), F.col("b")).alias("x")).collect()}
    assert 0.5 < alike[1] < 1 and alike[2] == 1


def test_text_without_cuts_keeps_its_bytes(docs):
    before = {r.doc_id: r.text for r in docs.collect()}
    after = remove_repeated_passages(docs, 13).where("n_removed = 0").collect()
    assert after and all(hashlib.md5((before[r.doc_id] or "").encode()).digest() == hashlib.md5((r.text or "").encode()).digest() for r in after)


@pytest.mark.parametrize("letters, space", [("абвгдежзиклмнопрстуя", " "), ("的一是不了人我在有他这中大来上国个到说们为子和你地出道也时年得就那要下以生会自着去之过家学对可她里后小么心多天而能好都然没日于起还发成事只作当想看文无开手十用主行方又如前所本见经头面公同三已老从动两长", ""), ("αβγδεζηθικλμνοπρσ", " "), ("가나다라마바사아자차카타파하", " ")])
def test_edited_texts_of_other_scripts_stay_alike(spark, letters, space):
    random = np.random.default_rng(3)
    text = space.join("".join(random.choice(list(letters), 4)) for _ in range(300))
    other = space.join("".join(random.choice(list(letters), 4)) for _ in range(300))
    cut = len(text) // 4
    rows = add_merkle_trees(spark.createDataFrame([(0, text), (1, text[:-cut] + other[:cut]), (2, other)], "doc_id long, text string"))
    a, b, c = (r.fingerprint for r in rows.orderBy("doc_id").collect())
    near, far = spark.createDataFrame([(a, b), (a, c)], "a string, b string").select(likeness(F.col("a"), F.col("b")).alias("x")).collect()
    assert near.x > 0.5 and far.x < 0.1
