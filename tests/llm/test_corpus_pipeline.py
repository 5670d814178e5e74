"""Stages of the corpus pipeline keep every document that they have no reason to reject."""

import collections
import os

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from lakeshore.session import scratch_path

language_stage = dict(STAGES)["language_id"]


def test_documents_without_any_language_are_kept(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language_stage(spark, unlabelled, "")
    lettered = unlabelled.where(r"text rlike '\\p{L}'")
    assert kept.columns == docs.columns and lettered.count() > 0
    assert kept.exceptAll(lettered).count() == lettered.exceptAll(kept).count() == 0


def test_kept_documents_carry_the_language_found(spark):
    # Made up: 40 texts in each of two languages; one of each has no label and one a wrong label.
    english, german = "the farm by the river was quiet at night ", "der Hof am Fluss war in der Nacht still "
    rows = [(i, f"{english if i < 40 else german}{i}", {0: None, 1: "de", 40: None, 41: "en"}.get(i, "en" if i < 40 else "de")) for i in range(80)]
    kept = language_stage(spark, spark.createDataFrame([*rows, (80, "12 %", "en")], "doc_id long, text string, lang string"), "")
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: "en" if i < 40 else "de" for i in range(80)}


def test_run_ends_with_the_ids_of_clean_documents(spark, tokenizers):
    """Documents made up for the test: different texts, copies, a shared passage, one without letters, one long."""
    from tokenizers import Tokenizer
    random = np.random.default_rng(8)
    words = ["".join(random.choice(list("abcdefghij"), 5)) for _ in range(400)]
    text = lambda n: " ".join(random.choice(words, n))
    shared = text(60)
    texts = {i: text(40 + i) for i in range(30)} | {30: None, 31: "12 %", 32: text(6000)}
    texts |= {40: texts[3], 41: texts[3].upper(), 50: f"{shared} {text(80)}", 51: f"{text(80)} {shared}"}
    folder = scratch_path(spark, "corpus")
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    found = collections.defaultdict(list)
    for r in run(spark, folder).collect():
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == r.n_tokens == sum(r.lengths) <= 2048
        for doc, part in zip(r.doc_ids, np.split(ids, np.cumsum(r.lengths)[:-1])):
            found[doc].append(part.tolist())
    clean = texts.keys() - {30, 31, 40, 41}  # no letters, or a near copy
    assert found.keys() <= clean and len(found) > len(clean) / 3  # mixing repeats some documents and leaves out others
    texts[51] = texts[51].removesuffix(" " + shared)
    for doc, parts in found.items():
        whole = [*library.encode(texts[doc], add_special_tokens=False).ids, 0]
        ids = [x for part in parts for x in part]
        assert collections.Counter(ids) == collections.Counter(whole * (len(ids) // len(whole)))


def test_stages_cut_shared_passages_and_copies(spark):
    """Documents made up for the test."""
    stages, shared = dict(STAGES), " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"{shared} and one end", "en", "a", 1), (2, f"another start {shared}", "en", "a", 1), (3, f"{shared} and one end", "en", "b", 1), (4, "short", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = stages["near_duplicates"](spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 4}
    cut = stages["repeated_passages"](spark, kept, "")
    assert cut.columns == docs.columns and {r.doc_id: r.text.strip() for r in cut.collect()} == {1: rows[0][1], 2: "another start", 4: "short"}
    mixed = stages["source_mix"](spark, cut, "")
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= {1, 2, 4}
