"""Token counts, token files and packing against the tokenizers' libraries; languages and mixing by their purpose."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeshore.llm.bpe_counts import count_tokens
from lakeshore.llm.language import fit_languages, identify_languages
from lakeshore.llm.packing import best_fit, document_pieces, fewest_bins, pack
from lakeshore.llm.source_mix import mix_sources, poisson_count
from lakeshore.llm.token_files import Code, code_lengths, read_token_files, token_round_trip, write_token_files
from lakeshore.llm.token_ids import token_ids
from lakeshore.session import scratch_path

PARTS = ["a", "the", " ", "  ", "▁", "é", "É", "\n", "\t", "🙂", "aaaa", "don't", "12", "<s>", "<|endoftext|>", "日本", ".", "--", "|", "　", " ", "ß"]


def scrambled(n):
    """Made-up texts of tokenizers' hard cases in random order."""
    pick = random.Random(9)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 25))) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(tokenizers, name):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers, name)
    library, rows = Tokenizer.from_file(path), scrambled(3000)
    ids, at = token_ids(path)(pa.array([*rows, None]))
    for i, text in enumerate([*rows, ""]):
        assert ids[at[i] : at[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids


def test_counts_equal_the_library(spark, docs, empty, tokenizers):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    more = spark.createDataFrame([(1000 + i, t, None, None, None) for i, t in enumerate(scrambled(3000))], docs.schema)
    for r in count_tokens(docs.union(more).withColumn("N_TOKENS", F.lit("x")), path, limit=100).collect():
        n = len(library.encode(r.text or ""))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((r.text or "").encode()), n > 100)
    assert count_tokens(empty, path).count() == 0


def test_token_files_round_trip(spark, docs, empty, tokenizers):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = docs.union(spark.createDataFrame([(None, "no id", None, None, None)], docs.schema))
    got = sorted(token_round_trip(rows, path, 1, scratch_path(spark, "files")).collect(), key=lambda r: r.start)
    want = sorted(((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in rows.collect()))
    start = 0
    assert [r.doc_id or -1 for r in got] == [i for i, _ in want]
    for r, (_, text) in zip(got, want):
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_round_trip(empty, path, 1, scratch_path(spark, "files")).count() == 0


def test_huffman_code_is_short_limited_and_exact():
    counts = np.array([2**i for i in range(30)] + [1] * 50)
    lengths = code_lengths(counts, 16)
    assert lengths.max() <= 16 and (2.0**-lengths).sum() <= 1
    assert code_lengths(np.array([5, 9, 12, 13, 16, 45])).tolist() == [4, 4, 3, 3, 3, 1]
    ids = np.arange(80) * 7
    code, text = Code(ids, lengths), np.random.default_rng(1).choice(ids, 100_000)
    first = np.array([0, 1, 256, 257, 1000, 70_000, 100_000])
    bits, start, at = code.encode(text, first)
    assert len(bits) == start[-1] and (at[first[:-1]] == start[:-1] * 8).all()
    places = [i for a, b in zip(first, first[1:]) for i in range(a, b, 256)]
    assert (code.decode(bits, at[places], np.diff(first)) == text).all()


def test_token_files_of_a_large_vocabulary(spark):
    """Ids made up for the test: more than 16 bits can number, and some far apart."""
    random = np.random.default_rng(2)
    ids = np.concatenate([np.arange(90_000), [2_000_000, 3_000_001]]).astype("<u4")
    random.shuffle(ids)
    cuts = [0, 1, 2, 300, 50_000, len(ids)]
    rows = [(i, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    path = scratch_path(spark, "large-vocabulary")
    write_token_files(spark.createDataFrame(rows, "doc_id long, ids binary"), path)
    got = read_token_files(spark, path).orderBy("doc_id").collect()
    assert [(r.doc_id, bytes(r.ids)) for r in got] == rows and [r.start for r in got] == cuts[:-1]


def test_packing_places_every_piece_once(spark, docs, empty, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    pieces = document_pieces(docs, path, 0, capacity=64)
    got = pack(pieces, capacity=64, group=8).toPandas()
    assert len(got) == pieces.count()
    for _, part in got.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum()[:-1]] and part.length.sum() <= 64
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(path)
    for r in docs.dropDuplicates(["doc_id"]).collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        own = got[got.doc_id == r.doc_id].drop_duplicates("piece").sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 64).all()
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)]
    assert pack(document_pieces(empty, path, 0)).count() == 0


def test_bounds_hold_and_rounds_close_gaps(spark):
    pick = np.random.default_rng(2)
    for high in (30, 60, 100):
        lengths = pick.integers(1, high + 1, 400)
        bins = len(best_fit(lengths, 100)[2])
        assert -(-lengths.sum() // 100) <= fewest_bins(lengths, 100) <= bins
    assert fewest_bins(np.full(9, 51), 100) == 9 and fewest_bins(np.full(9, 34), 100) == 5
    rows = spark.createDataFrame([(int(n),) for n in pick.integers(1, 60, 3000)], "length long")
    least = -(-rows.agg(F.sum("length")).first()[0] // 100)
    assert pack(rows, 100, group=200).select("sequence_id").distinct().count() <= 1.01 * least


def test_languages_of_held_out_rows(spark, data_dir, empty):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    apart = F.col("doc_id") % 4 == 2
    model = fit_languages(rows.where(~apart))
    got = identify_languages(rows.where(apart).withColumn("SCORE", F.lit("x")), model).where("lang is not null and lang_pred <> 'und'")
    assert got.where("lang = lang_pred").count() >= 0.98 * got.count() and got.where("score < 0 or score > 1").count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %% 🙂"), (4, "日本語")], "doc_id long, text string")
    assert {r.doc_id for r in identify_languages(odd, model).where("lang_pred = 'und'").collect()} == {1, 2, 3}
    assert fit_languages(empty) is None and identify_languages(odd, None).where("lang_pred <> 'und'").count() == 0


def test_copies_do_not_crowd_out_other_texts(spark):
    # Made up: 30 different texts in each language, and one English text 100,000 times.
    texts = spark.range(60).select(F.concat(F.when(F.col("id") < 30, "the farm by the river ").otherwise("der Hof am Fluss "), "id").alias("text"),
                                   F.when(F.col("id") < 30, "en").otherwise("de").alias("lang"))
    copies = spark.range(100_000).select(F.lit("night fell over the town").alias("text"), F.lit("en").alias("lang"))
    model = fit_languages(texts.union(copies))
    assert model.languages["germanic"].names == ["de", "en"]
    assert {(r.lang, r.lang_pred) for r in identify_languages(texts, model).collect()} == {("de", "de"), ("en", "en")}


def test_poisson_inversion_and_weights(spark, docs, empty):
    uniform = np.random.default_rng(3).random(200_000)
    for mean in (0.1, 2.5, 300.0):
        count = poisson_count(uniform, np.full(len(uniform), mean))
        assert count.mean() == pytest.approx(mean, rel=0.02) and count.var() == pytest.approx(mean, rel=0.03)
    # Made up: source a holds three quarters of all rows.
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("same size").alias("text"), F.when(F.col("id") % 4 > 0, "a").otherwise("b").alias("source"))
    share = {r.source: r["count"] / 40_000 for r in mix_sources(rows, {"a": 0.5, "b": 0.5}).groupBy("source").count().collect()}
    assert share == {"a": pytest.approx(0.5, abs=0.02), "b": pytest.approx(0.5, abs=0.02)}
    assert {r.doc_id for r in mix_sources(docs, epochs=30.0).collect()} == {r.doc_id for r in docs.collect()}
    assert mix_sources(empty).count() == 0
