"""Jobs over a folder's documents table: each applies one operation of this package to all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.bpe_counts import count_tokens
from lakeshore.llm.filter_audit import audit_documents
from lakeshore.llm.histogram_sort import shard_by_bytes
from lakeshore.llm.language import fit_languages, held_out, identify_languages
from lakeshore.llm.packing import document_pieces, pack
from lakeshore.llm.periodic_runs import collapse_runs
from lakeshore.llm.quality_classifier import fit_quality, pool_documents, score_quality, word_vectors
from lakeshore.llm.quality_rules import apply_quality_rules
from lakeshore.llm.repeated_passages import remove_repeated_passages
from lakeshore.llm.simhash import near_duplicates
from lakeshore.llm.source_mix import mix_sources
from lakeshore.llm.tables import SPACE_CLASS, documents, stored
from lakeshore.llm.token_files import token_round_trip
from lakeshore.session import scratch_path, table_path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's path in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def words_sha256(text: str) -> Column:
    """Hash of a text's words, joined by one space."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_CLASS + "+", " ")), 256)


def sharded_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Every document's shard and place in it, for shards of near equal bytes."""
    return shard_by_bytes(documents(spark, folder), shards).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, folder: str, k: int = 13) -> DataFrame:
    """What is left of each document once passages of earlier documents are cut."""
    cut = remove_repeated_passages(documents(spark, folder).select("doc_id", "text"), k)
    return cut.select("doc_id", "n_words", "n_removed", words_sha256("text").alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; one document in four is held out from learning."""
    docs = documents(spark, folder).withColumn("held_out", held_out())
    model = fit_languages(docs.where("not held_out").select("text", "lang"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and the groups of documents that they link."""
    return near_duplicates(documents(spark, folder), bits=3, shingle=3)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of risk-controlled rules."""
    return apply_quality_rules(documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated to their source's target rate, in random order."""
    return mix_sources(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096."""
    return count_tokens(documents(spark, folder).select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model", tokenizers)).drop("text")


def token_file_index(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' ids to token files, read them back and report each document's place."""
    path = scratch_path(spark, "token-files")
    read = token_round_trip(documents(spark, folder), tokenizer_file("word_bpe_49k.json", tokenizers), 1, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents' pieces with their sequence of at most 2048 tokens and their place in it."""
    return pack(document_pieces(documents(spark, folder), tokenizer_file("byte_bpe_50k.json", tokenizers), 0))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source in every order, and which good or toxic documents that costs."""
    return audit_documents(documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality; one document in five is held out from learning labels."""
    docs = documents(spark, folder).select("doc_id", "text")
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    pools = stored(pool_documents(docs, word_vectors(docs)).withColumn("held_out", out), "pooled-documents")
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(pools.where("not held_out").join(labels, "doc_id"))
    return score_quality(pools, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the one with the most periods, and hashes of all runs and of
    the words left once every run is cut to its first period."""
    found = collapse_runs(docs.select("doc_id", "text"))
    most = F.expr("""array_sort(runs, (a, b) -> case
        when a.length * b.period != b.length * a.period then if(a.length * b.period > b.length * a.period, -1, 1)
        when a.start != b.start then if(a.start < b.start, -1, 1)
        else int(sign(a.period - b.period)) end)""")
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period)), "")
    best = F.get(most, F.lit(0))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"),
        words_sha256("text").alias("collapsed_sha256"))
