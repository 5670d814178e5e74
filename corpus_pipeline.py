"""From raw documents to packed training sequences, one written table for each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.language import UNKNOWN, fit_languages, identify_languages
from lakeshore.llm.packing import document_pieces, pack, whole_sequences
from lakeshore.llm.queries import tokenizer_file
from lakeshore.llm.repeated_passages import remove_repeated_passages
from lakeshore.llm.simhash import drop_near_duplicates
from lakeshore.llm.source_mix import mix_sources
from lakeshore.llm.tables import documents, stored


def keep_lettered(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter in their text, with the language found for it as lang.

    If no language could be learned, all of them are kept and lang stays as it was."""
    found = identify_languages(docs, fit_languages(docs.select("text", "lang")), lettered_only=True)
    told = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred")).otherwise(F.col("lang"))
    return found.withColumn("lang", told).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that an earlier document holds."""
    return remove_repeated_passages(docs).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to their source's target rate, in random order."""
    return mix_sources(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 2048 tokens with their ids (two bytes each) and the documents they come from."""
    return whole_sequences(pack(document_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 0, id_bytes=2)))


STAGES = [
    ("language_id", keep_lettered),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's table is written and read by the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
