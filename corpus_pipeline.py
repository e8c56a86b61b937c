"""Prepare a training corpus: keep readable text, drop copies, mix sources, encode.

Each stage takes ``(spark, docs, sf_dir)`` and returns what the next one works
on; its rows are written under ``spark.checkpoint.dir`` and read again in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinstream.llm import bpe
from coinstream.llm.bloom import drop_rows
from coinstream.llm.exact_dedup import drop_copies
from coinstream.llm.jobs import MIX_WEIGHTS, mix_levels, token_digests
from coinstream.llm.language_id import label_languages, train_language_model
from coinstream.llm.mixing import mix_sources
from coinstream.llm.ngram_join import link_near_duplicates
from coinstream.session import materialize
from coinstream.sources.tables import read_table


def readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label every document with its predicted language; text in no language goes."""
    return label_languages(docs, train_language_model(docs))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts equal but for white space."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by shared five-word shingles (similarity 0.8 or more)."""
    groups = materialize(link_near_duplicates(docs), "near-copies")
    return drop_rows(docs, groups.where("doc_id != component_id"), "doc_id")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Nine tenths of all words, chosen so that forms, languages and sources come near their target weights."""
    return mix_sources(docs, mix_levels(), MIX_WEIGHTS, share=0.9).drop("copies")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of their ids and of the text decoded from them."""
    return token_digests(docs, bpe.vocabulary_file())


STAGES = [
    ("language ID", readable),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing sources to target weights", mixed),
    ("BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
