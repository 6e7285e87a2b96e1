"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept, as written to
disk.  All but the last give back the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cobasket.llm import exact_dedup, jaccard_join, mixing, quality_rules, sentence_pieces
from cobasket.llm.word_tokens import token_counter
from cobasket.session import write_and_reread
from cobasket.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that a quality rule rejects."""
    return quality_rules.keep_good(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of texts that differ in white space at most."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of texts that share most of their word shingles."""
    return jaccard_join.keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats texts of small sources and puts all in training order; every text stays."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    count, shared = token_counter(spark, tokenizer_file)
    mixed = mixing.mixed(docs, count("text"))
    shared.destroy()
    return mixing.in_order(mixed).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the piece ids a model is trained on."""
    return sentence_pieces.with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good_quality),
    ("exact dedup", without_copies),
    ("near copies", without_near_copies),
    ("source mixing", mixed_sources),
    ("sentence pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
