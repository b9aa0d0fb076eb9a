"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order; each takes (spark, docs, source_dir) and
returns a DataFrame that is stored before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ebbtide.llm import language, mixing, near_text, packing
from ebbtide.llm.tables import read_table, written


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language that can be told; others go."""
    return language.with_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one of smallest id.

    Shingles of five words keep short documents that differ in a word."""
    return near_text.without_near_duplicates(docs, shingle_words=5)


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.packed_documents(docs, tokenizer_file)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, source_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, source_dir)
