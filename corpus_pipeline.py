"""A training corpus from raw documents: filtered, deduplicated, decontaminated, private, encoded.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it
kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlake.llm import bpe_codec, decontamination, ngram_join, privacy, quality_rules
from moodlake.llm.bpe_file import tokenizer_path
from moodlake.llm.words import bound_batches
from moodlake.operators.prefix import materialize
from moodlake.sources.tables import read_table

# Makes surrogates repeatable; a real corpus needs a secret of its own.
SURROGATE_KEY = "moodlake"


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules certified on the labels."""
    return quality_rules.drop_rejected(docs, read_table(spark, tables_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.drop_leaking(docs, read_table(spark, tables_dir, "benchmark"))


def make_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by surrogates."""
    return privacy.replace_personal_data(docs, SURROGATE_KEY)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe_codec.encode_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_unleaked),
    ("personal data", make_private),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet and read again."""
    bound_batches(spark)
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
