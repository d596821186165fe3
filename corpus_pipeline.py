"""From raw documents to training tokens: filter, de-duplicate, decontaminate, encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstock.llm.byte_bpe import decode_tokens, default_vocabulary, encode_texts
from serialstock.llm.decontamination import drop_contaminated
from serialstock.llm.exact_dedup import drop_exact_duplicates
from serialstock.llm.quality import drop_low_quality
from serialstock.llm.simhash import drop_near_duplicates
from serialstock.llm.texts import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the row with the largest doc_id."""
    return drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the row with the smallest doc_id."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark's test item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining text, and a digest of the text decoded from them.

    Returns (doc_id, tokens, n_tokens, decoded_sha256).
    """
    vocabulary = default_vocabulary()
    return decode_tokens(encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id", "tokens", "n_tokens", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("SimHash near-dedup", keep_one_version),
    ("benchmark decontamination", keep_clean),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents.

    A null text counts as empty, rows without a doc_id are judged like any other, and an
    empty table gives an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
