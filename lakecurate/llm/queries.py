"""The text operators with production settings over a folder of tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm import bpe, licences, lines, packing, quality, repeated_text, simhash, surrogates, token_counts
from lakecurate.plans.tables import table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    """The key that the environment variable SURROGATE_KEY sets; without it a random one, new in every run."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "documents")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a passage of an earlier one, with the passages taken out."""
    texts = repeated_text.texts_with_repeats(documents(spark, tables_dir))
    return repeated_text.without_repeats(texts, repeated_text.passages_in(texts))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of token sequences for training."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return licences.licence_notices(documents(spark, tables_dir))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, to compare tokenizations by."""
    return bpe.encode_and_decode(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))


def private_data_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return surrogates.with_surrogates(documents(spark, tables_dir), surrogate_key())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements, failed rules and verdict of all documents."""
    return quality.document_quality(documents(spark, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.near_duplicates(documents(spark, tables_dir))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to others, and a digest of what stays."""
    kept = lines.without_shared_lines(documents(spark, tables_dir).select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of all documents, with those over 512 tokens marked."""
    return token_counts.token_counts(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), limit=512)
