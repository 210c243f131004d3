"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendwise.llm import bpe, fingerprints, jaccard, licenses, minhash, packing, quality, search, secrets, sharding, token_counts, toxicity
from spendwise.llm.documents import read_documents, read_labels

VOCABULARY = "word_bpe_49k.json"


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the ``labels`` table."""
    return toxicity.score_toxicity(read_documents(spark, folder), read_labels(spark, folder))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return licenses.scan(read_documents(spark, folder))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, with limits learnt from the ``labels`` table."""
    return quality.judge(read_documents(spark, folder), read_labels(spark, folder))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids and decoded text of every document, as digests."""
    return bpe.encode_decode(read_documents(spark, folder), bpe.vocabulary(VOCABULARY))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into as few 2048-token sequences as can be."""
    return packing.pack(read_documents(spark, folder), bpe.vocabulary(VOCABULARY))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_documents(spark, folder), bpe.vocabulary(VOCABULARY))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 24 shards of equal counts."""
    return sharding.shard(read_documents(spark, folder))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after an edit."""
    return fingerprints.compare(read_documents(spark, folder))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document."""
    return secrets.scan(read_documents(spark, folder))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return jaccard.link(read_documents(spark, folder))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each item of the ``benchmark`` table."""
    return search.search(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their runs of four words."""
    return minhash.group(read_documents(spark, folder), n=4)
