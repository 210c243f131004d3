"""From raw documents to packed training sequences.

Each stage takes the documents the one before it kept and returns documents
again, the last one the places of their tokens in sequences. :func:`run`
writes every stage as a table, so a lost executor costs one stage at most.

Documents are told apart by id, language and text together, since ids may
repeat or be missing. What is equal in all three shares every decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.llm import bpe, jaccard, packing, quality, secrets, toxicity
from spendwise.llm.documents import read_documents, read_labels, scratch, staged
from spendwise.llm.queries import VOCABULARY


def row_key() -> Column:
    """A number for what a document is: its id, language and text."""
    return F.xxhash64("doc_id", "lang", "text")


def unused(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have yet."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    key = unused(docs, "row_key")
    plain = docs.select("doc_id", "lang", "text", row_key().alias(key))
    bad = quality.judge(plain, read_labels(spark, sf_dir), [key]).where("not kept").select(key).distinct()
    return docs.withColumn(key, row_key()).join(bad, key, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents scored as toxic, by labels of those at hand."""
    model = toxicity.fit(docs, read_labels(spark, sf_dir))
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return model.score(whole).where("toxicity < 0.7").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: that with the smallest id.

    Of rows that are equal in id, language and text one stays, too.
    """
    key = unused(docs, "row_key")
    groups = jaccard.link(docs.select(row_key().alias("doc_id"), "text"), n=5, percent=80).select(F.col("doc_id").alias(key), "component_id")
    ids = docs.select(row_key().alias(key), F.struct(F.col("doc_id").isNull(), "doc_id").alias("id"))
    first = ids.join(groups.distinct(), key).groupBy("component_id").agg(F.min_by(key, F.struct("id", key)).alias(key))
    return docs.withColumn(key, row_key()).join(first.select(key), key, "left_semi").dropDuplicates([key]).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in texts and, where these are given, counts their characters again."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return packing.pack(docs, bpe.vocabulary(VOCABULARY))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    docs, folder = read_documents(spark, sf_dir), scratch(spark)
    for number, (_, stage) in enumerate(STAGES):
        docs = staged(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
