"""Toxicity scores from a factorization machine over hashed terms.

Beside a weight for each term the machine learns a short vector, whose
products weigh pairs of terms, so an insult beside a group's name can count
for more than both apart. Terms are words and, for inflected languages,
their first letters, hashed to a fixed space. Features are the terms that
tell toxic labels from others best and the most common ones, which may
matter only beside another term.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.llm.documents import held_out

# Hashed terms, how many telling ones the machine sees, and how many common ones.
SPACE = 2**20
FEATURES = 1024
COMMON = 500
# The least log-likelihood ratio by which a term tells toxic documents from others.
DIFFER = 15.0
# First letters that count as a term of their own.
STEM = 4
# Labelled documents that the machine is fitted to, at most.
SAMPLE = 50_000


def hashed_terms(text: Column) -> Column:
    """The distinct hashed terms of a text, as strings; none for a null text."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    stems = F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, STEM)))
    number = lambda w, kind: F.pmod(F.xxhash64(w, F.lit(kind)), F.lit(SPACE)).cast("string")
    return F.array_distinct(F.concat(F.transform(words, lambda w: number(w, 0)), F.transform(stems, lambda w: number(w, 1))))


class ToxicityModel:
    """A fitted machine and its features."""

    def __init__(self, terms: CountVectorizerModel | None, machine=None):
        self.terms, self.machine = terms, machine

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``toxicity``, from 0 to 1. Without a fitted machine it is 0."""
        if self.machine is None:
            return docs.withColumn("toxicity", F.lit(0.0))
        keep = F.struct(*docs.columns).alias("_doc")
        scored = self.machine.transform(self.terms.transform(docs.select(keep, hashed_terms(docs["text"]).alias("_terms"))))
        return scored.select("_doc.*", vector_to_array("_probability")[1].alias("toxicity"))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, features: int = FEATURES, common: int = COMMON) -> ToxicityModel:
    """Fits a machine to the labelled documents that aren't held out.

    ``labels`` has ``doc_id`` and ``toxic``; null labels and ids are left out.
    At most ``sample`` documents are used, and of their terms the ``features`` most telling
    and the ``common`` most frequent. With one kind of label only, or no terms, all scores are 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("double").alias("_label"))
    known = known.where(~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id")).limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(hashed_terms(F.col("text")).alias("_terms"), "_label")
    rows = rows.persist()
    n = {r["_label"]: r["n"] for r in rows.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(n) < 2:
        rows.unpersist()
        return ToxicityModel(None)
    toxic, clean = F.sum("_label"), F.sum(1 - F.col("_label"))
    both, share = toxic + clean, n[1.0] / (n[0.0] + n[1.0])
    part = lambda count, expected: F.when(count > 0, 2 * count * F.log(count / expected)).otherwise(0.0)
    differ = part(toxic, both * share) + part(clean, both * (1 - share))
    counted = (
        rows.select(F.explode("_terms").alias("term"), "_label").groupBy("term")
        .agg(differ.alias("differ"), F.count(F.lit(1)).alias("n")).persist()
    )
    telling = counted.where(F.col("differ") >= DIFFER).orderBy(F.desc("differ"), "term").limit(features)
    frequent = counted.orderBy(F.desc("n"), "term").limit(common)
    vocabulary = list(dict.fromkeys(r["term"] for terms in (telling, frequent) for r in terms.collect()))
    counted.unpersist()
    if not vocabulary:
        rows.unpersist()
        return ToxicityModel(None)
    terms = CountVectorizerModel.from_vocabulary(vocabulary, "_terms", "_features")
    terms.setBinary(True).setMinTF(1.0)
    machine = FMClassifier(
        featuresCol="_features", labelCol="_label", predictionCol="_predicted", probabilityCol="_probability",
        rawPredictionCol="_raw", factorSize=4, stepSize=0.1, maxIter=80, regParam=0.001, seed=7,
    ).fit(terms.transform(rows))
    rows.unpersist()
    return ToxicityModel(terms, machine)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Scores every whole text: ``doc_id, held_out, score, predicted``.

    ``predicted`` is 1 from a score of ``threshold``. Null and empty texts have
    no terms and get the machine's prior; repeated rows keep their rows.
    """
    scored = fit(docs, labels).score(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )
