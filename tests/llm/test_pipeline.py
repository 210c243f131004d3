"""The stages of the corpus pipeline on odd rows. All texts are made up."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, toxicity string, row_key long, kept string"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def documents(spark, rows):
    """Rows of id and text, with columns named as the stages' own."""
    return spark.createDataFrame([(i, t, "en", "x", 7, "y") for i, t in rows], COLUMNS)


def prose(seed, n=120):
    rng, common = random.Random(seed), "the and of to in is that for on with".split()
    return " ".join(rng.choice(common) if i % 2 else f"w{rng.randrange(10_000)}" for i in range(n))


def texts_of(df):
    return sorted((r.doc_id or -1, r.text or "") for r in df.collect())


def test_bad_texts_go_whatever_their_id_is(spark, folder):
    good = [(i, prose(i)) for i in range(60)]
    docs = documents(spark, [*good, (3, "too short"), (None, "too short"), (None, None), (60, "")])
    kept = pipeline.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {t for _, t in texts_of(kept)} <= {t for _, t in good} and (3, prose(3)) in texts_of(kept)


def test_one_of_each_group_of_copies_stays(spark, folder):
    same, other = prose(1), prose(2)
    near = f"{same} changed"
    docs = documents(spark, [(1, same), (1, same), (None, same), (None, same), (2, same), (4, near), (1, other), (5, None), (6, "")])
    kept = pipeline.drop_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    assert texts_of(kept) == sorted([(1, same), (1, other), (5, ""), (6, "")])


def test_clean_texts_and_their_columns_pass(spark, folder):
    docs = documents(spark, [(1, prose(5)), (None, None), (2, ""), (2, "")])
    assert texts_of(pipeline.drop_toxic(spark, docs, folder)) == texts_of(docs)
    assert pipeline.drop_toxic(spark, docs, folder).columns == docs.columns
    redacted = pipeline.redact_secrets(spark, docs.union(documents(spark, [(9, "password=k3jd92kd02kd")])), folder)
    assert redacted.columns == docs.columns and (9, "[secret]") in texts_of(redacted)


def test_stages_take_empty_tables(spark, folder):
    docs = documents(spark, []).withColumn("n_chars", F.lit(1))
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).isEmpty()
