"""Deliveries merged in turn into a stored table equal one merge of all."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from spendwise.operators.deliveries import ACTIVITY, AUDIENCES, CAMPAIGNS, PLACEMENTS, RETENTION
from spendwise.plans import ingest
from spendwise.plans.streams import land_catalogs
from spendwise.plans.warehouse import Warehouse
from spendwise.sinks.store import Store

JOBS = {
    "retention": ingest.retention_ingest,
    "activity": ingest.activity_ingest,
    "campaigns": ingest.campaign_sync,
    "audiences": ingest.audience_sync,
    "placements": ingest.placement_sync,
}


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Each kind's landed pages in two halves, as they arrived."""
    source = os.path.join(data_dir(), "sf0.001")
    pages = spark.read.parquet(f"{source}/api_pages.parquet")
    arrival = Window.partitionBy("kind").orderBy("fetched_at", "page_id")
    pages = pages.withColumn("half", F.ntile(2).over(arrival))
    folders = []
    for half in (1, 2):
        folder = str(tmp_path_factory.mktemp("delivery"))
        pages.where(F.col("half") == half).drop("half").write.parquet(f"{folder}/api_pages.parquet")
        os.symlink(f"{source}/analytics_apps.parquet", f"{folder}/analytics_apps.parquet")
        folders.append(folder)
    return source, folders


@pytest.mark.parametrize("name", JOBS)
def test_deliveries_in_turn_equal_one_merge(spark, deliveries, name):
    source, (first, second) = deliveries
    job, store = JOBS[name], Store.fresh(spark, "deliveries")
    before = job(spark, first, store=store).count()
    got = rows_of(job(spark, second, store=store))
    assert got == rows_of(job(spark, source)) and len(got) >= before > 0


@pytest.mark.parametrize("name", JOBS)
def test_an_older_delivery_that_comes_late_changes_nothing_newer(spark, deliveries, name):
    source, (first, second) = deliveries
    job, store = JOBS[name], Store.fresh(spark, "late")
    job(spark, second, store=store)
    assert rows_of(job(spark, first, store=store)) == rows_of(job(spark, source))


def test_streamed_pages_in_reverse_order_across_a_restart(spark, deliveries, tmp_path):
    source, (first, second) = deliveries
    w, store, landed = Warehouse(spark, source), Store.fresh(spark, "stream-test"), f"{tmp_path}/api_pages"
    for folder in (second, first, first):
        spark.read.parquet(f"{folder}/api_pages.parquet").coalesce(1).write.mode("append").parquet(landed)
        land_catalogs(store, w, landed, max_files=1)
    for job, table in zip(JOBS.values(), (RETENTION, ACTIVITY, CAMPAIGNS, AUDIENCES, PLACEMENTS)):
        want = job(spark, source)
        assert rows_of(table.shown(store.read(table.name)).select(want.columns)) == rows_of(want)
