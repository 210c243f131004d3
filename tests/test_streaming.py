"""Streaming refresh equals the batch job, whatever the split, across a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from spendwise.plans import ingest as jobs
from spendwise.plans.streams import prepare_store, refresh_from_streams
from spendwise.plans.warehouse import Warehouse
from spendwise.sinks.store import Store
from spendwise.sources.tables import read_table


def _land(spark, folder, name, parts, dest):
    df = read_table(spark, folder, name)
    path = os.path.join(dest, name)
    for i in range(parts):
        df.filter(F.col("page_id") % parts == i).coalesce(1).write.mode("append").parquet(path)
    return path


def test_stream_equals_batch(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    spend = _land(spark, sf0001, "spend_pages", 3, landing)
    earnings = _land(spark, sf0001, "earnings_pages", 2, landing)
    w = Warehouse(spark, sf0001)
    store = Store.fresh(spark, "stream-test")
    prepare_store(store, w)
    refresh_from_streams(store, w, spend, earnings, max_files=1)
    streamed = rows_of(jobs.snapshot_view(store, w.t.spend_snapshots))
    batch = rows_of(jobs.spend_snapshot_refresh(spark, sf0001))
    assert streamed == batch
    # restart on the same checkpoints: nothing is repeated or lost
    refresh_from_streams(store, w, spend, earnings, max_files=1)
    assert rows_of(jobs.snapshot_view(store, w.t.spend_snapshots)) == batch
    facts = rows_of(store.read("earnings_facts").select("app_id", "stat_date", "placement_id", "earnings"))
    assert facts == rows_of(jobs.earnings_ingest(spark, sf0001).select("app_id", "stat_date", "placement_id", "earnings"))
