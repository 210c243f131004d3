"""Streaming jobs over a warehouse folder.

Each job streams the landing tables of ``tables`` through its
foreachBatch handler into a fresh store and returns the resulting table.
The stream checkpoints under the store, so running it again with the same
store resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.operators import deliveries, planning, rollups
from spendwise.plans.ingest import snapshot_view
from spendwise.plans.operations import run_rule_cycle
from spendwise.plans.warehouse import DEFAULT_AS_OF, Warehouse
from spendwise.sinks.store import Store
from spendwise.streaming.refresh import (
    await_streams,
    catalog_batch_handler,
    earnings_batch_handler,
    page_stream,
    run_stream,
    source_path,
    spend_batch_handler,
    start_stream,
)
from spendwise.streaming.requests import ad_request_handler, drain_pending


def refresh_from_streams(
    store: Store,
    w: Warehouse,
    spend_path: str,
    earnings_path: str,
    *,
    max_files: int | None = None,
    rules: bool = False,
) -> None:
    """Streams landed spend and earnings pages into ``store``."""
    base = w.t.spend_snapshots
    after = None
    if rules:

        def after(batch_id: int) -> None:
            stats = rollups.campaign_stats(store.read("spend_facts"), w.today)
            # Each batch's cycle has a time of its own, the same if it is replayed.
            run_rule_cycle(store, w, stats, w.as_of + dt.timedelta(seconds=batch_id))

    spend = page_stream(w.spark, spend_path, "spend_pages", max_files)
    earnings = page_stream(w.spark, earnings_path, "earnings_pages", max_files)
    # The two streams maintain disjoint tables, so they run side by side.
    await_streams(
        start_stream(spend, spend_batch_handler(store, base, w.today, after), store.path("_checkpoints/spend")),
        start_stream(earnings, earnings_batch_handler(store, w.t.ad_apps), store.path("_checkpoints/earnings")),
    )


def prepare_store(store: Store, w: Warehouse) -> None:
    """Seeds a store with the warehouse's audit log.

    The warehouse's own snapshot table stays the run's starting point
    (``base``): touched days are rebuilt from it, and the store keeps only
    the record days the stream rewrote (see ``snapshot_view``).
    """
    if not store.exists("ops_log"):
        store.write(w.t.ops_log, "ops_log")


def stream_refresh(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Streaming refresh of facts, daily rollups and snapshots as pages land."""
    w = Warehouse(spark, tables, as_of)
    store = Store.fresh(spark, "stream")
    prepare_store(store, w)
    refresh_from_streams(
        store, w, source_path(spark, tables, "spend_pages"), source_path(spark, tables, "earnings_pages")
    )
    return snapshot_view(store, w.t.spend_snapshots)


def stream_rules(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Streaming refresh followed by a rule cycle after every batch; returns
    the audit entries the cycles added."""
    w = Warehouse(spark, tables, as_of)
    store = Store.fresh(spark, "stream-rules")
    prepare_store(store, w)
    refresh_from_streams(
        store,
        w,
        source_path(spark, tables, "spend_pages"),
        source_path(spark, tables, "earnings_pages"),
        rules=True,
    )
    log = store.read("ops_log")
    return log.join(w.t.ops_log.select("entry_id"), "entry_id", "left_anti")


def land_catalogs(store: Store, w: Warehouse, path: str, max_files: int | None = None) -> None:
    """Streams landed analytics and catalog pages into ``store``."""
    stream = page_stream(w.spark, path, "api_pages", max_files)
    run_stream(stream, catalog_batch_handler(store, w.t.analytics_apps), store.path("_checkpoints/catalogs"))


def stream_catalogs(spark: SparkSession, tables: str) -> DataFrame:
    """Streams analytics and catalog pages into the stored tables; returns each
    app's daily retention and activity side by side."""
    w = Warehouse(spark, tables)
    store = Store.fresh(spark, "stream-catalogs")
    land_catalogs(store, w, source_path(spark, tables, "api_pages"))
    shown = [t.shown(store.read(t.name)) for t in (deliveries.RETENTION, deliveries.ACTIVITY)]
    return shown[0].join(shown[1], ["appkey", "stat_date"], "full").select(
        "appkey", "stat_date", "install", "duration", "r1", "r7", "r30", "activityUsers", "totalUsers", "launches", "newUsers")


def stream_ad_requests(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Polls the ad request table as a stream and plans every pending ad once."""
    w = Warehouse(spark, tables, as_of)
    store = Store.fresh(spark, "stream-ads")
    stream = page_stream(spark, source_path(spark, tables, "ad_requests"), "ad_requests")
    run_stream(stream, ad_request_handler(store, w.t.ad_apps, w.today), store.path("_checkpoints/ads"))
    drain_pending(store, w.t.ad_apps, w.today)
    return store.read("ad_group_plans").select(*planning.PLAN_COLUMNS)
