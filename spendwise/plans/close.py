"""The daily close: every stored table brought up to date, then the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendwise.operators import filters, reports, rollups
from spendwise.plans import ingest
from spendwise.plans.warehouse import DEFAULT_AS_OF, Warehouse
from spendwise.sinks.store import Store


def close_day(store: Store, w: Warehouse) -> DataFrame:
    """Merges all landed pages into ``store`` and writes the flagship report with KPIs.

    Each table switches to its new version when that is complete, and the report
    comes last, so readers of the report never see half a run. Running it again
    on the same pages gives the same tables.
    """
    facts = ingest.ingest_spend_pages(store, w.t.spend_pages)
    snapshots = ingest.refresh_snapshots(store, rollups.spend_rollup(facts), w.today, w.t.spend_snapshots)
    ingest.ingest_earnings_pages(store, w.t.earnings_pages, w.t.ad_apps)
    retention = ingest.retention_ingest(w.spark, w.root, store)
    rows = filters.report_filter(filters.current_snapshot(snapshots, w.today))
    rows = reports.first_day_revenue(rows, snapshots, countries=["ALL"])
    report = reports.app_report(rows, w.t.ad_apps, w.t.analytics_apps, retention, w.t.ad_accounts, store.read("daily_earnings"))
    return store.write(filters.add_kpis(report), "app_report")


def daily_close(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily job: refresh facts, snapshots, earnings and retention, then report on them."""
    return close_day(Store.fresh(spark, "close"), Warehouse(spark, tables, as_of))
