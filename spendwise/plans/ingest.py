"""Ingest jobs: landed pages in, maintained tables out.

Each ``ingest_*`` step merges pages into a :class:`Store` and can be rerun
on the same pages without changing anything. The job functions taking
``(spark, tables)`` merge everything landed in a warehouse folder into a
fresh store and return the stored result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.operators import catalog, deliveries, ingest, rollups
from spendwise.operators.deliveries import DeliveredTable
from spendwise.operators.snapshot_repair import (
    PACKAGE_SNAPSHOT_KEY, PACKAGE_SNAPSHOT_VALUES, package_snapshot_faults, repaired_package_snapshots,
)
from spendwise.operators.tables import insert_missing, number_rows, upsert
from spendwise.plans.warehouse import DEFAULT_AS_OF, Warehouse
from spendwise.sinks.store import Store
from spendwise.sources import api_pages as ap
from spendwise.sources import earnings_pages as ep
from spendwise.sources import spend_pages as sp

SNAPSHOT_KEY = ["advertiser_id", "package_name", "country", "stat_date", "record_date"]
SNAPSHOT_VALUES = ["cost", "iaa", "active", "install_count"]
SNAPSHOT_COLUMNS = [*SNAPSHOT_KEY[:3], "stat_date", "record_date", *SNAPSHOT_VALUES]
RESTATED_DAYS = 90


def _days(rows: DataFrame, column: str) -> list:
    """The days that rows touch: as many as the calendar has, however many rows."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def _on(column: str, days: list) -> Column:
    """Whether a row is of one of ``days``, which may hold None for rows without one."""
    known = F.col(column).isin([d for d in days if d is not None])
    return known | F.col(column).isNull() if None in days else known


def _stored_days(store: Store, name: str) -> list[dt.date | None]:
    """The days that a stored table has parts for."""
    return [dt.date.fromisoformat(d) if d[:1].isdigit() else None for d in store.partitions(name)]


def _add_rejects(store: Store, rejects: DataFrame, name: str) -> None:
    """Adds rejected pages to their list, each once."""
    store.write(store.read_or_empty(name, rejects).unionByName(rejects).dropDuplicates(["page_id"]), name)


# ---------------------------------------------------------------- spend


def merge_spend_pages(store: Store, pages: DataFrame) -> list[dt.date]:
    """Merges spend pages into the store's ``spend_facts`` (by stat day).

    Rejected pages are added to ``spend_page_rejects``. Only the stat days the
    pages touch are rewritten; these are returned.
    """
    classified = store.stage(sp.classify_spend_pages(pages).drop("body"))
    _add_rejects(store, sp.spend_page_rejects(pages, classified), "spend_page_rejects")
    if not store.exists("spend_facts"):
        store.write(ingest.spend_facts(pages, classified), "spend_facts", partition_by="stat_date")
        return _stored_days(store, "spend_facts")
    days = _days(ingest.drop_idle_rows(sp.spend_rows(pages, classified)), "stat_date")
    if days:
        stored = store.read("spend_facts").where(_on("stat_date", days))
        store.write(ingest.merge_spend_facts(stored, pages, classified), "spend_facts", partition_by="stat_date")
    return days


def ingest_spend_pages(store: Store, pages: DataFrame) -> DataFrame:
    """Merges spend pages into the store and returns its spend facts."""
    merge_spend_pages(store, pages)
    return store.read("spend_facts")


def file_snapshots(rollup: DataFrame, as_of: dt.date) -> DataFrame:
    """Stamps rollup rows with their record day.

    Today's stat day is filed under today; the previous ``RESTATED_DAYS``
    stat days under yesterday, the day the nightly restatement closes;
    other stat days are not filed.
    """
    yesterday = as_of - dt.timedelta(days=1)
    first = as_of - dt.timedelta(days=RESTATED_DAYS)
    record = (
        F.when(F.col("stat_date") == F.lit(as_of), F.lit(as_of))
        .when(F.col("stat_date").between(F.lit(first), F.lit(yesterday)), F.lit(yesterday))
    )
    return rollup.withColumn("record_date", record).filter(F.col("record_date").isNotNull())


def overlay(store: Store, name: str, base: DataFrame, by: str) -> DataFrame:
    """A stored table as it is now: the parts (values of ``by``) that the store
    rewrote, and every other part as it is in ``base``, which is never copied."""
    if not store.exists(name):
        return base
    return base.where(~F.coalesce(_on(by, _stored_days(store, name)), F.lit(False))).unionByName(store.read(name).select(*base.columns))


def file_rows(store: Store, name: str, base: DataFrame, rows: DataFrame, key: list[str], values: list[str], by: str) -> DataFrame:
    """Upserts rows into a stored table kept by ``store`` over ``base``.

    Matching rows take the new values, unmatched ones are added, and only the
    parts (values of ``by``) that ``rows`` touch are rewritten.
    """
    rows = store.stage(rows.select(*base.columns))
    current = overlay(store, name, base, by).where(_on(by, _days(rows, by)))
    store.write(upsert(current, rows, key, values), name, partition_by=by)
    return overlay(store, name, base, by)


def snapshot_view(store: Store, base: DataFrame) -> DataFrame:
    """The current snapshots: record days this store rewrote, and the rest of ``base``."""
    return overlay(store, "spend_snapshots", base.select(*SNAPSHOT_COLUMNS), "record_date")


def refresh_snapshots(store: Store, rollup: DataFrame, as_of: dt.date, base: DataFrame) -> DataFrame:
    """Files rollup rows into the snapshots kept by ``store`` over ``base``."""
    base = base.select(*SNAPSHOT_COLUMNS)
    return file_rows(store, "spend_snapshots", base, file_snapshots(rollup, as_of), SNAPSHOT_KEY, SNAPSHOT_VALUES, "record_date")


# ------------------------------------------------------------- earnings

EARNINGS_DAILY_KEY = ["app_id", "stat_date", "ad_type"]


def ingest_earnings_pages(store: Store, pages: DataFrame, apps: DataFrame) -> DataFrame:
    """Merges earnings pages into ``earnings_facts`` and ``daily_earnings``,
    adds newly seen apps to ``ad_apps`` and countries to ``countries``."""
    classified = store.stage(ep.classify_earnings_pages(pages).drop("body"))
    _add_rejects(store, ep.earnings_page_rejects(pages, classified), "earnings_page_rejects")
    if store.exists("earnings_facts"):
        days = _days(ep.earnings_rows(pages, classified), "stat_date")
        stored = store.read("earnings_facts").where(_on("stat_date", days))
        facts = store.write(ingest.merge_earnings_facts(stored, pages, classified), "earnings_facts", partition_by="stat_date")
        touched = facts.where(_on("stat_date", days))
    else:
        touched = facts = store.write(ingest.earnings_facts(pages, classified), "earnings_facts", partition_by="stat_date")
    # The rollup of a day follows from its facts alone, so a touched day is replaced whole.
    store.write(rollups.earnings_rollup(touched), "daily_earnings", partition_by="stat_date")
    catalog_apps = store.read("ad_apps") if store.exists("ad_apps") else apps
    store.write(_add_apps(catalog_apps, ingest.discover_apps(pages, catalog_apps, classified)), "ad_apps")
    countries = store.read("countries") if store.exists("countries") else None
    store.append(ingest.discover_countries(pages, countries, classified), "countries")
    return facts


def _add_apps(apps: DataFrame, new_apps: DataFrame) -> DataFrame:
    """Adds discovered apps to the catalog with new ids; first insert wins."""
    max_id = apps.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_m"))
    fresh = new_apps.join(apps.select("app_id"), "app_id", "left_anti")
    numbered = number_rows(fresh.select("app_id", "app_name", "client_id"), ["app_id"], max_id)
    rows = numbered.select(
        "id",
        "app_id",
        "app_name",
        "client_id",
        F.lit(None).cast("string").alias("package_name"),
        F.lit(None).cast("string").alias("icon"),
        F.lit(None).cast("string").alias("budget_plan"),
        F.array().cast("array<struct<advertiser_id:string,product_id:string>>").alias("products"),
    )
    return insert_missing(apps, rows, ["app_id"])


# ------------------------------------------------------------- jobs


def spend_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Merge every landed spend page into an empty spend facts table."""
    w = Warehouse(spark, tables)
    store = Store.fresh(spark, "spend")
    return ingest_spend_pages(store, w.t.spend_pages).select(*sp.FACT_COLUMNS)


def spend_page_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Landed spend pages that cannot be used, with the reason."""
    return sp.spend_page_rejects(Warehouse(spark, tables).t.spend_pages)


def spend_arrival_audit(spark: SparkSession, tables: str) -> DataFrame:
    """How landed spend rows restate each fact key."""
    return ingest.spend_arrival_audit(Warehouse(spark, tables).t.spend_pages)


def spend_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Daily spend rollup by advertiser, package and country, with 'ALL' rows."""
    return rollups.spend_rollup(Warehouse(spark, tables).spend_facts)


def package_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Daily spend rollup by package and country, with 'ALL' rows."""
    return rollups.package_rollup(Warehouse(spark, tables).spend_facts)


def campaign_stats(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Today's cost, iaa and activations per package, campaign and advertiser."""
    return Warehouse(spark, tables, as_of).campaign_stats


def spend_snapshot_refresh(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily job: ingest spend pages, roll them up and file the rollup into
    the stored snapshots under its observation day."""
    w = Warehouse(spark, tables, as_of)
    store = Store.fresh(spark, "snapshots")
    facts = ingest_spend_pages(store, w.t.spend_pages)
    return refresh_snapshots(store, rollups.spend_rollup(facts), w.today, w.t.spend_snapshots)


def package_snapshot_refresh(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily job: ingest spend pages, roll them up per package and file the
    rollup into the stored package snapshots under its observation day."""
    w = Warehouse(spark, tables, as_of)
    store = Store.fresh(spark, "package-snapshots")
    rollup = rollups.package_rollup(ingest_spend_pages(store, w.t.spend_pages))
    filed = file_snapshots(rollup, w.today)
    return file_rows(store, "package_snapshots", w.t.package_snapshots, filed, PACKAGE_SNAPSHOT_KEY, PACKAGE_SNAPSHOT_VALUES, "record_date")


def restore_package_snapshots(store: Store, snapshots: DataFrame, base: DataFrame) -> DataFrame:
    """Repairs the package snapshots kept by ``store`` over ``base``; returns what was wrong.

    Every record day from the first to the last stored one is checked against
    the advertisers' ``snapshots``, also days that the refresh missed. Only
    record days with a fault are rewritten.
    """
    stored = overlay(store, "package_snapshots", base, "record_date")
    first, last = stored.agg(F.min("record_date"), F.max("record_date")).first()
    covered = snapshots.where(F.col("record_date").between(F.lit(first), F.lit(last)))
    faults = store.stage(package_snapshot_faults(covered, stored))
    days = _days(faults, "record_date")
    if days:
        right = repaired_package_snapshots(stored.where(_on("record_date", days)), faults)
        store.write(right, "package_snapshots", partition_by="record_date", parts=days)
    return faults


def repair_package_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Job: restore package snapshots that are missing or disagree with the
    advertisers' snapshots, and list them."""
    t = Warehouse(spark, tables).t
    return restore_package_snapshots(Store.fresh(spark, "package-repair"), t.spend_snapshots, t.package_snapshots)


def earnings_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Merge landed earnings pages into the earnings facts (and catalogs)."""
    w = Warehouse(spark, tables)
    store = Store.fresh(spark, "earnings")
    facts = ingest_earnings_pages(store, w.t.earnings_pages, w.t.ad_apps)
    return facts.select(*ep.FACT_COLUMNS)


def earnings_page_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Landed earnings pages that cannot be used, with the reason."""
    return ep.earnings_page_rejects(Warehouse(spark, tables).t.earnings_pages)


def earnings_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Daily monetization rollup per app and ad type, with 'ALL' rows."""
    return Warehouse(spark, tables).earnings_rollup


def discover_apps(spark: SparkSession, tables: str) -> DataFrame:
    """Apps first seen in earnings reports, with their account."""
    w = Warehouse(spark, tables)
    return ingest.discover_apps(w.t.earnings_pages, w.t.ad_apps)


def discover_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Countries seen in earnings reports (no country list exists yet)."""
    return ingest.discover_countries(Warehouse(spark, tables).t.earnings_pages)


def merge_delivery(store: Store, table: DeliveredTable, rows: DataFrame) -> DataFrame:
    """Merges delivered rows into a stored table and returns it as it is shown.

    Tables stored by day are read and rewritten for the days of ``rows`` only.
    """
    stored = store.read(table.name) if store.exists(table.name) else None
    if stored is not None and table.day:
        rows = store.stage(rows)
        stored = stored.where(_on(table.day, _days(rows, table.day)))
    both = rows if stored is None else stored.unionByName(rows, allowMissingColumns=True)
    return table.shown(store.write(table.merge(both), table.name, partition_by=table.day))


def retention_ingest(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Per-app daily retention table from landed retention and duration pages,
    merged into ``store`` if given. Each page kind replaces only its columns."""
    w = Warehouse(spark, tables)
    rows = deliveries.retention_rows(w.t.api_pages, w.t.analytics_apps)
    shown = merge_delivery(store or Store.fresh(spark, "retention"), deliveries.RETENTION, rows)
    return shown.select("appkey", "stat_date", "install", "duration", *ap.RETENTION_DAYS)


def activity_ingest(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Per-app daily activity table from landed activity pages, merged into
    ``store`` if given."""
    rows = deliveries.activity_rows(Warehouse(spark, tables).t.api_pages)
    return merge_delivery(store or Store.fresh(spark, "activity"), deliveries.ACTIVITY, rows)


def analytics_app_sync(spark: SparkSession, tables: str) -> DataFrame:
    """Merge landed analytics app lists into the analytics app table."""
    w = Warehouse(spark, tables)
    store = Store.fresh(spark, "analytics-apps")
    return store.write(catalog.analytics_app_sync(w.t.api_pages, w.t.analytics_apps), "analytics_apps")


def campaign_sync(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Campaign table with statuses and budgets from landed campaign pages,
    merged into ``store`` if given."""
    api = Warehouse(spark, tables).t.api_pages
    store = store or Store.fresh(spark, "campaigns")
    store.write(catalog.skipped_campaign_items(api), "campaign_page_skips")
    return merge_delivery(store, deliveries.CAMPAIGNS, deliveries.campaign_rows(api)).select(*catalog.CAMPAIGN_COLUMNS)


def audience_sync(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Audience package table from landed audience pages, merged into
    ``store`` if given."""
    rows = deliveries.audience_rows(Warehouse(spark, tables).t.api_pages)
    shown = merge_delivery(store or Store.fresh(spark, "audiences"), deliveries.AUDIENCES, rows)
    return shown.select("targeting_id", "advertiser_id", *catalog.AUDIENCE_COLUMNS)


def placement_sync(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Advertisers' placements with their detail documents, merged into
    ``store`` if given. The earliest detail of a placement counts."""
    rows = deliveries.placement_rows(Warehouse(spark, tables).t.api_pages)
    return merge_delivery(store or Store.fresh(spark, "placements"), deliveries.PLACEMENTS, rows)


def asset_sync(spark: SparkSession, tables: str) -> DataFrame:
    """Merge landed creative asset pages into the local asset library."""
    w = Warehouse(spark, tables)
    store = Store.fresh(spark, "assets")
    return store.write(catalog.asset_sync(w.t.api_pages, w.t.local_assets), "local_assets")
