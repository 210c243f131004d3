"""From landed rows to keyed fact tables.

Each ``*_facts`` function reduces parsed rows to one row per key with
:func:`keep_latest`, so the same pages merged twice, in another order or in
several batches give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.operators.tables import keep_latest, with_arrival
from spendwise.sources import api_pages as ap
from spendwise.sources import earnings_pages as ep
from spendwise.sources import spend_pages as sp

SPEND_KEY = sp.KEY
SPEND_IDENTITY = [c for c in sp.IDENTITY_COLUMNS if c not in sp.KEY]


def drop_idle_rows(rows: DataFrame) -> DataFrame:
    """Drops spend rows whose 36 metrics are all zero."""
    return rows.filter(~sp.is_idle())


def spend_facts(pages: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Keyed spend facts from landed pages (carries ``_first``/``_last``).

    Idle rows are dropped before merging, so a restatement to zero leaves
    the last non-zero value in place. Metrics come from the latest arrival
    of a key, names and other identifiers from the earliest.
    """
    rows = with_arrival(drop_idle_rows(sp.spend_rows(pages, classified)))
    return keep_latest(rows, SPEND_KEY, sp.METRIC_COLUMNS, SPEND_IDENTITY)


def merge_spend_facts(stored: DataFrame, pages: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Merges new pages into a stored facts table (idempotent)."""
    rows = with_arrival(drop_idle_rows(sp.spend_rows(pages, classified)))
    both = stored.unionByName(rows.select(*stored.columns))
    return keep_latest(both, SPEND_KEY, sp.METRIC_COLUMNS, SPEND_IDENTITY)


def spend_arrival_audit(pages: DataFrame) -> DataFrame:
    """How landed rows restate each spend key: arrivals, first and last values.

    A page landed twice counts once (its copies share page id and position).
    Keys seen once are left out.
    """
    rows = sp.spend_rows(pages).withColumn(
        "_arr", F.struct("fetched_at", "page", "pos", "page_id")
    )
    agg = rows.groupBy(*SPEND_KEY).agg(
        F.count_distinct("page_id", "pos").alias("arrivals"),
        F.min_by(F.struct("cost", "attribution_income_iaa"), "_arr").alias("_f"),
        F.max_by(F.struct("cost", "attribution_income_iaa"), "_arr").alias("_l"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return agg.filter(F.col("arrivals") >= 2).select(
        *SPEND_KEY,
        "arrivals",
        F.col("_f.cost").alias("first_cost"),
        F.col("_l.cost").alias("last_cost"),
        F.col("_f.attribution_income_iaa").alias("first_iaa"),
        F.col("_l.attribution_income_iaa").alias("last_iaa"),
        "last_fetched_at",
    )


def earnings_facts(pages: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Keyed earnings facts (app, day, placement) from landed pages.

    Country is not part of the key, so rows that differ only by country
    replace each other: the latest arrival supplies the eight metrics, the
    earliest the names and ad type.
    """
    rows = with_arrival(ep.earnings_rows(pages, classified))
    return keep_latest(rows, ep.KEY, ep.LATEST_COLUMNS, ep.EARLIEST_COLUMNS)


def merge_earnings_facts(stored: DataFrame, pages: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    rows = with_arrival(ep.earnings_rows(pages, classified))
    both = stored.unionByName(rows.select(*stored.columns))
    return keep_latest(both, ep.KEY, ep.LATEST_COLUMNS, ep.EARLIEST_COLUMNS)


def discover_apps(pages: DataFrame, apps: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Apps first seen in earnings, with the account they were reported under.

    Within a page the app's last row names it; across pages the earliest
    page (fetched_at, page_id) that lists it supplies name and account.
    """
    rows = ep.earnings_rows(pages, classified)
    order = F.struct("fetched_at", "page_id", (-F.col("pos")).alias("neg_pos"))
    first = rows.groupBy("app_id").agg(
        F.min_by(F.struct("app_name", "client_id"), order).alias("_w")
    )
    return first.select("app_id", "_w.app_name", "_w.client_id").join(
        apps.select("app_id"), "app_id", "left_anti"
    )


def discover_countries(
    pages: DataFrame, countries: DataFrame | None = None, classified: DataFrame | None = None
) -> DataFrame:
    """Distinct countries of earnings rows that the country list lacks."""
    names = ep.earnings_rows(pages, classified).select(F.col("country").alias("name")).distinct()
    if countries is not None:
        names = names.join(countries.select("name"), "name", "left_anti")
    return names


def retention_parts(api: DataFrame, analytics_apps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the two writers of the retention table supply per app and day.

    The latest retention page of a day supplies install and the nine rates
    (NULLs included); the latest integer session-length response supplies
    duration. Only appkeys bound to a package count.
    """
    bound = analytics_apps.filter(F.col("package_name").isNotNull()).select("appkey").distinct()
    ret = ap.retention_elements(api).join(bound, "appkey", "left_semi")
    ret = ret.groupBy("appkey", "stat_date").agg(
        F.max_by(
            F.struct("install", *ap.RETENTION_DAYS),
            F.struct("fetched_at", "page_id", "pos"),
        ).alias("_r")
    )
    dur = ap.duration_values(api).join(bound, "appkey", "left_semi")
    dur = dur.groupBy("appkey", "stat_date").agg(
        F.max_by("duration", F.struct("fetched_at", "page_id")).alias("duration")
    )
    return ret.select("appkey", "stat_date", "_r.*"), dur


def retention_table(api: DataFrame, analytics_apps: DataFrame) -> DataFrame:
    """Per-app daily retention from retention and session-length responses."""
    ret, dur = retention_parts(api, analytics_apps)
    return ret.join(dur, ["appkey", "stat_date"], "full").select(
        "appkey", "stat_date", "install", "duration", *ap.RETENTION_DAYS
    )


def activity_table(api: DataFrame) -> DataFrame:
    """Per-app daily active, total and new users; the latest page wins."""
    b = ap.activity_blocks(api)
    cols = ["activityUsers", "totalUsers", "launches", "newUsers"]
    agg = b.groupBy("appkey", "stat_date").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id", "pos")).alias("_w")
    )
    return agg.select("appkey", "stat_date", *[F.col(f"_w.{c}").alias(c) for c in cols])
