"""Stored tables that deliveries of pages keep current, in any order.

A stored row takes its columns from several pages: one kind of page may give
rates and another a duration, the latest listing names a campaign and the
earliest dates it. Each such group of columns remembers when the values it has
arrived. A page that comes late is compared with that and not with the last
merge, so an older one never replaces newer values, whatever the order or
split of the deliveries, and one that comes twice changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.operators import catalog
from spendwise.sources import api_pages as ap


@dataclass(frozen=True)
class DeliveredTable:
    """A table's key, and its groups of columns by the name of their arrival.

    ``latest`` groups take the values that arrived last, ``earliest`` ones those
    that arrived first. Rows without the arrival ``needs`` aren't shown yet.
    ``day`` names a column by whose values the table is stored in parts.
    """

    name: str
    key: list[str]
    latest: dict[str, list[str]]
    earliest: dict[str, list[str]] = field(default_factory=dict)
    needs: str | None = None
    day: str | None = None

    def merge(self, rows: DataFrame) -> DataFrame:
        """One row per key from stored and delivered rows; arrivals are kept."""
        picks: list[Column] = []
        for at, columns in self.latest.items():
            picks += [F.max_by(F.struct(*columns), at).alias(f"_{at}"), F.max(at).alias(at)]
        for at, columns in self.earliest.items():
            picks += [F.min_by(F.struct(*columns), at).alias(f"_{at}"), F.min(at).alias(at)]
        groups = self.latest | self.earliest
        values = [F.col(f"_{at}.{c}").alias(c) for at, columns in groups.items() for c in columns]
        return rows.groupBy(*self.key).agg(*picks).select(*self.key, *values, *groups)

    def shown(self, stored: DataFrame) -> DataFrame:
        """The table without its arrivals."""
        rows = stored.where(F.col(self.needs).isNotNull()) if self.needs else stored
        return rows.drop(*self.latest, *self.earliest)


RETENTION = DeliveredTable(
    "retention", ["appkey", "stat_date"], {"rates_at": ["install", *ap.RETENTION_DAYS], "duration_at": ["duration"]}, day="stat_date")
ACTIVITY = DeliveredTable(
    "daily_activity", ["appkey", "stat_date"], {"activity_at": ["activityUsers", "totalUsers", "launches", "newUsers"]}, day="stat_date")
CAMPAIGNS = DeliveredTable(
    "campaigns", ["campaign_id"], {"listed_at": catalog.CAMPAIGN_LATEST}, {"first_listed_at": catalog.CAMPAIGN_EARLIEST})
AUDIENCES = DeliveredTable(
    "audiences", ["targeting_id"], {"listed_at": catalog.AUDIENCE_COLUMNS}, {"first_listed_at": ["advertiser_id"]})
PLACEMENTS = DeliveredTable(
    "placements", catalog.PLACEMENT_KEY, {"listed_at": ["creative_size_name", "content"]}, {"detailed_at": ["detail"]}, needs="listed_at")

LISTED = ("fetched_at", "page", "pos", "page_id")


def _at(rows: DataFrame, order: tuple[str, ...], *names: str) -> DataFrame:
    """Rows with their arrival under each of ``names``."""
    arrival = F.struct(*order)
    return rows.select("*", *[arrival.alias(n) for n in names]).drop(*order)


def retention_rows(api: DataFrame, analytics_apps: DataFrame) -> DataFrame:
    """What retention and session-length pages say of apps bound to a package."""
    bound = analytics_apps.where("package_name is not null").select("appkey").distinct()
    rates = _at(ap.retention_elements(api), ("fetched_at", "page_id", "pos"), "rates_at")
    durations = _at(ap.duration_values(api), ("fetched_at", "page_id"), "duration_at")
    return rates.unionByName(durations, allowMissingColumns=True).join(bound, "appkey", "left_semi")


def activity_rows(api: DataFrame) -> DataFrame:
    """Daily figures of activity pages."""
    return _at(ap.activity_blocks(api), ("fetched_at", "page_id", "pos"), "activity_at")


def campaign_rows(api: DataFrame) -> DataFrame:
    """Well-formed campaigns of campaign pages."""
    return _at(ap.campaign_items(api).where("valid").drop("valid"), LISTED, "listed_at", "first_listed_at")


def audience_rows(api: DataFrame) -> DataFrame:
    """Audience packages of audience pages."""
    return _at(ap.audience_items(api), LISTED, "listed_at", "first_listed_at")


def placement_rows(api: DataFrame) -> DataFrame:
    """Listed placements, and details, which may land before their placement."""
    listed = _at(ap.placement_items(api), LISTED, "listed_at")
    details = _at(ap.placement_details(api), ("fetched_at", "page_id"), "detailed_at")
    return listed.unionByName(details, allowMissingColumns=True)
