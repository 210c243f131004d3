"""Daily rollups with subtotal rows, and per-campaign stats.

Subtotals are grouping sets: one Expand + partial HashAggregate computes
the detail and the ``'ALL'`` rows in a single pass over the facts, and the
partial aggregate runs before the shuffle, so a hot package or advertiser
is combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,6)"


def _sum_money(c: str):
    return F.sum(c).cast(MONEY)


def drop_empty_rollups(rollup: DataFrame) -> DataFrame:
    """Drops rollup rows whose cost, active and iaa are all zero."""
    return rollup.filter(~((F.col("cost") == 0) & (F.col("active") == 0) & (F.col("iaa") == 0)))


def spend_rollup(facts: DataFrame) -> DataFrame:
    """Spend by (advertiser, package, day, country) plus a country 'ALL' row.

    NULL country is labelled 'UNKNOWN' and counted in 'ALL'. Rows with zero
    cost, active and iaa are dropped after the subtotals are formed.
    """
    f = facts.select(
        "advertiser_id",
        "package_name",
        "stat_date",
        F.coalesce("country", F.lit("UNKNOWN")).alias("country"),
        "cost",
        "install_count",
        "active_count",
        "attribution_income_iaa",
    )
    g = f.groupingSets(
        [
            ["advertiser_id", "package_name", "stat_date", "country"],
            ["advertiser_id", "package_name", "stat_date"],
        ],
        "advertiser_id",
        "package_name",
        "stat_date",
        "country",
    ).agg(
        F.grouping("country").alias("_g"),
        _sum_money("cost").alias("cost"),
        _sum_money("attribution_income_iaa").alias("iaa"),
        F.sum("active_count").alias("active"),
        F.sum("install_count").alias("install_count"),
    )
    out = g.select(
        "advertiser_id",
        "package_name",
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("country")).alias("country"),
        "stat_date",
        "cost",
        "iaa",
        "active",
        "install_count",
    )
    return drop_empty_rollups(out)


def package_rollup(facts: DataFrame) -> DataFrame:
    """Spend by (package, day, country) plus a country 'ALL' row, without advertiser."""
    f = facts.select(
        "package_name",
        "stat_date",
        F.coalesce("country", F.lit("UNKNOWN")).alias("country"),
        "cost",
        "active_count",
        "attribution_income_iaa",
    )
    g = f.groupingSets(
        [["package_name", "stat_date", "country"], ["package_name", "stat_date"]],
        "package_name",
        "stat_date",
        "country",
    ).agg(
        F.grouping("country").alias("_g"),
        _sum_money("cost").alias("cost"),
        _sum_money("attribution_income_iaa").alias("iaa"),
        F.sum("active_count").alias("active"),
    )
    out = g.select(
        "package_name",
        "stat_date",
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("country")).alias("country"),
        "cost",
        "iaa",
        "active",
    )
    return drop_empty_rollups(out)


EARNINGS_SUMS = [
    "earnings",
    "reached_ad_requests",
    "matched_reached_ad_requests",
    "show_count",
    "click_count",
]


def earnings_rollup(facts: DataFrame) -> DataFrame:
    """Earnings by (app, day, ad type) plus an ad type 'ALL' row; zero rows kept."""
    g = facts.groupingSets(
        [["app_id", "stat_date", "ad_type"], ["app_id", "stat_date"]],
        "app_id",
        "stat_date",
        "ad_type",
    ).agg(
        F.grouping("ad_type").alias("_g"),
        _sum_money("earnings").alias("earnings"),
        *[F.sum(c).alias(c) for c in EARNINGS_SUMS[1:]],
    )
    return g.select(
        "app_id",
        "stat_date",
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("ad_type")).alias("ad_type"),
        *EARNINGS_SUMS,
    )


def daily_campaign_stats(facts: DataFrame) -> DataFrame:
    """Per (day, package, campaign, advertiser): iaa, cost and activations."""
    return facts.groupBy("stat_date", "package_name", "campaign_id", "advertiser_id").agg(
        _sum_money("attribution_income_iaa").alias("iaa"),
        _sum_money("cost").alias("cost"),
        F.sum("active_count").alias("active"),
    )


def campaign_stats(facts: DataFrame, today: dt.date) -> DataFrame:
    """Today's iaa, cost and activations per package, campaign and advertiser."""
    day = facts.filter(F.col("stat_date") == F.lit(today))
    return daily_campaign_stats(day).drop("stat_date")
