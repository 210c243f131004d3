"""Row selections and derived measures of the spend reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.functions.columns import ratio_or_zero


def current_snapshot(snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """Snapshot rows recorded on ``as_of`` or the day before.

    Each stat day is refiled under later record days, so these two record
    days hold every current row once. The filter is on the partition column
    and prunes the scan to two partitions.
    """
    return snapshots.filter(
        F.col("record_date").isin(F.lit(as_of), F.lit(as_of - dt.timedelta(days=1)))
    )


def selects(
    *,
    packages: Sequence[str] | None = None,
    advertisers: Sequence[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    countries: Sequence[str] | None = None,
    group_by_country: bool = False,
    any_country: bool = False,
) -> Column:
    """Whether report filters select a row, as described at :func:`report_filter`.

    ``any_country`` leaves the country alone, for tables that have none.
    """
    held = F.lit(True)
    if packages is not None:
        held &= F.col("package_name").isin(*packages) if packages else F.lit(False)
    if advertisers:
        held &= F.col("advertiser_id").isin(*advertisers)
    if start is not None:
        held &= F.col("stat_date") >= F.lit(start)
    if end is not None:
        held &= F.col("stat_date") <= F.lit(end)
    picked = [c for c in (countries or []) if c != "ALL"]
    if any_country:
        return held
    if picked:
        return held & F.col("country").isin(*picked)
    return held & (F.col("country") != "ALL" if group_by_country else F.col("country") == "ALL")


def report_filter(
    rows: DataFrame,
    apps: DataFrame | None = None,
    *,
    packages: Sequence[str] | None = None,
    accounts: Sequence[str] | None = None,
    advertisers: Sequence[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    countries: Sequence[str] | None = None,
    group_by_country: bool = False,
) -> DataFrame:
    """Applies the report filters to snapshot rows.

    ``packages``: None means no filter, an empty list matches nothing.
    ``accounts`` and ``advertisers``: None or empty means no filter; the
    account test keeps packages bound to an app of one of the accounts.
    Dates are inclusive; None leaves that side open. Country: a list
    selects those detail rows (exact, case-sensitive); no list, or 'ALL',
    selects the 'ALL' rows, or every detail row with ``group_by_country``.
    """
    df = rows.filter(
        selects(
            packages=packages, advertisers=advertisers, start=start, end=end,
            countries=countries, group_by_country=group_by_country,
        )
    )
    if accounts:
        if apps is None:
            raise ValueError("an account filter needs the apps table")
        bound = apps.filter(F.col("client_id").isin(*accounts)).select("package_name").distinct()
        df = df.join(bound, "package_name", "left_semi")
    return df


def add_kpis(report: DataFrame) -> DataFrame:
    """Adds cpi, roas and first_day_roas (0.0 unless the denominator is positive)."""
    return report.select(
        "*",
        ratio_or_zero(F.col("cost"), F.col("active")).alias("cpi"),
        ratio_or_zero(F.col("iaa"), F.col("cost")).alias("roas"),
        ratio_or_zero(
            F.coalesce(F.col("first_day_iaa"), F.lit(0).cast("decimal(18,6)")), F.col("cost")
        ).alias("first_day_roas"),
    )
