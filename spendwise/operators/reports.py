"""Spend and earnings reports.

The flagship report joins snapshot spend to four dimension tables. It
first reduces the spend rows to one row per (package, day[, country]),
keeping the row count as a weight, and only then joins: the joins and the
final group-by touch packages x days rows instead of every advertiser
row, and the weighted means give exactly the per-joined-row means.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendwise.functions.columns import ratio_or_zero

MONEY = "decimal(18,6)"
SNAPSHOT_KEY = ["advertiser_id", "package_name", "country", "stat_date"]


def first_day_revenue(
    rows: DataFrame,
    snapshots: DataFrame,
    *,
    countries: Sequence[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Gives each snapshot row ``first_day_iaa``: the iaa of the row with the
    same advertiser, package, country and stat day filed on that stat day.

    The lookup side is the whole snapshot table restricted to
    ``record_date = stat_date``; callers that know the countries or the
    stat-day range of ``rows`` pass them so the lookup scan is pruned too.
    """
    first = snapshots.filter(F.col("record_date") == F.col("stat_date"))
    if countries is not None:
        first = first.filter(F.col("country").isin(*countries))
    if start is not None:
        first = first.filter(F.col("record_date") >= F.lit(start))
    if end is not None:
        first = first.filter(F.col("record_date") <= F.lit(end))
    first = first.select(*SNAPSHOT_KEY, F.col("iaa").alias("first_day_iaa"))
    return rows.join(first, SNAPSHOT_KEY, "left")


def _round_half_up_ratio(num: Column, den: Column) -> Column:
    """round(num / den) half up, exactly, for non-negative integer sums."""
    return F.when(den > 0, F.floor((num * 2 + den) / (den * 2)).cast("bigint"))


def summarize(
    rows: DataFrame,
    apps: DataFrame,
    analytics_apps: DataFrame,
    retention: DataFrame,
    accounts: DataFrame,
    *,
    dims: Sequence[str] = (),
    by_day: bool = False,
    keep: Column | None = None,
) -> DataFrame:
    """Spend rows per package and app, ``dims`` and, ``by_day``, day and appkey.

    ``keep`` chooses joined rows: it may use ``client_id``, the app's account.
    """
    spend = rows.groupBy("package_name", "stat_date", *dims).agg(
        F.sum("cost").alias("cost"),
        F.sum("active").alias("active"),
        F.sum("iaa").alias("iaa"),
        F.sum("first_day_iaa").alias("first_day_iaa"),
        F.count(F.lit(1)).alias("_n"),
    )
    a = apps.filter(F.col("package_name").isNotNull()).select(
        "package_name", "app_id", "app_name", "client_id"
    )
    k = analytics_apps.filter(F.col("package_name").isNotNull()).select("package_name", "appkey")
    r = retention.select("appkey", "stat_date", "duration", "r1")
    acc = accounts.select("client_id", "remark")
    j = (
        spend.join(a, "package_name", "left")
        .join(k, "package_name", "left")
        .join(r, ["appkey", "stat_date"], "left")
        .join(acc, "client_id", "left")
    )
    if keep is not None:
        j = j.where(keep)
    group = ["package_name", "app_id", "app_name", "remark", *dims]
    if by_day:
        group = ["stat_date", "appkey", *group]
    n = F.col("_n")
    agg = j.groupBy(*group).agg(
        F.sum("cost").cast(MONEY).alias("cost"),
        F.sum("active").alias("active"),
        F.sum("iaa").cast(MONEY).alias("iaa"),
        F.sum("first_day_iaa").cast(MONEY).alias("first_day_iaa"),
        F.sum(n * F.col("duration")).alias("_dn"),
        F.sum(F.when(F.col("duration").isNotNull(), n)).alias("_dd"),
        F.sum(n * F.col("r1")).alias("_rn"),
        F.sum(F.when(F.col("r1").isNotNull(), n)).alias("_rd"),
    )
    return agg.select(
        *group,
        "cost",
        "active",
        "iaa",
        "first_day_iaa",
        _round_half_up_ratio(F.col("_dn"), F.col("_dd")).alias("duration"),
        (F.col("_rn") / F.col("_rd")).alias("r1"),
    )


def app_earnings_totals(earnings_rollup: DataFrame) -> DataFrame:
    """Per app, the sum of its 'ALL' daily earnings rows over all days."""
    return (
        earnings_rollup.filter(F.col("ad_type") == "ALL")
        .groupBy("app_id")
        .agg(F.sum("earnings").cast(MONEY).alias("earnings"))
    )


REPORT_COLUMNS = [
    "package_name",
    "app_id",
    "app_name",
    "remark",
    "cost",
    "active",
    "iaa",
    "first_day_iaa",
    "duration",
    "r1",
    "earnings",
]


def app_report(
    rows: DataFrame,
    apps: DataFrame,
    analytics_apps: DataFrame,
    retention: DataFrame,
    accounts: DataFrame,
    earnings_rollup: DataFrame,
) -> DataFrame:
    """The flagship report: one row per package and app.

    ``rows`` are selected snapshot rows carrying ``first_day_iaa``. Sums are
    over the rows joined to every app and analytics appkey of the package
    (so a package with two appkeys counts twice); duration is the mean of
    joined durations rounded half up, r1 the mean of joined r1. Earnings
    are the app's total 'ALL' earnings, ignoring every spend filter.
    """
    rep = summarize(rows, apps, analytics_apps, retention, accounts)
    return rep.join(app_earnings_totals(earnings_rollup), "app_id", "left").select(*REPORT_COLUMNS)


def app_report_by_country(
    rows: DataFrame,
    apps: DataFrame,
    analytics_apps: DataFrame,
    retention: DataFrame,
    accounts: DataFrame,
    earnings_rollup: DataFrame,
) -> DataFrame:
    """The flagship report per country; app earnings repeat on each country row."""
    rep = summarize(rows, apps, analytics_apps, retention, accounts, dims=["country"])
    rep = rep.withColumn("app_name", F.concat(F.col("app_name"), F.lit("-"), F.col("country")))
    return rep.join(app_earnings_totals(earnings_rollup), "app_id", "left").select(
        *REPORT_COLUMNS, "country"
    )


def daily_app_report(
    rows: DataFrame,
    apps: DataFrame,
    analytics_apps: DataFrame,
    retention: DataFrame,
    accounts: DataFrame,
    earnings_rollup: DataFrame,
    activity: DataFrame,
) -> DataFrame:
    """The flagship report per day and analytics appkey, with that day's
    earnings, requests, impressions, clicks, active and new users."""
    rep = summarize(rows, apps, analytics_apps, retention, accounts, by_day=True)
    e = earnings_rollup.filter(F.col("ad_type") == "ALL").select(
        "app_id",
        "stat_date",
        "earnings",
        "reached_ad_requests",
        "matched_reached_ad_requests",
        "show_count",
        "click_count",
    )
    act = activity.select("appkey", "stat_date", "activityUsers", "newUsers")
    out = rep.join(e, ["app_id", "stat_date"], "left").join(act, ["appkey", "stat_date"], "left")
    return out.select(
        "stat_date",
        "appkey",
        "package_name",
        "app_id",
        "app_name",
        "remark",
        "cost",
        "active",
        "iaa",
        "first_day_iaa",
        "duration",
        "r1",
        "earnings",
        "reached_ad_requests",
        "matched_reached_ad_requests",
        "show_count",
        "click_count",
        "activityUsers",
        "newUsers",
    )


def report_count(report: DataFrame) -> DataFrame:
    """One row: the number of report rows, for paging."""
    return report.agg(F.count(F.lit(1)).alias("total"))


def report_totals(rows: DataFrame, apps: DataFrame, earnings_rollup: DataFrame) -> DataFrame:
    """One row of grand totals: spend sums over ``rows`` without any join,
    beside the 'ALL' earnings of catalogued apps (each app once)."""
    catalogued = apps.select("app_id").distinct()
    earned = (
        earnings_rollup.filter(F.col("ad_type") == "ALL")
        .join(catalogued, "app_id", "left_semi")
        .agg(F.sum("earnings").cast(MONEY).alias("earnings"))
    )
    spend = rows.agg(
        F.sum("cost").cast(MONEY).alias("cost"),
        F.sum("active").alias("active"),
        F.sum("iaa").cast(MONEY).alias("iaa"),
        F.sum("first_day_iaa").cast(MONEY).alias("first_day_iaa"),
    )
    return spend.select("*", earned.scalar().alias("earnings"))


def sort_page(
    report: DataFrame,
    *,
    order_by: str | None = "cost",
    order: str | None = "descending",
    page: int = 0,
    size: int = 20,
    key: Sequence[str] = ("package_name", "app_id"),
    measures: Sequence[str] = ("cost", "active", "iaa", "earnings"),
    default: str = "cost",
) -> DataFrame:
    """One sorted page of a report with its 1-based ``rank``.

    An unknown measure means ``default``; anything but "ascending" means
    descending. NULLs sort last descending and first ascending; ties are
    broken by ``key`` ascending. The page is cut with a bounded top-k, and
    only those rows are numbered.
    """
    measure = order_by if order_by in measures else default
    asc = order == "ascending"
    first = F.col(measure).asc_nulls_first() if asc else F.col(measure).desc_nulls_last()
    ordering = [first, *[F.col(k).asc_nulls_first() for k in key]]
    top = report.orderBy(*ordering).limit((page + 1) * size)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)))
    return ranked.filter(F.col("rank") > page * size).orderBy("rank")


def overview(
    snapshots: DataFrame,
    earnings_rollup: DataFrame,
    as_of: dt.date,
    *,
    start: dt.date | None = None,
    end: dt.date | None = None,
    compat: bool = False,
) -> DataFrame:
    """Daily spend from yesterday's snapshot beside total ad earnings.

    Only days with spend appear. ``compat`` sums detail and 'ALL' earnings
    rows alike, which doubles earnings as the legacy report did.
    """
    s = snapshots.filter(
        (F.col("record_date") == F.lit(as_of - dt.timedelta(days=1))) & (F.col("country") == "ALL")
    )
    e = earnings_rollup if compat else earnings_rollup.filter(F.col("ad_type") == "ALL")
    if start is not None:
        s = s.filter(F.col("stat_date") >= F.lit(start))
        e = e.filter(F.col("stat_date") >= F.lit(start))
    if end is not None:
        s = s.filter(F.col("stat_date") <= F.lit(end))
        e = e.filter(F.col("stat_date") <= F.lit(end))
    cost = s.groupBy("stat_date").agg(F.sum("cost").cast(MONEY).alias("cost"))
    earned = e.groupBy("stat_date").agg(F.sum("earnings").cast(MONEY).alias("earnings"))
    return cost.join(earned, "stat_date", "left")


def earnings_by_app(
    earnings_rollup: DataFrame,
    apps: DataFrame,
    accounts: DataFrame,
    *,
    app_ids: Sequence[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    compat: bool = False,
) -> DataFrame:
    """Earnings per app with app name and account label; totals above 0 only.

    ``compat`` sums detail and 'ALL' rows alike (doubling every total).
    """
    e = earnings_rollup if compat else earnings_rollup.filter(F.col("ad_type") == "ALL")
    if app_ids is not None:
        e = e.filter(F.col("app_id").isin(*app_ids) if app_ids else F.lit(False))
    if start is not None:
        e = e.filter(F.col("stat_date") >= F.lit(start))
    if end is not None:
        e = e.filter(F.col("stat_date") <= F.lit(end))
    tot = (
        e.groupBy("app_id")
        .agg(F.sum("earnings").cast(MONEY).alias("earnings"))
        .filter(F.col("earnings") > 0)
    )
    out = tot.join(apps.select("app_id", "app_name", "client_id"), "app_id", "left").join(
        accounts.select("client_id", "remark"), "client_id", "left"
    )
    return out.select("app_id", "app_name", "remark", "earnings")


def ad_type_breakdown(earnings_rollup: DataFrame, app_ids: DataFrame, stat_date: dt.date) -> DataFrame:
    """The given apps' daily earnings rows of one day, per ad type (no 'ALL')."""
    return earnings_rollup.filter(
        (F.col("stat_date") == F.lit(stat_date)) & (F.col("ad_type") != "ALL")
    ).join(app_ids.select("app_id").distinct(), "app_id", "left_semi")


def roas_curve(
    snapshots: DataFrame,
    apps: DataFrame,
    earnings_rollup: DataFrame,
    package: str,
    *,
    country: str = "ALL",
    advertisers: Sequence[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    compat: bool = False,
) -> DataFrame:
    """Cohort payback triangle of one package: cost, active and iaa for
    every (stat day, record day), with the stat day's earnings.

    ``compat`` reproduces the legacy join of every ad-type earnings row:
    one row per distinct earnings value of the day, with the sums
    multiplied by the number of that day's rows carrying the value. It is
    computed from per-day value counts rather than by materialising the
    row-by-row join.
    """
    s = snapshots.filter((F.col("package_name") == package) & (F.col("country") == country))
    if advertisers:
        s = s.filter(F.col("advertiser_id").isin(*advertisers))
    if start is not None:
        s = s.filter(F.col("stat_date") >= F.lit(start))
    if end is not None:
        s = s.filter(F.col("stat_date") <= F.lit(end))
    tri = s.groupBy("stat_date", "record_date").agg(
        F.sum("cost").alias("cost"), F.sum("active").alias("active"), F.sum("iaa").alias("iaa")
    )
    pkg_apps = apps.filter(F.col("package_name") == package).select("app_id").distinct()
    e = earnings_rollup.join(pkg_apps, "app_id", "left_semi")
    if not compat:
        earned = (
            e.filter(F.col("ad_type") == "ALL")
            .groupBy("stat_date")
            .agg(F.sum("earnings").cast(MONEY).alias("earnings"))
        )
        out = tri.join(earned, "stat_date", "left")
        return out.select(
            "stat_date",
            "record_date",
            F.col("cost").cast(MONEY).alias("cost"),
            "active",
            F.col("iaa").cast(MONEY).alias("iaa"),
            "earnings",
        )
    counts = e.groupBy("stat_date", "earnings").agg(F.count(F.lit(1)).alias("_m"))
    out = tri.join(counts, "stat_date", "left")
    m = F.coalesce(F.col("_m"), F.lit(1))
    return out.select(
        "stat_date",
        "record_date",
        (F.col("cost") * m).cast(MONEY).alias("cost"),
        (F.col("active") * m).alias("active"),
        (F.col("iaa") * m).cast(MONEY).alias("iaa"),
        F.col("earnings").cast(MONEY).alias("earnings"),
    )


def intraday_points(spend_rows: DataFrame) -> DataFrame:
    """Intraday running totals of same-day polls of the spend report.

    A poll of the current day (stat day = fetch day) reports the day's
    totals so far. Rows of one poll share its fetch minute; copies of a
    landed page are counted once. One point per (advertiser, package,
    stat day, minute) with summed cost and iaa.
    """
    today = spend_rows.filter(F.col("stat_date") == F.to_date("fetched_at"))
    uniq = today.dropDuplicates(["page_id", "pos"])
    minute = F.date_trunc("minute", F.col("fetched_at"))
    return uniq.groupBy("advertiser_id", "package_name", "stat_date", minute.alias("time")).agg(
        F.sum("cost").cast(MONEY).alias("cost"),
        F.sum("attribution_income_iaa").cast(MONEY).alias("iaa"),
    )


def intraday_roas(
    points: DataFrame, package: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Stored intraday cost and iaa points of a package, time shown to the minute."""
    p = points.filter(F.col("package_name") == package)
    if start is not None:
        p = p.filter(F.col("stat_date") >= F.lit(start))
    if end is not None:
        p = p.filter(F.col("stat_date") <= F.lit(end))
    return p.select(
        "advertiser_id",
        "package_name",
        "stat_date",
        F.date_format("time", "HH:mm").alias("time"),
        "cost",
        "iaa",
        ratio_or_zero(F.col("iaa"), F.col("cost")).alias("roas"),
    )


def revenue_maturation(snapshots: DataFrame) -> DataFrame:
    """Payback curve per package: cost and iaa by days since the stat day.

    Rows are first summed per (package, stat day, age), so counting
    cohorts is a plain count instead of a distinct aggregate.
    """
    s = snapshots.filter(F.col("country") == "ALL").withColumn(
        "age", F.datediff("record_date", "stat_date")
    )
    per_day = s.groupBy("package_name", "stat_date", "age").agg(
        F.sum("cost").alias("cost"), F.sum("iaa").alias("iaa")
    )
    out = per_day.groupBy("package_name", "age").agg(
        F.count(F.lit(1)).alias("cohorts"),
        F.sum("cost").cast(MONEY).alias("cost"),
        F.sum("iaa").cast(MONEY).alias("iaa"),
    )
    return out.withColumn("roas", ratio_or_zero(F.col("iaa"), F.col("cost")))


def snapshot_restatements(snapshots: DataFrame) -> DataFrame:
    """How each snapshot row changed from the previous record day it was filed under."""
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy("record_date")
    prev = F.lag(F.struct("record_date", "cost", "iaa", "active")).over(w)
    s = snapshots.select(*SNAPSHOT_KEY, "record_date", "cost", "iaa", "active", prev.alias("_p"))
    out = s.filter(F.col("_p").isNotNull()).select(
        *SNAPSHOT_KEY,
        "record_date",
        F.col("_p.record_date").alias("prev_record_date"),
        (F.col("cost") - F.col("_p.cost")).cast(MONEY).alias("d_cost"),
        (F.col("iaa") - F.col("_p.iaa")).cast(MONEY).alias("d_iaa"),
        (F.col("active") - F.col("_p.active")).alias("d_active"),
    )
    return out.filter((F.col("d_cost") != 0) | (F.col("d_iaa") != 0) | (F.col("d_active") != 0))


def revenue_forecast(snapshots: DataFrame, horizon: int = 30) -> DataFrame:
    """Each stat day's revenue and return at ``horizon`` days of age.

    Growth from one age to the next is that of all cohorts observed at both; it
    is 1 where none was. A cohort's last revenue is multiplied by the growth of
    every age it still has to pass.
    """
    s = snapshots.where((F.col("country") == "ALL") & (F.col("record_date") >= F.col("stat_date")))
    cohort = ["package_name", "stat_date"]
    sums = s.groupBy(*cohort, F.datediff("record_date", "stat_date").alias("age")).agg(F.sum("cost").alias("cost"), F.sum("iaa").alias("iaa"))
    after = F.lead(F.struct("age", "iaa")).over(Window.partitionBy(*cohort).orderBy("age"))
    steps = sums.where(F.col("age") <= horizon).withColumn("next", after).where("next.age = age + 1").groupBy("age").agg(
        F.sum("next.iaa").cast("double").alias("later"), F.sum("iaa").cast("double").alias("sooner"))
    growth = steps.where("sooner <> 0").agg(F.map_from_entries(F.collect_list(F.struct("age", F.col("later") / F.col("sooner"))))).scalar()
    last = sums.groupBy(*cohort).agg(F.max("age").alias("age"), F.max_by(F.struct("cost", "iaa"), "age").alias("last"))
    to_pass = F.when(F.col("age") < horizon, F.sequence("age", F.lit(horizon - 1))).otherwise(F.array().cast("array<int>"))
    grown = F.aggregate(to_pass, F.col("iaa").cast("double"), lambda total, a: total * F.coalesce(F.get(F.map_values(F.map_filter("growth", lambda k, v: k == a)), 0), F.lit(1.0)))
    out = last.select(*cohort, "age", F.col("last.cost").cast(MONEY).alias("cost"), F.col("last.iaa").cast(MONEY).alias("iaa"), growth.alias("growth"))
    out = out.withColumn("forecast_iaa", grown).drop("growth")
    return out.withColumn("forecast_roas", F.when(F.col("cost") > 0, F.col("forecast_iaa") / F.col("cost").cast("double")).otherwise(F.lit(0.0)))


def rule_effect(log: DataFrame, facts: DataFrame, days: int = 7) -> DataFrame:
    """Each logged rule action with its campaign's figures before and after.

    Every action asks for the ``days`` before and after its own day, and meets
    the campaign's daily sums by campaign and day.
    """
    action = ["task_id", "stat_date", "operation", "campaign_id"]
    acts = log.where("kind = 'rule_action' and campaign_id is not null").select(*action).distinct()
    daily = facts.groupBy("campaign_id", F.col("stat_date").alias("day")).agg(F.sum("cost").alias("cost"), F.sum("attribution_income_iaa").alias("iaa"))
    offsets = F.explode(F.array(*[F.lit(d) for d in range(-days, days + 1) if d])).alias("offset")
    asked = acts.select("*", offsets).withColumn("day", F.date_add("stat_date", F.col("offset")))
    met = asked.join(daily, ["campaign_id", "day"], "left")
    side = lambda c, near: F.coalesce(F.sum(F.when(near, F.col(c))), F.lit(0)).cast(MONEY)
    before, after = F.col("offset") < 0, F.col("offset") > 0
    out = met.groupBy(*action).agg(
        side("cost", before).alias("cost_before"), side("iaa", before).alias("iaa_before"), side("cost", after).alias("cost_after"), side("iaa", after).alias("iaa_after"))
    roas = lambda when: ratio_or_zero(F.col(f"iaa_{when}"), F.col(f"cost_{when}")).alias(f"roas_{when}")
    return out.select(*action, "cost_before", "iaa_before", roas("before"), "cost_after", "iaa_after", roas("after"))


def owner_report(
    rows: DataFrame, advertisers: DataFrame, apps: DataFrame, analytics_apps: DataFrame, retention: DataFrame, accounts: DataFrame, earnings_rollup: DataFrame
) -> DataFrame:
    """The flagship report for every owner of advertisers, in one pass.

    ``rows`` and ``earnings_rollup`` hold the report's days. An app's earnings
    are those of all its users, so two owners who promote it see the same.
    """
    owned = advertisers.where("owner_uid is not null").select("advertiser_id", "owner_uid")
    rep = summarize(rows.join(owned, "advertiser_id"), apps, analytics_apps, retention, accounts, dims=["owner_uid"])
    return rep.join(app_earnings_totals(earnings_rollup), "app_id", "left").select("owner_uid", *REPORT_COLUMNS)
