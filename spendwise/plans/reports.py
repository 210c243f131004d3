"""Report jobs: each takes a Spark session and a warehouse folder and
returns the report as a lazy DataFrame.

The report parameters of each job are keyword arguments with the defaults
a daily run uses (run time ``DEFAULT_AS_OF``, no filters). Jobs of the flagship
report take a user's filters as ``request``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.operators import filters, ingest, reports, statements
from spendwise.operators.install_value import install_value as estimate
from spendwise.operators.report_requests import ReportRequest, answer_requests
from spendwise.plans.warehouse import DEFAULT_AS_OF, Warehouse

FLAGSHIP_PACKAGE = "com.lumenforge.tilecrush"


EVERYTHING = ReportRequest()
# A morning's requests: the month by country, an account's month, one package, and
# three advertisers in two countries.
REQUESTS = (
    ReportRequest(start=dt.date(2025, 5, 1), end=dt.date(2025, 5, 31), by_country=True),
    ReportRequest(start=dt.date(2025, 5, 1), end=dt.date(2025, 5, 31), accounts=["501000000"], advertisers=[]),
    ReportRequest(packages=[FLAGSHIP_PACKAGE], countries=["ALL"]),
    ReportRequest(
        start=dt.date(2025, 4, 1), end=dt.date(2025, 5, 15), advertisers=["730010", "7300100", "7300101"], countries=["US", "BR"]
    ),
)


def _selected(w: Warehouse, request: ReportRequest) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The spend rows, apps and earnings that a request covers."""
    rows = filters.current_snapshot(w.t.spend_snapshots, w.today).where(request.spend())
    apps = request.of_accounts(w.t.ad_apps)
    if request.accounts:
        rows = rows.join(apps.select("package_name"), "package_name", "left_semi")
    picked = [c for c in request.countries or [] if c != "ALL"]
    rows = reports.first_day_revenue(
        rows, w.t.spend_snapshots, countries=picked or (None if request.by_country else ["ALL"]), start=request.start, end=request.end
    )
    return rows, apps, w.earnings_rollup.where(request.days())


def current_snapshot(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Snapshot rows reports read as current (recorded today or yesterday)."""
    w = Warehouse(spark, tables, as_of)
    return filters.current_snapshot(w.t.spend_snapshots, w.today)


def first_day_revenue(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current snapshot rows with the iaa observed on their own stat day."""
    w = Warehouse(spark, tables, as_of)
    cur = filters.current_snapshot(w.t.spend_snapshots, w.today).drop("install_count")
    return reports.first_day_revenue(cur, w.t.spend_snapshots)


def report_filter(
    spark: SparkSession,
    tables: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    start: dt.date = dt.date(2025, 5, 1),
    end: dt.date = dt.date(2025, 5, 31),
    countries: tuple[str, ...] = ("US", "BR"),
) -> DataFrame:
    """Current snapshot rows of May for the United States and Brazil."""
    w = Warehouse(spark, tables, as_of)
    cur = filters.current_snapshot(w.t.spend_snapshots, w.today)
    return filters.report_filter(
        cur, w.t.ad_apps, accounts=[], advertisers=[], start=start, end=end, countries=list(countries)
    )


def app_report(
    spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, request: ReportRequest = EVERYTHING
) -> DataFrame:
    """Flagship report: per package and app, spend, revenue, session length,
    day-1 retention and total ad earnings."""
    w = Warehouse(spark, tables, as_of)
    rows, apps, earned = _selected(w, request)
    return reports.app_report(rows, apps, w.t.analytics_apps, w.retention, w.t.ad_accounts, earned)


def add_kpis(
    spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, request: ReportRequest = EVERYTHING
) -> DataFrame:
    """The flagship report with cpi, roas and first-day roas."""
    return filters.add_kpis(app_report(spark, tables, as_of, request))


def app_report_by_country(
    spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, request: ReportRequest = ReportRequest(by_country=True)
) -> DataFrame:
    """The flagship report split by country."""
    w = Warehouse(spark, tables, as_of)
    rows, apps, earned = _selected(w, request)
    return reports.app_report_by_country(rows, apps, w.t.analytics_apps, w.retention, w.t.ad_accounts, earned)


def report_requests(
    spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, requests: tuple[ReportRequest, ...] = REQUESTS
) -> DataFrame:
    """The flagship report under each user's filters, in one pass."""
    w = Warehouse(spark, tables, as_of)
    rows = reports.first_day_revenue(filters.current_snapshot(w.t.spend_snapshots, w.today), w.t.spend_snapshots)
    return answer_requests(rows, requests, w.t.ad_apps, w.t.analytics_apps, w.retention, w.t.ad_accounts, w.earnings_rollup)


def monthly_statement(spark: SparkSession, tables: str) -> DataFrame:
    """Spend, earnings and profit of each monetization account and month."""
    w = Warehouse(spark, tables)
    new_apps = ingest.discover_apps(w.t.earnings_pages, w.t.ad_apps)
    return statements.monthly_statement(w.t.spend_snapshots, w.earnings_rollup, w.t.ad_apps, new_apps, w.t.ad_accounts)


def daily_app_report(
    spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, request: ReportRequest = EVERYTHING
) -> DataFrame:
    """The flagship report per day and analytics app with that day's
    monetization and activity figures."""
    w = Warehouse(spark, tables, as_of)
    rows, apps, earned = _selected(w, request)
    return reports.daily_app_report(rows, apps, w.t.analytics_apps, w.retention, w.t.ad_accounts, earned, w.activity)


def report_count(
    spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, request: ReportRequest = EVERYTHING
) -> DataFrame:
    """Number of flagship report rows, for paging."""
    return reports.report_count(app_report(spark, tables, as_of, request))


def report_count_compat(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The legacy paging total: selected snapshot rows, not report rows."""
    w = Warehouse(spark, tables, as_of)
    rows = filters.report_filter(filters.current_snapshot(w.t.spend_snapshots, w.today))
    return reports.report_count(rows)


def report_totals(
    spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, request: ReportRequest = EVERYTHING
) -> DataFrame:
    """One-row grand totals of the flagship report."""
    w = Warehouse(spark, tables, as_of)
    return reports.report_totals(*_selected(w, request))


def app_report_page(
    spark: SparkSession,
    tables: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    order_by: str = "cost",
    order: str = "descending",
    page: int = 0,
    size: int = 20,
    request: ReportRequest = EVERYTHING,
) -> DataFrame:
    """One sorted page of the flagship report with 1-based ranks."""
    rep = app_report(spark, tables, as_of, request)
    return reports.sort_page(rep, order_by=order_by, order=order, page=page, size=size)


def overview(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily spend from yesterday's snapshot beside total ad earnings."""
    w = Warehouse(spark, tables, as_of)
    return reports.overview(w.t.spend_snapshots, w.earnings_rollup, w.today)


def overview_compat(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The legacy overview, whose earnings add detail and 'ALL' rows."""
    w = Warehouse(spark, tables, as_of)
    return reports.overview(w.t.spend_snapshots, w.earnings_rollup, w.today, compat=True)


def earnings_by_app(spark: SparkSession, tables: str) -> DataFrame:
    """Ad earnings per app with name and account label; earning apps only."""
    w = Warehouse(spark, tables)
    return reports.earnings_by_app(w.earnings_rollup, w.t.ad_apps, w.t.ad_accounts)


def earnings_by_app_compat(spark: SparkSession, tables: str) -> DataFrame:
    """The legacy earnings per app, adding detail and 'ALL' rows."""
    w = Warehouse(spark, tables)
    return reports.earnings_by_app(w.earnings_rollup, w.t.ad_apps, w.t.ad_accounts, compat=True)


def ad_type_breakdown(
    spark: SparkSession,
    tables: str,
    package: str = FLAGSHIP_PACKAGE,
    stat_date: dt.date = dt.date(2025, 5, 31),
) -> DataFrame:
    """One package's apps' monetization metrics for one day, per ad type."""
    w = Warehouse(spark, tables)
    app_ids = w.t.ad_apps.filter(F.col("package_name") == package).select("app_id")
    return reports.ad_type_breakdown(w.earnings_rollup, app_ids, stat_date)


def roas_curve(spark: SparkSession, tables: str, package: str = FLAGSHIP_PACKAGE) -> DataFrame:
    """Cohort payback triangle of one package."""
    w = Warehouse(spark, tables)
    return reports.roas_curve(w.t.spend_snapshots, w.t.ad_apps, w.earnings_rollup, package)


def roas_curve_compat(spark: SparkSession, tables: str, package: str = FLAGSHIP_PACKAGE) -> DataFrame:
    """The legacy payback triangle, grouped by the earnings value."""
    w = Warehouse(spark, tables)
    return reports.roas_curve(
        w.t.spend_snapshots, w.t.ad_apps, w.earnings_rollup, package, compat=True
    )


def intraday_roas(
    spark: SparkSession,
    tables: str,
    package: str = FLAGSHIP_PACKAGE,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Intraday cost and revenue points of one package, to the minute."""
    from spendwise.sources.spend_pages import spend_rows

    w = Warehouse(spark, tables)
    points = reports.intraday_points(spend_rows(w.t.spend_pages))
    return reports.intraday_roas(points, package, start, end)


def revenue_maturation(spark: SparkSession, tables: str) -> DataFrame:
    """Payback curve per package by days since the stat day."""
    w = Warehouse(spark, tables)
    return reports.revenue_maturation(w.t.spend_snapshots)


def snapshot_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """How each snapshot row changed from its previous record day."""
    w = Warehouse(spark, tables)
    return reports.snapshot_restatements(w.t.spend_snapshots)


def export_report(
    spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, request: ReportRequest = EVERYTHING
) -> DataFrame:
    """Writes the flagship report with KPIs as CSV into a fresh store and
    returns the file read back."""
    from spendwise.sinks.export import CSV_HEADER
    from spendwise.sinks.export import export_report as write_csv
    from spendwise.sinks.store import Store

    store = Store.fresh(spark, "export")
    path = store.path("app_report_csv")
    write_csv(add_kpis(spark, tables, as_of, request), path)
    return spark.read.option("header", True).csv(path).select(*CSV_HEADER)


def revenue_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Each stat day's revenue and return at 30 days of age, from how all days matured."""
    return reports.revenue_forecast(Warehouse(spark, tables).t.spend_snapshots)


def install_value(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What a new install of each package earns in its first month, beside its cost."""
    w = Warehouse(spark, tables, as_of)
    current = filters.current_snapshot(w.t.spend_snapshots, w.today)
    return estimate(w.t.analytics_apps, w.t.ad_apps, w.retention, w.activity, w.earnings_rollup, current)


def rule_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Campaigns' figures in the week before and after each logged rule action."""
    w = Warehouse(spark, tables)
    return reports.rule_effect(w.t.ops_log, w.spend_facts)


def owner_report(
    spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF, start: dt.date = dt.date(2025, 5, 1), end: dt.date = dt.date(2025, 5, 31)
) -> DataFrame:
    """Monthly report: the flagship report for every owner, with the month's earnings."""
    w = Warehouse(spark, tables, as_of)
    rows = filters.report_filter(filters.current_snapshot(w.t.spend_snapshots, w.today), start=start, end=end)
    rows = reports.first_day_revenue(rows, w.t.spend_snapshots, countries=["ALL"], start=start, end=end)
    earned = w.earnings_rollup.where(F.col("stat_date").between(F.lit(start), F.lit(end)))
    return reports.owner_report(rows, w.t.advertisers, w.t.ad_apps, w.t.analytics_apps, w.retention, w.t.ad_accounts, earned)
