"""Report requests, statements, budget increases and pages to fetch again."""

import dataclasses
import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import helpers
from conftest import rows_of
from spendwise.operators.budgets import budget_changes, budget_increases
from spendwise.operators.report_requests import ReportRequest
from spendwise.plans import operations, reports
from spendwise.plans.warehouse import Warehouse

AS_OF = dt.datetime(2025, 6, 1, 10, 30)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_requests_answered_together_match_reports_asked_one_by_one(spark, data, scale):
    folder = data(scale)
    together = reports.report_requests(spark, folder).cache()
    for n, request in enumerate(reports.REQUESTS, 1):
        job = reports.app_report_by_country if request.by_country else reports.app_report
        one = job(spark, folder, request=request)
        if request.accounts:
            accounts = {a["app_id"]: a["client_id"] for a in helpers.table(folder, "ad_apps")}
            assert {accounts[r.app_id] for r in one.collect()} <= set(request.accounts)
        # Means of doubles depend on the order of the rows in their last digit.
        columns = [F.round(c, 9).alias(c) if c == "r1" else c for c in one.columns]
        assert rows_of(together.where(f"request = {n}").select(columns)) == rows_of(one.select(columns))
    assert together.where("request = 3").count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filtered_report_sums_the_selected_rows(spark, data, scale):
    folder = data(scale)
    request = ReportRequest(start=dt.date(2025, 4, 1), end=dt.date(2025, 5, 15), countries=["US", "BR"])
    total = reports.report_totals(spark, folder, request=request).first()
    rows = {tuple(s.values()): s for s in helpers.table(folder, "spend_snapshots")}.values()
    chosen = [
        s for s in rows
        if s["record_date"] in (dt.date(2025, 6, 1), dt.date(2025, 5, 31)) and s["country"] in ("US", "BR")
        and request.start <= s["stat_date"] <= request.end
    ]
    assert (total.cost, total.active) == (sum(s["cost"] for s in chosen), sum(s["active"] for s in chosen)) and chosen
    nothing = dataclasses.replace(request, packages=[])
    assert reports.report_count(spark, folder, request=nothing).first().total == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_statement_counts_every_amount_once(spark, data, scale):
    folder = data(scale)
    w = Warehouse(spark, folder)
    last = {}
    for s in helpers.table(folder, "spend_snapshots"):
        key = s["advertiser_id"], s["package_name"], s["stat_date"]
        if s["country"] == "ALL" and (key not in last or s["record_date"] > last[key]["record_date"]):
            last[key] = s
    apps = sorted(helpers.table(folder, "ad_apps"), key=lambda a: -a["id"])
    by_package = {a["package_name"]: a["client_id"] for a in apps}
    by_app = {a["app_id"]: a["client_id"] for a in apps}
    # A null package names no app.
    by_package.pop(None, None)
    want = defaultdict(lambda: [0, 0, 0])
    for (_, package, day), s in last.items():
        sums = want[day.replace(day=1), by_package.get(package)]
        sums[0] += s["cost"]
        sums[1] += s["iaa"]
    by_app |= {a["app_id"]: a["client_id"] for a in reports.ingest.discover_apps(w.t.earnings_pages, w.t.ad_apps).collect()}
    for e in w.earnings_rollup.where("ad_type = 'ALL'").collect():
        want[e.stat_date.replace(day=1), by_app[e.app_id]][2] += e.earnings
    rows = reports.monthly_statement(spark, folder).collect()
    assert {(r.month, r.client_id): [r.cost, r.iaa, r.earnings] for r in rows} == want and len(rows) == len(want)
    assert all(r.profit == r.earnings - r.cost for r in rows)


def plan(steps, windows):
    return json.dumps({
        "budgets": [{"add_budget": add, "budget": 1, "from_budget": start} for start, add in steps],
        "requirements": [{"from": a, "to": b, "roi": roi, "max_budget": most} for a, b, roi, most in windows],
    })


def test_budget_increases(spark):
    day = [("9:00", "12:00", 0.5, 1000)]
    cases = {
        "none": (None, "no plan", None), "text": ("{", "no plan", None), "object": ("{}", "invalid", None),
        "zero": (plan([(1, 0)], day), "invalid", None), "half": (plan([(1, 10.5)], day), "invalid", None),
        "night": (plan([(1, 10)], [("0:00", "3:00", 0.5, 1000)]), "time", None),
        "poor": (plan([(1, 10)], [("9:00", "12:00", 0.9, 1000)]), "return", None),
        "cheap": (plan([(101, 10)], day), "cost", None), "full": (plan([(1, 10)], [("9:00", "12:00", 0.5, 300)]), "limit", None),
        "tie": (plan([(5, 7), (50, 10), (50, 20), (101, 30)], day), "raised", 310),
        "most": (plan([(1, 5000)], day), "raised", 1000), "gone": (plan([(1, 10)], day), "unknown", None),
    }
    apps = spark.createDataFrame([(n, k, v[0]) for n, (k, v) in enumerate(cases.items())], "id long, package_name string, budget_plan string")
    stats = spark.createDataFrame([(k, k, "a") for k in cases], "package_name string, campaign_id string, advertiser_id string")
    stats = stats.selectExpr("*", "cast(80 as decimal(18,6)) iaa", "cast(100 as decimal(18,6)) cost", "3L active")
    campaigns = spark.createDataFrame([(k, 300) for k in cases if k != "gone"], "campaign_id string, today_daily_budget long")
    decided = budget_increases(stats, apps, campaigns, AS_OF)
    assert {r.campaign_id: (r.outcome, r.new_budget) for r in decided.collect()} == {k: v[1:] for k, v in cases.items()}
    assert {r.campaign_id for r in budget_changes(decided).collect()} == {"tie", "most"}


def test_budget_job_covers_todays_campaigns(spark, data):
    rows = operations.budget_increases(spark, data("sf0.1"))
    assert rows.count() == Warehouse(spark, data("sf0.1"), AS_OF).campaign_stats.count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_pages_to_fetch_again(spark, data, scale):
    pages = helpers.table(data(scale), "spend_pages")
    reports_seen = defaultdict(list)
    for p in pages:
        reports_seen[p["advertiser_id"], p["range_start"], p["range_end"]].append(p)
    want = set()
    for key, landed in reports_seen.items():
        landed.sort(key=lambda p: (p["fetched_at"], p["page_id"]))
        last = {p["page"]: p for p in landed}
        want |= {(*key, n, "failed") for n, p in last.items() if helpers.spend_reason(p)}
        usable = [p for p in landed if not helpers.spend_reason(p)]
        total = json.loads(usable[-1]["body"])["data"].get("page_info", {}).get("total_page") if usable else None
        want |= {(*key, n, "missing") for n in range(1, (total or 0) + 1) if n not in last}
    rows = operations.report_refetch_list(spark, data(scale)).where("source = 'spend'").drop("source").collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) and want


def test_pages_that_never_arrived(spark):
    body = lambda total: json.dumps({"code": "0", "data": {"page_info": {"total_page": total}, "list": []}})
    day, at = dt.date(2025, 5, 1), lambda h: dt.datetime(2025, 5, 2, h)
    landed = [
        # The latest usable page says 4, though an earlier one said 9 and a failed one 7.
        ("p1", "a", 1, at(1), 200, body(9)), ("p2", "a", 3, at(2), 200, body(4)), ("p3", "a", 2, at(3), 500, body(7)),
        ("p4", "b", 1, at(1), 200, body("3")), ("p5", "c", 1, at(1), 200, body(3)), ("p6", "c", 1, at(2), 200, body(None)),
    ]
    schema = "page_id string, {} string, page int, fetched_at timestamp, http_status int, body string"
    spend = spark.createDataFrame(landed, schema.format("advertiser_id")).selectExpr("*", "date'2025-05-01' range_start", "date'2025-05-01' range_end")
    earnings = spark.createDataFrame(landed[:1], schema.format("client_id")).selectExpr("*", "date'2025-05-01' stat_date")
    owed = operations.gaps.report_pages_owed(operations.classify_spend_pages(spend), operations.classify_earnings_pages(earnings))
    assert {(r.source, r.account_id, r.page, r.reason) for r in owed.collect()} == {
        ("spend", "a", 2, "failed"), ("spend", "a", 4, "missing"), *(("earnings", "a", n, "missing") for n in range(2, 10)),
    }
    assert {r.range_end for r in owed.collect()} == {day}
