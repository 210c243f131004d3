"""Jobs against plain Python readings of the same tables."""

import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import helpers
from conftest import rows_of
from spendwise.plans import ingest, operations, reports
from spendwise.plans.warehouse import Warehouse
from spendwise.sinks.export import CSV_HEADER
from spendwise.sources.api_pages import ASSET_FIELDS

PACKAGE = "com.lumenforge.tilecrush"
TODAY, YESTERDAY = dt.date(2025, 6, 1), dt.date(2025, 5, 31)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data):
    return data(request.param)


@pytest.fixture(scope="module")
def facts(folder):
    return list(helpers.spend_facts(helpers.table(folder, "spend_pages")).values())


@pytest.fixture(scope="module")
def earned(spark, folder):
    return Warehouse(spark, folder).earnings_rollup.collect()


def sums(rows, key, values):
    """Totals of ``values`` by ``key``."""
    out = defaultdict(lambda: [0] * len(values))
    for r in rows:
        out[key(r)] = [a + r[v] for a, v in zip(out[key(r)], values)]
    return {k: tuple(v) for k, v in out.items()}


def pages_of(folder, kind):
    """Usable landed responses of a kind with their bodies, in order of arrival."""
    for p in sorted(helpers.table(folder, "api_pages"), key=lambda p: (p["fetched_at"], p["page"], p["page_id"])):
        if p["kind"] == kind and p["http_status"] == 200 and p["body"] is not None:
            try:
                yield p, json.loads(p["body"])
            except ValueError:
                pass


def package_rollup(facts):
    rows = [f | {"country": c} for f in facts for c in (f["country"] or "UNKNOWN", "ALL")]
    key = lambda r: (r["package_name"], r["stat_date"], r["country"])
    return {k: v for k, v in sums(rows, key, ["cost", "attribution_income_iaa", "active_count"]).items() if any(v)}


def test_package_rollup(spark, folder, facts):
    rows = ingest.package_rollup(spark, folder).collect()
    assert {(r.package_name, r.stat_date, r.country): (r.cost, r.iaa, r.active) for r in rows} == package_rollup(facts)


def test_package_snapshots_take_the_days_rollup(spark, folder, facts):
    want = {
        (s["package_name"], s["country"], s["stat_date"], s["record_date"]): (s["cost"], s["iaa"], s["active"])
        for s in helpers.table(folder, "package_snapshots")
    }
    for (package, day, country), values in package_rollup(facts).items():
        if TODAY - dt.timedelta(90) <= day <= TODAY:
            want[package, country, day, min(TODAY, max(day, YESTERDAY))] = values
    rows = ingest.package_snapshot_refresh(spark, folder).collect()
    assert {(r.package_name, r.country, r.stat_date, r.record_date): (r.cost, r.iaa, r.active) for r in rows} == want
    assert len(rows) == len(want)


def fires(rule, cost, iaa, active):
    enough = rule["active_count"] is None or active >= rule["active_count"]
    spent = rule["min_cost"] <= cost and (rule["max_cost"] is None or cost <= rule["max_cost"])
    roas = float(iaa) / float(cost) if cost else math.inf if iaa > 0 else math.nan
    need = rule["require_roas"]
    passes = {1: roas < need, 2: roas > need, 3: roas <= need, 4: roas >= need}.get(rule["operator"], False)
    return (enough or spent) and passes and rule["operation"] in (1, 2)


def test_rule_backtest(spark, folder, facts):
    stats = sums(facts, lambda f: (f["stat_date"], f["campaign_id"], f["advertiser_id"], f["package_name"]), ["cost", "attribution_income_iaa", "active_count"])
    want = set()
    for rule in helpers.table(folder, "pause_rules"):
        scope = {a.strip() for a in (rule["advertisers"] or "").split(",")} - {""}
        if rule["enabled"]:
            want |= {(k[0], rule["id"], rule["operation"], *k[1:], *v) for k, v in stats.items() if k[2] in scope and fires(rule, *v)}
    rows = operations.rule_backtest(spark, folder).drop("roas").collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 0


def test_budget_plans_of_todays_campaigns(spark, folder, facts):
    plans = {}
    for a in sorted(helpers.table(folder, "ad_apps"), key=lambda a: a["id"]):
        try:
            json.loads(a["budget_plan"] or "")
            plans[a["package_name"]] = (a["id"], a["budget_plan"])
        except ValueError:
            pass
    plans.pop(None, None)
    today = {(f["package_name"], f["campaign_id"], f["advertiser_id"]) for f in facts if f["stat_date"] == TODAY}
    rows = operations.attach_budget_plans(spark, folder).collect()
    got = {(r.package_name, r.campaign_id, r.advertiser_id): (r.pid, r.budget_plan) for r in rows}
    assert got == {k: plans.get(k[0], (None, None)) for k in today} and len(rows) == len(today)


def test_package_resolution(spark, folder, facts):
    apps = helpers.table(folder, "ad_apps")
    unknown = {f["package_name"] for f in facts} - {a["package_name"] for a in apps}
    assert {r[0] for r in operations.unknown_packages(spark, folder).collect()} == unknown
    latest = {(p["package_name"], p["client_id"]): d.get("appids") for p, d in pages_of(folder, "package_lookup") if str(d.get("ret", {}).get("code")) == "0"}
    found = defaultdict(list)
    for (package, _), ids in latest.items():
        if ids and package in unknown:
            found[ids[0]["value"]].append(package)
    want = {(a["id"], a["app_id"], min(found[a["app_id"]]) if a["app_id"] in found else a["package_name"]) for a in apps}
    assert {tuple(r) for r in operations.package_resolution(spark, folder).collect()} == want


def test_asset_library(spark, folder):
    library = {a["file_hash_sha256"]: a for a in helpers.table(folder, "local_assets")}
    links = defaultdict(set, {h: {(x["remote_asset_id"], x["advertiser_id"]) for x in a["links"]} for h, a in library.items()})
    attributes = {h: tuple(a[ours] for _, ours, _ in ASSET_FIELDS) for h, a in library.items()}
    for p, d in pages_of(folder, "assets"):
        for x in d["data"]["creative_asset_infos"] if str(d.get("code")) == "200" else ():
            links[x["file_hash_sha256"]].add((int(x["asset_id"]), p["advertiser_id"]))
            attributes.setdefault(x["file_hash_sha256"], tuple(x.get(theirs) for theirs, _, _ in ASSET_FIELDS))
    rows = ingest.asset_sync(spark, folder).collect()
    assert {r.file_hash_sha256: {tuple(x) for x in r.links} for r in rows} == links
    text = lambda values: [None if v is None else str(v) for v in values]
    assert {r.file_hash_sha256: text(r[ours] for _, ours, _ in ASSET_FIELDS) for r in rows} == {h: text(v) for h, v in attributes.items()}
    assert len({r.id for r in rows}) == len(rows) == len(links) > len(library)
    assert all(r.id == library[r.file_hash_sha256]["id"] for r in rows if r.file_hash_sha256 in library)


def test_analytics_apps(spark, folder):
    want = {a["appkey"]: (a["name"], a["package_name"], a["key_id"]) for a in helpers.table(folder, "analytics_apps")}
    for p, d in pages_of(folder, "analytics_apps"):
        for x in d["appInfos"]:
            _, package, key = want.get(x["appkey"], (None, None, None))
            want[x["appkey"]] = (x["name"], package, p["key_id"] if key is None else key)
    rows = ingest.analytics_app_sync(spark, folder).collect()
    got = {r.appkey: (r.name, r.package_name, r.key_id) for r in rows}
    assert got == want and len(rows) == len(want)


def test_countries_of_usable_pages(spark, folder):
    bad = {r.page_id for r in ingest.earnings_page_rejects(spark, folder).collect()}
    bodies = [json.loads(p["body"]) for p in helpers.table(folder, "earnings_pages") if p["page_id"] not in bad]
    want = {(r["country"],) for b in bodies for r in b["data"]["list"]}
    assert rows_of(ingest.discover_countries(spark, folder)) == sorted(want)


def test_placements_and_durations(spark, folder):
    named = ("Banner", "Interstitial", "Rewarded video")
    placements = ingest.placement_sync(spark, folder)
    want = [r for r in rows_of(placements) if r[placements.columns.index("creative_size_name")] in named]
    assert rows_of(operations.important_placements(spark, folder), placements.columns) == want
    retention = ingest.retention_ingest(spark, folder).collect()
    want = sorted((r.appkey, YESTERDAY) for r in retention if r.stat_date == YESTERDAY and not r.duration)
    assert rows_of(operations.missing_durations(spark, folder), ["appkey", "stat_date"]) == want


def test_earnings_reports(spark, folder, earned):
    apps = {a["app_id"]: a for a in helpers.table(folder, "ad_apps")}
    labels = {a["client_id"]: a["remark"] for a in helpers.table(folder, "ad_accounts")}
    for job, rows in ((reports.earnings_by_app, [r for r in earned if r.ad_type == "ALL"]), (reports.earnings_by_app_compat, earned)):
        want = {}
        for app, (total,) in sums(rows, lambda r: r.app_id, ["earnings"]).items():
            a = apps.get(app, {"app_name": None, "client_id": None})
            if total > 0:
                want[app] = (a["app_name"], labels.get(a["client_id"]), total)
        got = job(spark, folder).collect()
        assert {r.app_id: (r.app_name, r.remark, r.earnings) for r in got} == want and len(got) == len(want) > 0
    mine = {i for i, a in apps.items() if a["package_name"] == PACKAGE}
    want = {tuple(r) for r in earned if r.app_id in mine and r.stat_date == YESTERDAY and r.ad_type != "ALL"}
    got = reports.ad_type_breakdown(spark, folder).select(*earned[0].__fields__)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)

    snapshots = [s for s in helpers.table(folder, "spend_snapshots") if s["package_name"] == PACKAGE and s["country"] == "ALL"]
    days = sums([r for r in earned if r.app_id in mine and r.ad_type == "ALL"], lambda r: r.stat_date, ["earnings"])
    cohorts = sums(snapshots, lambda s: (s["stat_date"], s["record_date"]), ["cost", "active", "iaa"])
    got = reports.roas_curve(spark, folder).select("stat_date", "record_date", "cost", "active", "iaa", "earnings")
    assert {tuple(r) for r in got.collect()} == {(*k, *v, *days.get(k[0], (None,))) for k, v in cohorts.items()}


def test_intraday_points_are_todays_polls(spark, folder):
    polls = [r | {"time": r["_arr"][0]} for r in helpers.spend_rows(helpers.table(folder, "spend_pages"))]
    polls = [r for r in polls if r["package_name"] == PACKAGE and r["stat_date"] == r["time"].date()]
    want = sums(polls, lambda r: (r["advertiser_id"], r["stat_date"], r["time"].strftime("%H:%M")), ["cost", "attribution_income_iaa"])
    rows = reports.intraday_roas(spark, folder).collect()
    assert {(r.advertiser_id, r.stat_date, r.time): (r.cost, r.iaa) for r in rows} == want and len(rows) == len(want)


def test_exported_report(spark, folder):
    rows, report = reports.export_report(spark, folder), reports.add_kpis(spark, folder)
    assert rows.columns == CSV_HEADER and rows.where("Revenue is null or `App Name` is null").count() == 0
    names = ["Cost", "Active", "IAA", "Revenue"]
    got = rows.agg(F.count("*"), *[F.sum(F.col(n).cast("decimal(18,6)")) for n in names]).first()
    assert tuple(got) == tuple(report.agg(F.count("*"), *[F.sum(n) for n in ("cost", "active", "iaa", "earnings")]).first())
