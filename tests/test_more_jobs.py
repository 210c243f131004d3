"""Streamed planning, activity ingest and rule-cycle retries."""

import datetime as dt
import json

from pyspark.sql import functions as F

import helpers
from conftest import rows_of
from spendwise.operators import rollups
from spendwise.plans import ingest, operations, streams
from spendwise.plans.warehouse import Warehouse
from spendwise.sinks.store import Store
from spendwise.streaming import requests


def test_stream_ad_requests_plans_each_ad_once(spark, sf001):
    streamed = streams.stream_ad_requests(spark, sf001)
    assert streamed.groupBy("id").count().filter("count > 1").count() == 0
    assert rows_of(streamed) == rows_of(operations.plan_ad_groups(spark, sf001))


def test_backlog_is_planned_at_once_in_polls(spark, sf001):
    w, store = Warehouse(spark, sf001), Store.fresh(spark, "ad-backlog")
    # Made-up requests of two ads each; every fifth has an ad without a valid budget.
    rows = [(2 * i + j, f"r{i:02}", "a", dt.datetime(2025, 5, 1) + dt.timedelta(minutes=i), json.dumps({"app": "x", "budget": "0" if i % 5 == j else "7"}))
            for i in range(50) for j in range(2)]
    batch = spark.createDataFrame(rows, "id long, request_id string, advertiser_id string, create_time timestamp, create_params string")
    requests.ad_request_handler(store, w.t.ad_apps, w.today)(batch.withColumn("campaign_id", F.lit(None).cast("long")), 0)
    writes = []
    store.append, append = lambda df, name: (writes.append(name), append(df, name))[1], store.append
    requests.drain_pending(store, w.t.ad_apps, w.today)
    assert sorted(writes) == ["ad_group_plans", "skipped_ads"]
    done = store.read("ad_group_plans").select("id", "poll").union(store.read("skipped_ads").select("id", "poll")).collect()
    assert sorted((r.id, r.poll) for r in done) == [(i, i // 16) for i in range(100)]
    requests.drain_pending(store, w.t.ad_apps, w.today)
    assert len(writes) == 2


def test_activity_brute_force(spark, sf0001):
    want = {}
    for p in helpers.table(sf0001, "api_pages"):
        if p["kind"] != "activity" or p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            d = json.loads(p["body"])
        except ValueError:
            continue
        for pos, block in enumerate([d.get("todayData"), d.get("yesterdayData")]):
            fields = ["activityUsers", "totalUsers", "launches", "newUsers"]
            if not isinstance(block, dict) or block.get("date") is None or any(block.get(f) is None for f in fields):
                continue
            k = (p["appkey"], dt.date.fromisoformat(block["date"]))
            arr = (p["fetched_at"], p["page_id"], pos)
            if k not in want or want[k][0] < arr:
                want[k] = (arr, tuple(block[f] for f in fields))
    got = {(r.appkey, r.stat_date): (r.activityUsers, r.totalUsers, r.launches, r.newUsers)
           for r in ingest.activity_ingest(spark, sf0001).collect()}
    assert got == {k: v[1] for k, v in want.items()}


def test_retried_rule_cycle_adds_nothing(spark, sf001):
    w = Warehouse(spark, sf001)
    store = Store.fresh(spark, "rule-retry")
    store.write(w.t.ops_log, "ops_log")
    stats = rollups.campaign_stats(w.spend_facts, w.today)
    operations.run_rule_cycle(store, w, stats, w.as_of)
    after_one = store.read("ops_log").count()
    operations.run_rule_cycle(store, w, stats, w.as_of)
    assert store.read("ops_log").count() == after_one
    new = store.read("ops_log").join(w.t.ops_log.select("entry_id"), "entry_id", "left_anti")
    assert new.select("entry_id").distinct().count() == new.count()
    assert new.filter(F.col("kind") == "rule_run").count() == operations.due_rules(spark, sf001).count()


def test_retention_brute_force(spark, sf0001):
    bound = {a["appkey"] for a in helpers.table(sf0001, "analytics_apps") if a["package_name"] is not None}
    ret, dur = {}, {}
    for p in helpers.table(sf0001, "api_pages"):
        if p["http_status"] != 200 or p["body"] is None or p["appkey"] not in bound:
            continue
        try:
            d = json.loads(p["body"])
        except ValueError:
            continue
        if p["kind"] == "retention":
            for pos, e in enumerate(d.get("retentionInfo") or []):
                k = (p["appkey"], dt.date.fromisoformat(e["date"]))
                rates = (e.get("retentionRate") or []) + [None] * 9
                arr = (p["fetched_at"], p["page_id"], pos)
                if k not in ret or ret[k][0] < arr:
                    ret[k] = (arr, (e.get("totalInstallUser"), *rates[:9]))
        elif p["kind"] == "duration" and isinstance(d.get("average"), int) and not isinstance(d.get("average"), bool):
            k = (p["appkey"], p["req_date"])
            arr = (p["fetched_at"], p["page_id"])
            if k not in dur or dur[k][0] < arr:
                dur[k] = (arr, d["average"])
    got = {(r.appkey, r.stat_date): (r.install, r.duration, r.r1, r.r30)
           for r in ingest.retention_ingest(spark, sf0001).collect()}
    want = {}
    for k in set(ret) | set(dur):
        vals = ret[k][1] if k in ret else (None,) * 10
        want[k] = (vals[0], dur[k][1] if k in dur else None, vals[1], vals[9])
    assert got == want


STRING_FIELDS = ["campaign_id", "campaign_name", "campaign_status", "campaign_daily_budget_status",
                 "user_balance_status", "product_type", "created_time", "show_status"]
LATEST = ["campaign_name", "campaign_status", "campaign_daily_budget_status", "user_balance_status",
          "show_status", "today_daily_budget"]


def _valid(item):
    if not isinstance(item, dict):
        return False
    b = item.get("today_daily_budget")
    if not isinstance(b, int) or isinstance(b, bool):
        return False
    if any(not isinstance(item.get(f), str) for f in STRING_FIELDS):
        return False
    return all(item.get(f) is None or isinstance(item.get(f), str)
               for f in ("campaign_type", "sync_flow_resource_searchad"))


def test_campaign_sync_brute_force(spark, odd):
    seen = {}
    for p in helpers.table(odd, "api_pages"):
        if p["kind"] != "campaigns" or p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            d = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(d, dict) or d.get("code") != "200":
            continue
        for pos, item in enumerate(((d.get("data") or {}).get("data")) or []):
            if _valid(item):
                seen.setdefault(item["campaign_id"], []).append(((p["fetched_at"], p["page"], pos, p["page_id"]), p["advertiser_id"], item))
    got = {r.campaign_id: r for r in ingest.campaign_sync(spark, odd).collect()}
    assert set(got) == set(seen)
    for cid, arr in seen.items():
        last = max(arr, key=lambda x: x[0])
        first = min(arr, key=lambda x: x[0])
        r = got[cid]
        assert r.advertiser_id == first[1] and r.created_time == first[2]["created_time"]
        assert all(r[c] == last[2][c] for c in LATEST)


def test_audience_sync_brute_force(spark, odd):
    seen = {}
    for p in helpers.table(odd, "api_pages"):
        if p["kind"] != "audiences" or p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            d = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(d, dict) or d.get("code") != "200":
            continue
        for pos, item in enumerate(((d.get("data") or {}).get("data")) or []):
            if isinstance(item, dict) and isinstance(item.get("targeting_id"), int):
                seen.setdefault(item["targeting_id"], []).append(((p["fetched_at"], p["page"], pos, p["page_id"]), p["advertiser_id"], item))

    def joined(item, key):
        vals = (item.get(key) or {}).get("value")
        return ",".join(vals) if vals is not None else ""

    got = {r.targeting_id: r for r in ingest.audience_sync(spark, odd).collect()}
    assert set(got) == set(seen)
    for tid, arr in seen.items():
        last = max(arr, key=lambda x: x[0])[2]
        r = got[tid]
        assert r.advertiser_id == min(arr, key=lambda x: x[0])[1]
        assert r.targeting_description == (last.get("targeting_description") or "")
        assert (r.country, r.gender, r.age, r.language) == tuple(
            joined(last, k) for k in ("current_custom_location_struct", "gender_struct", "age_struct", "language_struct"))


def test_missing_pages_brute_force(spark, odd):
    import math

    totals, have = {}, set()
    for p in helpers.table(odd, "api_pages"):
        if p["kind"] not in ("campaigns", "assets") or p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            d = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(d, dict) or d.get("code") != "200":
            continue
        k = (p["kind"], p["advertiser_id"])
        t = (d.get("data") or {}).get("total")
        if isinstance(t, int):
            totals[k] = max(totals.get(k, t), t)
        have.add((*k, p["page"]))
    want = {(*k, n) for k, t in totals.items() for n in range(1, math.ceil(t / 50) + 1)} - have
    got = {(r.kind, r.advertiser_id, r.page) for r in operations.missing_pages(spark, odd).collect()}
    assert got == want


def test_discover_apps_brute_force(spark, odd):
    fields = ["app_id", "app_name", "placement_id", "placement_name", "ad_type", "country", "stat_datetime",
              "earnings", "reached_ad_requests", "matched_reached_ad_requests", "show_count", "click_count",
              "click_through_rate", "ad_requests_match_rate", "ad_requests_show_rate"]
    known = {a["app_id"] for a in helpers.table(odd, "ad_apps")}
    best = {}
    for p in helpers.table(odd, "earnings_pages"):
        if p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            d = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(d, dict) or d.get("code") != "0" or d.get("data") is None:
            continue
        rows = d["data"].get("list") or []
        if any(any(r.get(f) is None for f in fields) for r in rows):
            continue
        last_name = {}
        for r in rows:
            last_name[r["app_id"]] = r["app_name"]
        for app, name in last_name.items():
            key = (p["fetched_at"], p["page_id"])
            if app not in best or key < best[app][0]:
                best[app] = (key, name, p["client_id"])
    want = {a: (v[1], v[2]) for a, v in best.items() if a not in known}
    got = {r.app_id: (r.app_name, r.client_id) for r in ingest.discover_apps(spark, odd).collect()}
    assert got == want


def test_package_lookups_and_candidates(spark, odd):
    latest, ruled_out = {}, set()
    for p in helpers.table(odd, "api_pages"):
        if p["kind"] != "package_lookup" or p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            d = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(d, dict) or (d.get("ret") or {}).get("code") != 0:
            continue
        k = (p["package_name"], p["client_id"])
        ids = d.get("appids") or []
        if not ids:
            ruled_out.add(k)
        if k not in latest or latest[k][0] < (p["fetched_at"], p["page_id"]):
            latest[k] = ((p["fetched_at"], p["page_id"]), ids)
    want = {k: ("bound", v[1][0]["value"]) if v[1] else ("miss", None) for k, v in latest.items()}
    got = {(r.package_name, r.client_id): (r.outcome, r.app_id) for r in operations.apply_package_lookups(spark, odd).collect()}
    assert got == want
    unknown = {r.package_name for r in operations.unknown_packages(spark, odd).collect()}
    capable = {a["client_id"] for a in helpers.table(odd, "ad_accounts") if a["connect_client_id"] is not None}
    want_pairs = {(pk, c) for pk in unknown for c in capable} - ruled_out
    got_pairs = {(r.package_name, r.client_id) for r in operations.package_candidates(spark, odd).collect()}
    assert got_pairs == want_pairs


def test_skipped_campaign_items(spark, odd):
    """Against a plain reading of the landed pages."""
    import json

    from helpers import table
    from spendwise.plans.operations import skipped_campaign_items

    text = ["campaign_id", "campaign_name", "campaign_status", "campaign_daily_budget_status", "user_balance_status",
            "product_type", "created_time", "show_status"]

    def good(item):
        return (
            isinstance(item, dict) and type(item.get("today_daily_budget")) is int
            and all(isinstance(item.get(f), str) for f in text)
            and all(isinstance(item.get(f), str | None) for f in ("campaign_type", "sync_flow_resource_searchad"))
        )

    want = {}
    for p in table(odd, "api_pages"):
        if p["kind"] == "campaigns" and p["http_status"] == 200:
            try:
                d = json.loads(p["body"] or "")
            except ValueError:
                continue
            items = (d.get("data") or {}).get("data") if d.get("code") == "200" else None
            if isinstance(items, list):
                want[p["page_id"]] = sum(not good(i) for i in items)
    assert {r.page_id: r.skipped for r in skipped_campaign_items(spark, odd).collect()} == want
