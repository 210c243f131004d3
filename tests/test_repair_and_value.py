"""Repair of package snapshots and the value of an install, against plain readings."""

import datetime as dt
from collections import defaultdict

import pytest

import helpers
from spendwise.operators import install_value as iv
from spendwise.operators import snapshot_repair
from spendwise.plans import ingest, reports
from spendwise.plans.warehouse import Warehouse
from spendwise.sinks.store import Store

NONE = (None, None, None)
DAY = dt.date(2025, 5, 20)


def wanted_faults(snapshots, stored):
    first, last = min(s["record_date"] for s in stored), max(s["record_date"] for s in stored)
    key = lambda r: (r["package_name"], r["country"], r["stat_date"], r["record_date"])
    values = lambda r: (r["cost"], r["iaa"], r["active"])
    right = defaultdict(lambda: (0, 0, 0))
    for s in snapshots:
        if first <= s["record_date"] <= last:
            right[key(s)] = tuple(a + b for a, b in zip(right[key(s)], values(s)))
    right = {k: v for k, v in right.items() if any(v)}
    have = {key(s): values(s) for s in stored if any(values(s))}
    out = {}
    for k in right.keys() | have.keys():
        if right.get(k) != have.get(k):
            reason = "missing" if k not in have else "surplus" if k not in right else "different"
            out[k] = (reason, *have.get(k, NONE), *right.get(k, NONE))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_package_snapshots_are_repaired(spark, data, scale):
    t, store = Warehouse(spark, data(scale)).t, Store.fresh(spark, "repair-test")
    want = wanted_faults(helpers.table(data(scale), "spend_snapshots"), helpers.table(data(scale), "package_snapshots"))
    faults = ingest.restore_package_snapshots(store, t.spend_snapshots, t.package_snapshots).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in faults} == want and len(faults) == len(want) > 0
    assert ingest.restore_package_snapshots(store, t.spend_snapshots, t.package_snapshots).count() == 0


def test_repair_empties_days_and_fills_gaps(spark):
    schema = "package_name string, country string, stat_date date, record_date date, cost decimal(18,6), iaa decimal(18,6), active bigint"
    rows = lambda *r: spark.createDataFrame([("p", c, DAY, DAY + dt.timedelta(d), *map(helpers.Decimal, v[:2]), v[2]) for c, d, v in r], schema)
    stored = rows(("US", 0, (1, 1, 1)), ("US", 1, (5, 5, 5)), ("ZZ", 3, (0, 0, 0)), ("US", 3, (2, 2, 2)), ("BR", 3, (7, 0, 0)))
    # Day 0 is all surplus, day 2 was missed, day 4 lies outside the checked days.
    right = rows(("US", 1, (2, 2, 2)), ("US", 1, (3, 3, 3)), ("US", 2, (4, 0, 0)), ("US", 3, (2, 2, 1)), ("ZZ", 3, (0, 0, 9)), ("BR", 3, (7, 0, 0)), ("US", 4, (1, 1, 1)))
    store = Store.fresh(spark, "repair-days")
    faults = ingest.restore_package_snapshots(store, right, stored)
    assert {(r.country, (r.record_date - DAY).days, r.reason) for r in faults.collect()} == {
        ("US", 0, "surplus"), ("US", 2, "missing"), ("US", 3, "different"), ("ZZ", 3, "missing")}
    now = ingest.overlay(store, "package_snapshots", stored, "record_date").collect()
    assert sorted(((r.record_date - DAY).days, r.country, int(r.cost), r.active) for r in now) == [
        (1, "US", 5, 5), (2, "US", 4, 0), (3, "BR", 7, 0), (3, "US", 2, 1), (3, "ZZ", 0, 9)]
    assert ingest.restore_package_snapshots(store, right, stored).count() == 0
    assert ingest.restore_package_snapshots(Store.fresh(spark, "repair-none"), right, stored.limit(0)).count() == 0


def test_repair_uses_more_tasks_for_more_rows(spark, sf001, monkeypatch):
    t = Warehouse(spark, sf001).t
    monkeypatch.setattr(snapshot_repair, "ROWS", 1_000)
    faults = snapshot_repair.package_snapshot_faults(t.spend_snapshots, t.package_snapshots)
    rows = t.spend_snapshots.count() + t.package_snapshots.count()
    assert faults.rdd.getNumPartitions() >= rows // 1_000 > 50


def line(rates):
    """1 plus the sum over ages 1 to 30 of rates known at some ages only."""
    total, known = 1.0, sorted(rates)
    for age in range(1, 31):
        a, b = max(k for k in known if k <= age), min(k for k in known if k >= age)
        total += (rates[a] if a == b else rates[a] + (rates[b] - rates[a]) * (age - a) / (b - a)) / 100
    return total


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_install_value(spark, data, scale):
    w = Warehouse(spark, data(scale))
    retention, activity = w.retention.collect(), w.activity.collect()
    earnings = w.earnings_rollup.where("ad_type = 'ALL'").collect()
    current = [s for s in helpers.table(data(scale), "spend_snapshots") if s["record_date"] >= dt.date(2025, 5, 31) and s["country"] == "ALL"]
    keys, apps = defaultdict(set), defaultdict(set)
    for a in helpers.table(data(scale), "analytics_apps"):
        keys[a["package_name"]].add(a["appkey"])
    for a in helpers.table(data(scale), "ad_apps"):
        apps[a["package_name"]].add(a["app_id"])
    keys.pop(None, None)
    got = {r.package_name: r for r in reports.install_value(spark, data(scale)).collect()}
    assert got.keys() == keys.keys()
    near = lambda v: v if v is None else pytest.approx(v)
    for package, r in got.items():
        rates = {}
        for age in iv.AGES:
            known = [x for x in retention if x.appkey in keys[package] and x.install is not None and x[f"r{age}"] is not None]
            if sum(x.install for x in known):
                rates[age] = sum(x.install * x[f"r{age}"] for x in known) / sum(x.install for x in known)
        days = line(rates) if len(rates) == len(iv.AGES) else None
        users, earned = defaultdict(int), defaultdict(int)
        for x in activity:
            if x.appkey in keys[package]:
                users[x.stat_date] += x.activityUsers
        for x in earnings:
            if x.app_id in apps[package]:
                earned[x.stat_date] += x.earnings
        both = users.keys() & earned.keys()
        n = sum(users[d] for d in both)
        worth = float(sum(earned[d] for d in both)) / n if n else None
        mine = [s for s in current if s["package_name"] == package]
        active = sum(s["active"] for s in mine)
        cpi = float(sum(s["cost"] for s in mine)) / active if active > 0 else None
        assert (r.active_days, r.day_value, r.cpi) == (near(days), near(worth), near(cpi))
        assert r.install_value == near(None if days is None or worth is None else days * worth)
    assert any(r.install_value for r in got.values())
