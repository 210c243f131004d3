"""Forecasts, effects of rules, owners' reports, the daily close and the store."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import helpers
from conftest import rows_of
from spendwise.operators import filters
from spendwise.plans import close, ingest, reports
from spendwise.plans.warehouse import Warehouse
from spendwise.sinks.store import Store


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revenue_forecast(spark, data, scale):
    folder = data(scale)
    sums = defaultdict(lambda: [0, 0])
    for s in helpers.table(folder, "spend_snapshots"):
        if s["country"] == "ALL" and s["record_date"] >= s["stat_date"]:
            total = sums[(s["package_name"], s["stat_date"]), (s["record_date"] - s["stat_date"]).days]
            total[0] += s["cost"]
            total[1] += s["iaa"]
    growth = {}
    for age in range(30):
        both = [(sums[c, age][1], sums[c, age + 1][1]) for c, a in list(sums) if a == age and (c, age + 1) in sums]
        sooner, later = sum(x for x, _ in both), sum(y for _, y in both)
        growth[age] = float(later) / float(sooner) if sooner else 1.0
    last = {c: max(a for d, a in sums if d == c) for c in {c for c, _ in sums}}
    rows = {(r.package_name, r.stat_date): r for r in reports.revenue_forecast(spark, folder).collect()}
    assert rows.keys() == last.keys()
    for c, age in last.items():
        cost, iaa = sums[c, age]
        grown = float(iaa)
        for a in range(age, 30):
            grown *= growth[a]
        r = rows[c]
        assert (r.age, r.cost, r.iaa) == (age, cost, iaa)
        assert (r.forecast_iaa, r.forecast_roas) == pytest.approx((grown, grown / float(cost) if cost > 0 else 0))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rule_effect(spark, data, scale):
    folder = data(scale)
    facts = helpers.spend_facts(helpers.table(folder, "spend_pages")).values()
    acts = {(e["task_id"], e["stat_date"], e["operation"], e["campaign_id"]) for e in helpers.table(folder, "ops_log") if e["kind"] == "rule_action" and e["campaign_id"] is not None}
    want = set()
    for task, day, operation, campaign in acts:
        row = [task, day, operation, campaign]
        for first, last in ((-7, -1), (1, 7)):
            near = [f for f in facts if f["campaign_id"] == campaign and first <= (f["stat_date"] - day).days <= last]
            row += [sum(f["cost"] for f in near), sum(f["attribution_income_iaa"] for f in near)]
        want.add(tuple(row))
    rows = reports.rule_effect(spark, folder).collect()
    assert {tuple(r)[:6] + tuple(r)[7:9] for r in rows} == want and len(rows) == len(want)


def test_owner_report_is_the_flagship_report_of_each_owner(spark, data):
    folder = data("sf0.01")
    rows = reports.owner_report(spark, folder)
    w = Warehouse(spark, folder)
    spend = filters.report_filter(filters.current_snapshot(w.t.spend_snapshots, w.today), start=dt.date(2025, 5, 1), end=dt.date(2025, 5, 31))
    owned = spend.join(w.t.advertisers.where("owner_uid is not null"), "advertiser_id")
    # A package with several apps or appkeys counts once for each of them.
    apps = w.t.ad_apps.groupBy("package_name").agg(F.count("*").alias("a"))
    keys = w.t.analytics_apps.groupBy("package_name").agg(F.count("*").alias("k"))
    times = F.coalesce("a", F.lit(1)) * F.coalesce("k", F.lit(1))
    want = owned.join(apps, "package_name", "left").join(keys, "package_name", "left").groupBy("owner_uid").agg(F.sum(F.col("cost") * times))
    got = {r[0]: r[1] for r in rows.groupBy("owner_uid").agg(F.sum("cost")).collect()}
    assert got == {r[0]: r[1] for r in want.collect()} and got


def test_daily_close_reports_on_refreshed_tables(spark, data):
    folder = data("sf0.001")
    store, w = Store.fresh(spark, "close-test"), Warehouse(spark, folder)
    first = rows_of(close.close_day(store, w))
    assert rows_of(close.close_day(store, w)) == first and first
    fresh = ingest.spend_snapshot_refresh(spark, folder)
    today = fresh.where("country = 'ALL' and record_date >= date'2025-05-31'").agg(F.sum("cost")).first()[0]
    packages = store.read("app_report").groupBy("package_name").agg(F.min("cost"), F.count("*")).where("package_name is not null")
    assert packages.count() > 0 and store.read("app_report").agg(F.sum("cost")).first()[0] >= today
    for name in ("spend_page_rejects", "earnings_page_rejects", "daily_earnings", "retention", "countries"):
        assert store.exists(name)


def test_failed_write_leaves_the_old_table_readable(spark):
    store = Store.fresh(spark, "store-test")
    old = store.write(spark.range(5).withColumn("day", F.lit("a")), "t", partition_by="day")
    broken = spark.range(9).select((F.lit(1) / (F.col("id") - 7)).cast("long").alias("id"), F.lit("a").alias("day"))
    with pytest.raises(Exception):
        store.write(broken, "t", partition_by="day")
    assert store.read("t").count() == 5
    store.write(spark.range(2).withColumn("day", F.lit("b")), "t", partition_by="day")
    store.append(spark.range(1).withColumn("day", F.lit("c")), "u")
    assert (store.read("t").count(), old.count(), store.read("u").count()) == (7, 5, 1)
    store.write(store.read("t").where("id = 0"), "t", partition_by="day")
    assert store.read("t").count() == 2 and sorted(store.partitions("t")) == ["a", "b"]
    store.clean()
    assert store.read("t").count() == 2
