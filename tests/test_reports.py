"""Flagship report family: SQL oracle given the derived inputs, and laws."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F
from spendwise.plans import reports
from spendwise.plans.warehouse import Warehouse
from test_oracle_sql import TABLES, canon


def test_report_laws(spark, sf001):
    rep = reports.app_report(spark, sf001)
    tot = reports.report_totals(spark, sf001).collect()[0]
    count = reports.report_count(spark, sf001).collect()[0]["total"]
    assert count == rep.count()
    packages = rep.groupBy("package_name").count()
    if packages.filter("count > 1").count() == 0:
        assert rep.agg(F.sum("cost")).collect()[0][0] == tot["cost"]
    page = reports.app_report_page(spark, sf001, size=2).collect()
    assert [r["rank"] for r in page] == list(range(1, len(page) + 1))
    costs = [r["cost"] for r in rep.collect() if r["cost"] is not None]
    assert page[0]["cost"] == max(costs)
    kpi = reports.add_kpis(spark, sf001).collect()
    for r in kpi:
        if r["cost"] and r["cost"] > 0:
            assert abs(r["roas"] - float(r["iaa"] / r["cost"])) < 1e-12
        else:
            assert r["roas"] == 0.0


def test_compat_doubles_earnings(spark, sf001):
    a = {r["stat_date"]: r["earnings"] for r in reports.overview(spark, sf001).collect()}
    b = {r["stat_date"]: r["earnings"] for r in reports.overview_compat(spark, sf001).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or b[k] == 2 * a[k]


def test_no_python_udfs_and_pushdown(spark, sf001):
    plan = reports.app_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    cur = reports.current_snapshot(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(record_date" in cur or "record_date" in cur.split("PushedFilters")[1][:200]


def test_roas_curve_compat_equals_literal_join(spark, sf001):
    w = Warehouse(spark, sf001)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    con.register("earnings_rollup", w.earnings_rollup.toPandas())
    want = con.sql("""
        SELECT s.stat_date, s.record_date, CAST(sum(s.cost) AS DECIMAL(18,6)), CAST(sum(s.active) AS BIGINT),
               CAST(sum(s.iaa) AS DECIMAL(18,6)), CAST(e.earnings AS DECIMAL(18,6))
        FROM spend_snapshots s
        LEFT JOIN (SELECT r.* FROM earnings_rollup r
                   WHERE r.app_id IN (SELECT app_id FROM ad_apps WHERE package_name = 'com.lumenforge.tilecrush')) e
          ON e.stat_date = s.stat_date
        WHERE s.package_name = 'com.lumenforge.tilecrush' AND s.country = 'ALL'
        GROUP BY s.stat_date, s.record_date, e.earnings
    """).fetchall()
    got = [tuple(r) for r in reports.roas_curve_compat(spark, sf001).collect()]
    assert canon(got) == canon(want)
