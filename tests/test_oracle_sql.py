"""Jobs against their expected-result SQL, evaluated by DuckDB on the same tables."""

import math
import os
from decimal import Decimal

import duckdb
import pytest

from conftest import data_dir
from spendwise.plans import operations, oracles, reports

TABLES = ["spend_snapshots", "ad_apps", "analytics_apps", "ad_accounts", "advertisers",
          "pause_rules", "ops_log", "ad_requests", "local_assets"]

JOBS = {
    "current_snapshot": reports.current_snapshot,
    "first_day_revenue": reports.first_day_revenue,
    "report_filter": reports.report_filter,
    "report_count_compat": reports.report_count_compat,
    "revenue_maturation": reports.revenue_maturation,
    "snapshot_restatements": reports.snapshot_restatements,
    "search_assets": operations.search_assets,
    "match_assets": operations.match_assets,
    "missing_loads": operations.missing_loads,
    "unbound_apps": operations.unbound_apps,
    "app_catalog": operations.app_catalog,
    "advertiser_owners": operations.advertiser_owners,
    "reassign_advertisers": operations.reassign_advertisers,
    "update_by_key": operations.update_by_key,
    "delete_by_key": operations.delete_by_key,
    "list_ad_requests": operations.list_ad_requests,
    "action_history": operations.action_history,
    "due_rules": operations.due_rules,
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, scale):
    folder = os.path.join(data_dir(), scale)
    df = JOBS[name](spark, folder)
    got = [tuple(r) for r in df.collect()]
    rel = duck(folder).sql(oracles.sql_text(name))
    assert list(rel.columns) == df.columns
    assert canon(got) == canon(rel.fetchall())
    if name in ("list_ad_requests", "action_history", "search_assets"):
        key = df.columns[0]
        keys = [r[0] for r in got]
        assert keys == sorted(keys, reverse=name != "search_assets"), f"{name} not sorted by {key}"


def test_registered_sql_names_are_jobs():
    assert set(oracles.oracle_queries()) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spend_halves_match_sql(spark, scale):
    folder = os.path.join(data_dir(), scale)
    con = duck(folder)
    ov = reports.overview(spark, folder).select("stat_date", "cost").collect()
    assert canon([tuple(r) for r in ov]) == canon(con.sql(oracles.sql_text("overview_spend")).fetchall())
    tot = reports.report_totals(spark, folder).select("cost", "active", "iaa", "first_day_iaa").collect()
    assert canon([tuple(r) for r in tot]) == canon(con.sql(oracles.sql_text("report_totals_spend")).fetchall())
