"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<name>.sql`` file computes the result of the job of that name
over the warehouse tables registered as views under their own names; the
tests compare job and SQL. Jobs whose work is JSON parsing are checked
against brute-force readers instead.
"""

from __future__ import annotations

from importlib import resources

# SQL files whose result is the whole output of the job of the same name.
FULL_RESULT = [
    "current_snapshot",
    "first_day_revenue",
    "report_filter",
    "report_count_compat",
    "revenue_maturation",
    "snapshot_restatements",
    "search_assets",
    "match_assets",
    "missing_loads",
    "unbound_apps",
    "app_catalog",
    "advertiser_owners",
    "reassign_advertisers",
    "update_by_key",
    "delete_by_key",
    "list_ad_requests",
    "action_history",
    "due_rules",
]


def sql_text(name: str) -> str:
    return resources.files("spendwise.plans").joinpath("sql", f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    return {name: sql_text(name) for name in FULL_RESULT}
