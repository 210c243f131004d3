"""Rule, catalog, completeness and planning jobs over a warehouse folder.

Every function takes ``(spark, tables)`` plus keyword parameters whose
defaults are the daily run's; jobs that change a table write the result to
a fresh :class:`~spendwise.sinks.store.Store` and return what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.operators import budgets, catalog, gaps, planning, rollups, rules
from spendwise.operators.tables import delete_by_key as _delete_by_key
from spendwise.operators.tables import number_rows
from spendwise.operators.tables import update_by_key as _update_by_key
from spendwise.plans.warehouse import DEFAULT_AS_OF, Warehouse
from spendwise.sinks.store import Store
from spendwise.sources import api_pages as ap
from spendwise.sources.earnings_pages import classify_earnings_pages
from spendwise.sources.spend_pages import classify_spend_pages

FLAGSHIP_PACKAGE = "com.lumenforge.tilecrush"

# ------------------------------------------------------------------ rules


def due_rules(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pause/resume rules due to run at ``as_of``."""
    w = Warehouse(spark, tables, as_of)
    return rules.due_rules(w.t.pause_rules, w.t.ops_log, as_of)


def match_rules(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Due rules paired with today's campaign stats whose thresholds fire."""
    w = Warehouse(spark, tables, as_of)
    return rules.match_rules(rules.due_rules(w.t.pause_rules, w.t.ops_log, as_of), w.campaign_stats)


def match_rules_compat(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rule matching with the legacy substring test for advertiser scope."""
    w = Warehouse(spark, tables, as_of)
    due = rules.due_rules(w.t.pause_rules, w.t.ops_log, as_of)
    return rules.match_rules(due, w.campaign_stats, compat=True)


def gate_actions(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fired matches as campaign status actions."""
    return rules.gate_actions(match_rules(spark, tables, as_of), Warehouse(spark, tables).campaigns)


def record_actions(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Audit entries of one rule cycle (every action assumed acknowledged)."""
    w = Warehouse(spark, tables, as_of)
    due = rules.due_rules(w.t.pause_rules, w.t.ops_log, as_of)
    acts = rules.gate_actions(rules.match_rules(due, w.campaign_stats), w.campaigns)
    return rules.record_actions(acts, due, w.t.ops_log, w.today)


def run_rule_cycle(store: Store, w: Warehouse, stats: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One rule cycle against the store's audit log (``ops_log``).

    Appends the action entries, then the run marks, skipping entries the
    log already has, so a retried cycle adds nothing. Returns the actions.
    """
    log = store.read("ops_log")
    due = rules.due_rules(w.t.pause_rules, log, as_of)
    acts = store.stage(rules.gate_actions(rules.match_rules(due, stats), w.campaigns))
    entries = rules.unlogged(rules.record_actions(acts, due, log, as_of.date()), log, as_of)
    stamped = store.stage(_stamp(entries, log, as_of))
    store.append(stamped.filter(F.col("kind") == "rule_action"), "ops_log")
    store.append(stamped.filter(F.col("kind") == "rule_run"), "ops_log")
    return acts


def _stamp(entries: DataFrame, log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Gives new log entries ids after the largest logged id."""
    top = log.agg(F.coalesce(F.max("entry_id"), F.lit(0)).alias("_m"))
    e = entries.withColumn("_kind_order", F.col("kind") != "rule_action")
    numbered = number_rows(e, ["_kind_order", "task_id", "campaign_id"], top, "entry_id")
    return numbered.select(
        "entry_id",
        "kind",
        "task_id",
        "stat_date",
        F.lit(as_of).cast("timestamp_ntz").alias("logged_at"),
        "operation",
        "campaign_id",
        "cost",
        "iaa",
        "active_count",
    )


def rule_cycle(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Scheduled rule cycle: evaluate due rules on today's stats, log and
    return the gated actions for the status-change sender."""
    w = Warehouse(spark, tables, as_of)
    store = Store.fresh(spark, "rules")
    store.write(w.t.ops_log, "ops_log")
    return run_rule_cycle(store, w, w.campaign_stats, as_of).drop("package_name")


def action_history(spark: SparkSession, tables: str) -> DataFrame:
    """The rule action log, newest first, with a total."""
    return rules.action_history(Warehouse(spark, tables).t.ops_log)


def rule_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Every enabled rule replayed against each past day's campaign stats."""
    w = Warehouse(spark, tables)
    return rules.rule_backtest(w.t.pause_rules, rollups.daily_campaign_stats(w.spend_facts))


def validate_budget_plans(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of saved budget plans (zero increments, zero return thresholds)."""
    return rules.validate_budget_plans(Warehouse(spark, tables).t.ad_apps)


def attach_budget_plans(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Today's campaign stats with their package's budget plan."""
    w = Warehouse(spark, tables, as_of)
    return rules.attach_budget_plans(w.campaign_stats, w.t.ad_apps)


def budget_window(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The first budget window of each plan containing the time of day."""
    return rules.budget_window(Warehouse(spark, tables).t.ad_apps, as_of)


def budget_increases(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Decides today's budget increases and writes the changes to send as table ``budget_changes``."""
    w = Warehouse(spark, tables, as_of)
    store = Store.fresh(spark, "budgets")
    decided = store.write(budgets.budget_increases(w.campaign_stats, w.t.ad_apps, w.campaigns, as_of), "budget_increases")
    store.write(budgets.budget_changes(decided), "budget_changes")
    return decided


def update_by_key(spark: SparkSession, tables: str, edits: tuple = ((1, False), (2, True), (999, False))) -> DataFrame:
    """Switch rules on or off by id; unknown ids are ignored."""
    w = Warehouse(spark, tables)
    e = spark.createDataFrame(list(edits), "id bigint, enabled boolean")
    store = Store.fresh(spark, "rules-edit")
    return store.write(_update_by_key(w.t.pause_rules, e, ["id"]), "pause_rules")


def delete_by_key(spark: SparkSession, tables: str, ids: tuple = (3, 4, 999)) -> DataFrame:
    """Delete rules by id; unknown ids are ignored."""
    w = Warehouse(spark, tables)
    keys = spark.createDataFrame([(i,) for i in ids], "id bigint")
    store = Store.fresh(spark, "rules-delete")
    return store.write(_delete_by_key(w.t.pause_rules, keys, ["id"]), "pause_rules")


# ---------------------------------------------------------------- gaps


def missing_loads(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Source days of the look-back windows the load ledger lacks."""
    w = Warehouse(spark, tables, as_of)
    return gaps.missing_loads(spark, w.t.ops_log, w.today)


def missing_durations(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's retention rows still lacking a session length."""
    w = Warehouse(spark, tables, as_of)
    return gaps.missing_durations(w.retention, w.yesterday)


def missing_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog pages still owed per advertiser."""
    return gaps.missing_pages(Warehouse(spark, tables).t.api_pages)


# -------------------------------------------------------------- catalog


def search_assets(
    spark: SparkSession,
    tables: str,
    text: str = "Merge",
    formats: tuple[str, ...] = ("png", "jpg"),
    sizes: tuple[str, ...] = ("720x1280", "1080x1920"),
) -> DataFrame:
    """Search the creative library by name text, formats and sizes."""
    return catalog.search_assets(Warehouse(spark, tables).t.local_assets, text, list(formats), list(sizes))


def match_assets(
    spark: SparkSession, tables: str, asset_type: str = "image", width: int = 720, height: int = 1280
) -> DataFrame:
    """Stored creative files of an exact type and size."""
    return catalog.match_assets(Warehouse(spark, tables).t.local_assets, asset_type, width, height)


# Placement names worth showing to media buyers.
IMPORTANT_PLACEMENT_NAMES = ("Banner", "Interstitial", "Rewarded video")


def important_placements(spark: SparkSession, tables: str, names: tuple[str, ...] = IMPORTANT_PLACEMENT_NAMES) -> DataFrame:
    """Advertisers' placements whose name is on the allow-list."""
    w = Warehouse(spark, tables)
    allow = spark.createDataFrame([(n,) for n in names], "name string")
    return catalog.important_placements(catalog.placement_table(w.t.api_pages), allow)


def unknown_packages(spark: SparkSession, tables: str) -> DataFrame:
    """Packages with ad spend but no app in the catalog."""
    w = Warehouse(spark, tables)
    return catalog.unknown_packages(w.spend_facts, w.t.ad_apps)


def _ruled_out(api: DataFrame) -> DataFrame:
    """(package, account) pairs of which any lookup came back empty."""
    empty = F.coalesce(F.size("appids"), F.lit(0)) == 0
    return ap.package_lookups(api).filter(empty).select("package_name", "client_id").distinct()


def package_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Unknown packages paired with lookup-capable accounts not yet ruled out."""
    w = Warehouse(spark, tables)
    unknown = catalog.unknown_packages(w.spend_facts, w.t.ad_apps)
    return catalog.package_candidates(unknown, w.t.ad_accounts, _ruled_out(w.t.api_pages))


def apply_package_lookups(spark: SparkSession, tables: str) -> DataFrame:
    """Outcome of landed package lookups per (package, account)."""
    return catalog.apply_package_lookups(ap.package_lookups(Warehouse(spark, tables).t.api_pages))


def package_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Job: bind found apps to unknown packages, record misses and emit
    the remaining candidates as the next lookups."""
    w = Warehouse(spark, tables)
    store = Store.fresh(spark, "packages")
    unknown = store.write(catalog.unknown_packages(w.spend_facts, w.t.ad_apps), "unknown_packages")
    outcomes = catalog.apply_package_lookups(ap.package_lookups(w.t.api_pages))
    misses = outcomes.filter(F.col("outcome") == "miss").select("package_name", "client_id")
    store.write(misses.dropDuplicates(["package_name", "client_id"]), "package_misses")
    apps = store.write(catalog.bind_found_packages(w.t.ad_apps, outcomes, unknown), "ad_apps")
    # A found package is no longer unknown, also if its app isn't in the catalog yet.
    bound = outcomes.filter(F.col("outcome") == "bound").select("package_name")
    still = store.write(unknown.join(bound, "package_name", "left_anti"), "unknown_packages_next")
    store.write(catalog.package_candidates(still, w.t.ad_accounts, _ruled_out(w.t.api_pages)), "package_candidates")
    return apps.select("id", "app_id", "package_name")


def bind_analytics_keys(
    spark: SparkSession,
    tables: str,
    package: str = FLAGSHIP_PACKAGE,
    appkey: str = "feedfacefeedfacefeedface",
) -> DataFrame:
    """Bind the app of a package to an analytics appkey."""
    w = Warehouse(spark, tables)
    app = w.t.ad_apps.filter(F.col("package_name") == package).select("package_name")
    store = Store.fresh(spark, "appkeys")
    return store.write(catalog.bind_analytics_keys(w.t.analytics_apps, app, appkey), "analytics_apps")


def app_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Apps with their analytics keys."""
    w = Warehouse(spark, tables)
    return catalog.app_catalog(w.t.ad_apps, w.t.analytics_apps)


def unbound_apps(spark: SparkSession, tables: str) -> DataFrame:
    """Apps without a package."""
    return catalog.unbound_apps(Warehouse(spark, tables).t.ad_apps)


def advertiser_owners(spark: SparkSession, tables: str) -> DataFrame:
    """Owners with their advertisers."""
    return catalog.advertiser_owners(Warehouse(spark, tables).t.advertisers)


def reassign_advertisers(
    spark: SparkSession, tables: str, uid: int = 1, advertiser_ids: tuple[str, ...] = ("7300012", "730010")
) -> DataFrame:
    """Give an owner exactly the listed advertisers."""
    w = Warehouse(spark, tables)
    store = Store.fresh(spark, "owners")
    return store.write(catalog.reassign_advertisers(w.t.advertisers, uid, list(advertiser_ids)), "advertisers")


# ------------------------------------------------------------- planning


def pending_ad_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Unfinished ads of the next bulk ad requests to process."""
    return planning.pending_ad_requests(Warehouse(spark, tables).t.ad_requests)


def plan_ad_groups(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Ad group plans for every pending ad with a valid budget."""
    w = Warehouse(spark, tables, as_of)
    return planning.plan_ad_groups(w.t.ad_requests, w.t.ad_apps, w.today)


def plan_creatives(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Creatives of every planned ad, resolved to remote asset ids."""
    w = Warehouse(spark, tables, as_of)
    plans = planning.plan_ad_groups(w.t.ad_requests, w.t.ad_apps, w.today)
    return planning.plan_creatives(plans, w.t.ad_requests, w.t.local_assets)


def list_ad_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Bulk ad requests with advertiser labels, newest first."""
    w = Warehouse(spark, tables)
    return planning.list_ad_requests(w.t.ad_requests, w.t.advertisers)


def ad_request_planning(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Job: plan the ad groups, creatives and uploads of the next pending requests."""
    w = Warehouse(spark, tables, as_of)
    picked = planning.pending_requests(w.t.ad_requests)
    ads = w.t.ad_requests.join(F.broadcast(picked), "request_id", "left_semi")
    store = Store.fresh(spark, "ad-planning")
    plans = store.write(planning.plan_ad_groups(ads, w.t.ad_apps, w.today), "ad_group_plans")
    store.write(planning.skipped_ads(ads), "skipped_ads")
    store.write(planning.products_to_create(plans), "products_to_create")
    store.write(planning.plan_creatives(plans, ads, w.t.local_assets), "creative_plans")
    store.write(planning.asset_uploads(plans, ads, w.t.local_assets), "asset_uploads")
    return plans


def skipped_campaign_items(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed campaign page, how many malformed items were skipped."""
    api = Warehouse(spark, tables).t.api_pages
    return catalog.skipped_campaign_items(api)


def report_refetch_list(spark: SparkSession, tables: str) -> DataFrame:
    """Spend and earnings report pages that failed or never arrived."""
    w = Warehouse(spark, tables)
    return gaps.report_pages_owed(classify_spend_pages(w.t.spend_pages), classify_earnings_pages(w.t.earnings_pages))
