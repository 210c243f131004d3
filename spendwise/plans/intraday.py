"""Jobs on today's spend as it was known during the day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.operators import known_at
from spendwise.operators.rules import PAUSE, PAUSE_ACTION, RESUME
from spendwise.operators.tables import number_rows
from spendwise.plans.ingest import file_rows
from spendwise.plans.warehouse import DEFAULT_AS_OF, Warehouse
from spendwise.sinks.store import Store
from spendwise.sources.spend_pages import spend_rows

POINT_KEY = ["advertiser_id", "package_name", "time"]


def file_intraday_points(store: Store, w: Warehouse) -> DataFrame:
    """Files today's running totals into the intraday points kept by ``store``.

    The points are stored by day, so earlier days are neither read nor written.
    """
    day = F.to_date("time").alias("day")
    points = known_at.intraday_points(spend_rows(w.t.spend_pages), w.as_of).select("*", day)
    return file_rows(store, "intraday_spend", w.t.intraday_spend.select("*", day), points, POINT_KEY, ["cost", "iaa"], "day").drop("day")


def intraday_refresh(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Job: today's running cost and revenue at every half hour, filed into the
    stored intraday points; returns all points."""
    return file_intraday_points(Store.fresh(spark, "intraday"), Warehouse(spark, tables, as_of))


def spend_pacing(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Job: refresh the intraday points, then forecast today's totals of each
    advertiser's packages from how their earlier days went on from this time."""
    points = file_intraday_points(Store.fresh(spark, "pacing"), Warehouse(spark, tables, as_of))
    return known_at.pace(points, as_of.date())


def log_replay(store: Store, actions: DataFrame, due: DataFrame, day: dt.date) -> None:
    """Adds a replay's actions and run marks to the store's audit log.

    Each action is logged under its cycle's time and each rule is marked once a
    day. What the log has already isn't added again.
    """
    log = store.read("ops_log")
    nothing = lambda kind: F.lit(None).cast(kind)
    acted = actions.select(
        F.lit("rule_action").alias("kind"), F.col("rule_id").alias("task_id"), F.lit(day).alias("stat_date"), F.col("cycle_time").alias("logged_at"),
        F.when(F.col("action") == PAUSE_ACTION, PAUSE).otherwise(RESUME).alias("operation"), "campaign_id", "cost", "iaa", F.col("active").alias("active_count"))
    acted = acted.join(log.where("kind = 'rule_action'").select("task_id", "campaign_id", "logged_at"), ["task_id", "campaign_id", "logged_at"], "left_anti")
    marked = log.where((F.col("kind") == "rule_run") & (F.col("stat_date") == F.lit(day))).select(F.col("task_id").alias("id"))
    runs = due.join(marked, "id", "left_anti").select(
        F.lit("rule_run").alias("kind"), F.col("id").alias("task_id"), F.lit(day).alias("stat_date"), known_at.time_of(F.col("due"), day, 5).alias("logged_at"),
        nothing("int").alias("operation"), nothing("string").alias("campaign_id"), nothing("decimal(18,6)").alias("cost"),
        nothing("decimal(18,6)").alias("iaa"), nothing("bigint").alias("active_count"))
    top = log.agg(F.coalesce(F.max("entry_id"), F.lit(0)).alias("top"))
    new = number_rows(acted.unionByName(runs), ["logged_at", "kind", "task_id", "campaign_id"], top, "entry_id")
    store.append(new.select(*log.columns), "ops_log")


def replay_day(store: Store, w: Warehouse) -> DataFrame:
    """All rule cycles of the day so far against the store's audit log: the
    actions that succeeded, for advertisers whose account is known."""
    due = known_at.due_cycles(w.t.pause_rules, store.read("ops_log"), w.as_of)
    stats = known_at.stat_intervals(spend_rows(w.t.spend_pages), w.as_of)
    actions = known_at.replay_cycles(due, stats, w.campaigns, w.today)
    done = store.stage(actions.join(w.t.advertisers.select("advertiser_id"), "advertiser_id", "left_semi").select(*actions.columns))
    log_replay(store, done, due, w.today)
    return done


def replay_rule_day(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Job: replay today's five-minute rule cycles, log what took effect and return it."""
    w = Warehouse(spark, tables, as_of)
    store = Store.fresh(spark, "replay")
    store.write(w.t.ops_log, "ops_log")
    return replay_day(store, w)
