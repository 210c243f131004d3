"""Today's spend as it was known at any time of the day.

Landed pages restate a fact again and again. What a restatement adds to the
value before it is a signed change at its fetch time, so what was known at a
time is the sum of the changes until then. One pass over the pages gives every
half hour's totals or every rule cycle's stats, without building the facts
once for each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendwise.operators import rules
from spendwise.operators.ingest import SPEND_KEY, drop_idle_rows
from spendwise.operators.tables import ARRIVAL

MONEY = "decimal(18,6)"
TOTALS = {"cost": MONEY, "iaa": MONEY, "active": "bigint"}


def spend_changes(rows: DataFrame, day: dt.date) -> DataFrame:
    """Signed changes of a stat day's facts, each with its fetch time.

    ``rows`` are typed spend rows. A fact's names come from its first arrival.
    A page that landed twice changes nothing the second time.
    """
    rows = drop_idle_rows(rows).where(F.col("stat_date") == F.lit(day))
    rows = rows.withColumnsRenamed({"attribution_income_iaa": "iaa", "active_count": "active"})
    arrivals = Window.partitionBy(*SPEND_KEY).orderBy(*ARRIVAL)
    change = lambda c: (F.col(c) - F.coalesce(F.lag(c).over(arrivals), F.lit(0))).alias(c)
    return rows.select(
        "advertiser_id", F.first("package_name").over(arrivals).alias("package_name"),
        F.first("campaign_id").over(arrivals).alias("campaign_id"), "fetched_at", *[change(c) for c in TOTALS],
    )


def step_of(time: Column, day: dt.date, minutes: int) -> Column:
    """The first step of ``minutes`` into the day, from 1, at or after a time."""
    since = F.timestamp_diff("MICROSECOND", F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz"), time)
    return F.greatest(F.ceil(since / (minutes * 60_000_000)), F.lit(1)).cast("int")


def time_of(step: Column, day: dt.date, minutes: int) -> Column:
    """The time of a step."""
    return F.timestamp_add("MINUTE", step * minutes, F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz"))


def _stepwise(changes: DataFrame, group: Sequence[str], as_of: dt.datetime, minutes: int) -> tuple[DataFrame, int]:
    """Changes added up by group and step, and the last step at or before ``as_of``."""
    last = (as_of.hour * 60 + as_of.minute) // minutes
    step = step_of(F.col("fetched_at"), as_of.date(), minutes)
    sums = [F.sum(c).alias(c) for c in TOTALS]
    return changes.withColumn("step", step).where(F.col("step") <= last).groupBy(*group, "step").agg(*sums), last


def intraday_points(rows: DataFrame, as_of: dt.datetime, minutes: int = 30) -> DataFrame:
    """Running cost and iaa of an advertiser's packages at every half hour so far.

    A package has no point before its first fact of the day.
    """
    group = ["advertiser_id", "package_name"]
    steps, last = _stepwise(spend_changes(rows, as_of.date()), group, as_of, minutes)
    later = steps.withColumn("step", F.explode(F.sequence("step", F.lit(last))))
    totals = later.groupBy(*group, "step").agg(*[F.sum(c).cast(MONEY).alias(c) for c in ("cost", "iaa")])
    return totals.select(*group, time_of(F.col("step"), as_of.date(), minutes).alias("time"), "cost", "iaa")


def stat_intervals(rows: DataFrame, as_of: dt.datetime, minutes: int = 5) -> DataFrame:
    """Campaign stats with the cycles ``step`` up to before ``until`` that saw them."""
    group = ["package_name", "campaign_id", "advertiser_id"]
    steps, last = _stepwise(spend_changes(rows, as_of.date()), group, as_of, minutes)
    along = Window.partitionBy(*group).orderBy("step")
    return steps.select(
        *group, "step", F.coalesce(F.lead("step").over(along), F.lit(last + 1)).alias("until"),
        *[F.sum(c).over(along).cast(t).alias(c) for c, t in TOTALS.items()])


def due_cycles(pause_rules: DataFrame, log: DataFrame, as_of: dt.datetime, minutes: int = 5) -> DataFrame:
    """Enabled rules with the first and last cycle of the day in which they are due.

    A rule without an hour is due in every cycle. Others run once a day: in the
    first cycle, or if they have a minute, too, in the first of their hour at or
    after it; never if the log marks them as run.
    """
    last = (as_of.hour * 60 + as_of.minute) // minutes
    ran = log.where((F.col("kind") == "rule_run") & (F.col("stat_date") == F.lit(as_of.date()))).select(F.col("task_id").alias("id"))
    minute = F.col("check_hour") * 60 + F.col("check_minute")
    timed = F.greatest(F.ceil(minute / minutes), F.lit(1)).cast("int")
    in_hour = (F.floor(timed * minutes / 60) == F.col("check_hour")) & (timed <= last)
    live = pause_rules.where(F.col("enabled") & F.col("advertisers").isNotNull())
    always = live.where("check_hour is null").withColumn("due", F.lit(1)).withColumn("due_until", F.lit(last))
    once = live.where("check_hour is not null").join(ran, "id", "left_anti")
    once = once.withColumn("due", F.when(F.col("check_minute").isNull(), 1).when(in_hour, timed)).where("due is not null")
    return always.unionByName(once.withColumn("due_until", F.col("due")))


def replay_cycles(due: DataFrame, stats: DataFrame, campaigns: DataFrame, day: dt.date, minutes: int = 5) -> DataFrame:
    """Actions of all rule cycles of a day, with the stats that each cycle saw.

    ``due`` is as :func:`due_cycles` gives it and ``stats`` as
    :func:`stat_intervals`. Campaign statuses are those of ``campaigns`` all day.
    """
    scope = rules.rule_scope(due)
    met = stats.join(scope, "advertiser_id").withColumn("from", F.greatest("step", "due")).withColumn("to", F.least(F.col("until") - 1, "due_until"))
    roas, fire = rules.fires(F.col("cost"), F.col("iaa"), F.col("active"))
    fired = met.where((F.col("from") <= F.col("to")) & fire).withColumnRenamed("id", "rule_id")
    acted = rules.gate_actions(fired, campaigns, ["from", "to"]).withColumn("step", F.explode(F.sequence("from", "to")))
    return acted.select(time_of(F.col("step"), day, minutes).alias("cycle_time"), *rules.ACTION_COLUMNS)


def pace(points: DataFrame, today: dt.date) -> DataFrame:
    """Forecasts the day's totals from each pair's latest point today.

    Comparable days are the pair's earlier days with a point at the same time of
    day and one at 23:30: what they took from there on scales today's totals.
    """
    pair = ["advertiser_id", "package_name"]
    day, clock = F.to_date("time"), F.date_format("time", "HH:mm:ss.SSSSSS")
    placed = points.select(*pair, "time", "cost", "iaa", day.alias("day"), clock.alias("clock"))
    now = placed.where(F.col("day") == F.lit(today)).groupBy(*pair).agg(F.max_by(F.struct("time", "clock", "cost", "iaa"), "time").alias("now"))
    earlier = placed.where((F.col("day") < F.lit(today))).join(now.select(*pair, F.col("now.clock").alias("at")), pair)
    pick = lambda c, at: F.max(F.when(F.col("clock") == at, F.col(c)))
    days = earlier.groupBy(*pair, "day").agg(
        *[pick(c, F.col("at")).alias(f"{c}_then") for c in ("cost", "iaa")], *[pick(c, F.lit("23:30:00.000000")).alias(f"{c}_end") for c in ("cost", "iaa")])
    usual = days.where("cost_then is not null and cost_end is not null").groupBy(*pair).agg(
        F.count(F.lit(1)).alias("days"), *[F.sum(f"{c}_{p}").alias(f"{c}_{p}") for c in ("cost", "iaa") for p in ("then", "end")])
    forecast = lambda c: F.when(F.col(f"{c}_then") != 0, F.col(f"now.{c}").cast("double") * F.col(f"{c}_end").cast("double") / F.col(f"{c}_then").cast("double"))
    return now.join(usual, pair, "left").select(
        *pair, "now.time", "now.cost", "now.iaa", F.coalesce("days", F.lit(0)).alias("days"),
        (F.col("cost_then").cast("double") / F.col("days")).alias("usual_cost"),
        forecast("cost").alias("forecast_cost"), forecast("iaa").alias("forecast_iaa"))
