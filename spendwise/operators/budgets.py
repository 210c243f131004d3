"""Daily budget increases that saved budget plans call for.

A plan lists time windows, each with the return a campaign must reach and the
most its budget may become, and steps: from which spend on how much is added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.functions.columns import ratio_or_zero
from spendwise.operators.rules import attach_budget_plans, budget_window, validate_budget_plans

WHOLE, NUMBER, TEXT = "^BIGINT$", "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$", "^STRING$"
STEP = {"add_budget": WHOLE, "budget": WHOLE, "from_budget": WHOLE}
WINDOW = {"from": TEXT, "to": TEXT, "roi": NUMBER, "max_budget": WHOLE}


def _complete(fields: dict[str, str]):
    """Whether a JSON element has all fields, each of its type."""

    def check(element: Column) -> Column:
        kinds = [F.schema_of_variant(F.try_variant_get(element, f"$.{name}", "variant")).rlike(kind) for name, kind in fields.items()]
        return F.coalesce(F.forall(F.array(*kinds), lambda ok: F.coalesce(ok, F.lit(False))), F.lit(False))

    return check


def budget_steps(apps: DataFrame) -> DataFrame:
    """The steps of each usable plan: ``pid`` and ``steps``, an array.

    A plan is usable if it passes validation and every step and window has
    all its fields, each of the right JSON type.
    """
    plan = F.try_parse_json("budget_plan")
    parsed = apps.select(F.col("id").alias("pid"), plan.alias("_plan"))
    part = lambda name: F.try_variant_get("_plan", f"$.{name}", "array<variant>")
    usable = parsed.where(F.forall(part("budgets"), _complete(STEP)) & F.forall(part("requirements"), _complete(WINDOW)))
    steps = F.try_variant_get("_plan", "$.budgets", "array<struct<from_budget:bigint,add_budget:bigint>>")
    return usable.select("pid", steps.alias("steps")).join(validate_budget_plans(apps).where("code = 0"), "pid", "left_semi")


def budget_increases(stats: DataFrame, apps: DataFrame, campaigns: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Today's campaigns with the ``outcome`` of their package's budget plan.

    ``outcome`` is the first that applies: ``no plan``; ``invalid`` plan;
    ``time``: no window holds the time of ``as_of``; ``unknown`` campaign;
    ``return`` below the window's; ``cost`` below every step; ``limit``: the
    budget is as high as the window allows; else ``raised``. Of the steps that
    the cost has reached, the one from the highest spend counts, the first
    listed on ties. ``new_budget`` is set for raised budgets only.
    """
    steps = budget_steps(apps)
    windows = budget_window(apps, as_of).select("pid", "position", F.col("roi").alias("_roi"), "max_budget")
    budgets = campaigns.select("campaign_id", F.lit(True).alias("_known"), F.col("today_daily_budget").alias("old_budget"))
    rows = (
        attach_budget_plans(stats, apps)
        .join(steps, "pid", "left").join(windows, "pid", "left").join(budgets, "campaign_id", "left")
    )
    reached = F.filter("steps", lambda s: s["from_budget"] <= F.col("cost"))
    ranked = F.transform(reached, lambda s, i: F.struct(s["from_budget"].alias("from"), (-i).alias("listed"), s["add_budget"].alias("add")))
    rows = rows.withColumn("_step", F.array_max(ranked))
    rows = rows.withColumn("_new", F.least(F.col("old_budget") + F.col("_step.add"), "max_budget"))
    returned = (F.col("cost") > 0) & (ratio_or_zero(F.col("iaa"), F.col("cost")) >= F.col("_roi"))
    outcome = (
        F.when(F.col("pid").isNull(), "no plan").when(F.col("steps").isNull(), "invalid")
        .when(F.col("position").isNull(), "time").when(F.col("_known").isNull(), "unknown")
        .when(~F.coalesce(returned, F.lit(False)), "return").when(F.col("_step").isNull(), "cost")
        .when(F.coalesce(F.col("_new") <= F.col("old_budget"), F.lit(True)), "limit").otherwise("raised")
    )
    return rows.withColumn("outcome", outcome).select(
        "package_name", "campaign_id", "advertiser_id", "pid", "iaa", "cost", "outcome", "old_budget",
        F.when(F.col("outcome") == "raised", F.col("_new")).alias("new_budget"),
    )


def budget_changes(increases: DataFrame) -> DataFrame:
    """The changes to send to the ad platform: one per raised campaign."""
    return increases.where("outcome = 'raised'").select("advertiser_id", "campaign_id", "old_budget", "new_budget")
