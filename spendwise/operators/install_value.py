"""What a new install of a package earns in its first month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ages in days at which retention is known; between them it lies on a straight line.
AGES = [1, 2, 3, 4, 5, 6, 7, 15, 30]


def days_stood_for(ages: list[int]) -> dict[int, float]:
    """How many days each known age counts for in the sum over all ages.

    The ages between two known ones lie on a line, so both count for half of them.
    """
    days = dict.fromkeys(ages, 1.0)
    for a, b in zip(ages, ages[1:]):
        days[a] += (b - a - 1) / 2
        days[b] += (b - a - 1) / 2
    return days


def install_value(
    analytics_apps: DataFrame, apps: DataFrame, retention: DataFrame, activity: DataFrame, earnings_rollup: DataFrame, current: DataFrame
) -> DataFrame:
    """Active days and revenue of an install up to 30 days of age, beside its cost.

    One row per package bound to an analytics app. ``active_days`` counts the
    install day and the retention of the 30 after it, weighted by installs;
    ``day_value`` is what an active user earns on a day for which both earnings
    and users are known. What can't be computed is null.
    """
    keys = analytics_apps.where("package_name is not null").select("package_name", "appkey").distinct()
    products = apps.where("package_name is not null").select("package_name", "app_id").distinct()

    # Sums per app come first, so that apps with long histories meet their packages as one row.
    weighed = {a: F.when(F.col(f"r{a}").isNotNull(), F.col("install")) for a in AGES}
    sums = [x for a, w in weighed.items() for x in (F.sum(w).alias(f"n{a}"), F.sum(w * F.col(f"r{a}")).alias(f"s{a}"))]
    totals = retention.groupBy("appkey").agg(*sums).join(keys, "appkey").groupBy("package_name").agg(
        *[F.sum(f"{c}{a}").alias(f"{c}{a}") for a in AGES for c in "ns"]
    )
    kept = sum((F.col(f"s{a}") / F.when(F.col(f"n{a}") > 0, F.col(f"n{a}")) / 100 * days for a, days in days_stood_for(AGES).items()), F.lit(1.0))
    stay = totals.select("package_name", kept.alias("active_days"))

    day = ["package_name", "stat_date"]
    earned = earnings_rollup.where("ad_type = 'ALL'").join(products, "app_id").groupBy(*day).agg(F.sum("earnings").alias("earnings"))
    users = activity.join(keys, "appkey").groupBy(*day).agg(F.sum("activityUsers").alias("users"))
    both = earned.join(users, day).groupBy("package_name").agg(F.sum("earnings").cast("double").alias("earnings"), F.sum("users").alias("users"))
    worth = both.select("package_name", (F.col("earnings") / F.when(F.col("users") > 0, F.col("users"))).alias("day_value"))

    spend = current.where("country = 'ALL'").groupBy("package_name").agg(F.sum("cost").cast("double").alias("cost"), F.sum("active").alias("active"))
    price = spend.select("package_name", (F.col("cost") / F.when(F.col("active") > 0, F.col("active"))).alias("cpi"))

    out = keys.select("package_name").distinct()
    for part in (stay, worth, price):
        out = out.join(part, "package_name", "left")
    return out.select("package_name", "active_days", "day_value", (F.col("active_days") * F.col("day_value")).alias("install_value"), "cpi")
