"""Monthly statements of monetization accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,6)"


def monthly_statement(snapshots: DataFrame, earnings_rollup: DataFrame, apps: DataFrame, new_apps: DataFrame, accounts: DataFrame) -> DataFrame:
    """Spend, earnings and profit per month and account, every amount once.

    Spend is the last filed 'ALL' row of each advertiser, package and day;
    earnings are the 'ALL' rows of the rollup. A package or app that several
    catalog rows name belongs to the account of the lowest id, so no join
    repeats an amount; ``new_apps`` are apps that the catalog lacks. Spend on
    a package without an app stays, with a null account.
    """
    month = F.trunc("stat_date", "month").alias("month")
    first = F.min_by("client_id", "id").alias("client_id")
    by_package = apps.where("package_name is not null").groupBy("package_name").agg(first)
    by_app = apps.groupBy("app_id").agg(first).unionByName(new_apps.select("app_id", "client_id"))
    filed = (
        snapshots.where("country = 'ALL'").groupBy("advertiser_id", "package_name", "stat_date")
        .agg(F.max_by(F.struct("cost", "iaa"), "record_date").alias("last"))
    )
    # Summed per package or app before the joins: those see few rows.
    spend = filed.groupBy("package_name", month).agg(F.sum("last.cost").alias("cost"), F.sum("last.iaa").alias("iaa"))
    earned = earnings_rollup.where("ad_type = 'ALL'").groupBy("app_id", month).agg(F.sum("earnings").alias("earnings"))
    both = spend.join(by_package, "package_name", "left").drop("package_name").unionByName(
        earned.join(by_app, "app_id", "left").drop("app_id"), allowMissingColumns=True
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast(MONEY).alias(name)
    sums = both.groupBy("month", "client_id").agg(total("cost"), total("iaa"), total("earnings"))
    return sums.join(accounts.select("client_id", "remark"), "client_id", "left").select(
        "month", "client_id", "remark", "cost", "iaa", "earnings", (F.col("earnings") - F.col("cost")).cast(MONEY).alias("profit")
    )
