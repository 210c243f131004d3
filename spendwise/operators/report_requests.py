"""Reports under users' own filters, one at a time or many in one pass."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.operators.filters import selects
from spendwise.operators.reports import MONEY, REPORT_COLUMNS, summarize


@dataclass(frozen=True)
class ReportRequest:
    """What a report covers. A filter that is left out filters nothing.

    An empty list of packages matches nothing; empty lists of accounts,
    advertisers or countries count as left out. Dates are inclusive and hold
    for earnings, too; the other filters choose spend only.
    """

    packages: Sequence[str] | None = None
    accounts: Sequence[str] | None = None
    advertisers: Sequence[str] | None = None
    start: dt.date | None = None
    end: dt.date | None = None
    countries: Sequence[str] | None = None
    by_country: bool = False

    def spend(self) -> Column:
        """The snapshot rows it covers, accounts aside."""
        return selects(
            packages=self.packages, advertisers=self.advertisers, start=self.start, end=self.end,
            countries=self.countries, group_by_country=self.by_country,
        )

    def days(self) -> Column:
        return selects(start=self.start, end=self.end, any_country=True)

    def of_accounts(self, apps: DataFrame) -> DataFrame:
        """The apps of its accounts."""
        return apps.where(F.col("client_id").isin(*self.accounts)) if self.accounts else apps


def _for_each(rows: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Rows once for each request, numbered from 1, whose condition they meet."""
    met = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in enumerate(conditions, 1)]))
    # The condition over all of them reaches the scan.
    return rows.where(reduce(or_, conditions)).withColumn("request", F.explode(met))


def answer_requests(
    rows: DataFrame, requests: Sequence[ReportRequest], apps: DataFrame, analytics_apps: DataFrame,
    retention: DataFrame, accounts: DataFrame, earnings_rollup: DataFrame,
) -> DataFrame:
    """The flagship report for each request, in one pass over the tables.

    ``rows`` are current snapshot rows with ``first_day_iaa``. Spend and earnings are summed
    per request before any join. ``country`` is null but for reports by country,
    whose app names end in it. ``request`` counts from 1.
    """
    split = F.col("request").isin(*[n for n, r in enumerate(requests, 1) if r.by_country])
    spend = _for_each(rows, [r.spend() for r in requests]).withColumn("country", F.when(split, F.col("country")))
    keep = reduce(lambda c, r: c.when(F.col("request") == r[0], F.col("client_id").isin(*r[1].accounts)),
                  [(n, r) for n, r in enumerate(requests, 1) if r.accounts], F.when(F.lit(False), F.lit(False))).otherwise(True)
    report = summarize(spend, apps, analytics_apps, retention, accounts, dims=["request", "country"], keep=keep)
    earned = (
        _for_each(earnings_rollup.where("ad_type = 'ALL'"), [r.days() for r in requests])
        .groupBy("request", "app_id").agg(F.sum("earnings").cast(MONEY).alias("earnings"))
    )
    name = F.when(split, F.concat("app_name", F.lit("-"), "country")).otherwise(F.col("app_name"))
    return report.withColumn("app_name", name).join(earned, ["request", "app_id"], "left").select(
        "request", *REPORT_COLUMNS[:4], "country", *REPORT_COLUMNS[4:]
    )
