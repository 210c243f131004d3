"""Derived tables of one warehouse folder, built lazily and shared.

Jobs read the stored tables and the facts derived from landed pages
through one :class:`Warehouse`, so a job that needs the spend facts twice
plans them once. Nothing here triggers an action.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spendwise.operators import catalog, ingest, rollups
from spendwise.sources.tables import Tables

# The clock the jobs run at unless told otherwise. Operators never read the
# wall clock; a scheduler passes the run time in.
DEFAULT_AS_OF = dt.datetime(2025, 6, 1, 10, 30)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.t = Tables(spark, root)

    @property
    def today(self) -> dt.date:
        return self.as_of.date()

    @property
    def yesterday(self) -> dt.date:
        return self.today - dt.timedelta(days=1)

    @cached_property
    def spend_facts(self) -> DataFrame:
        return ingest.spend_facts(self.t.spend_pages)

    @cached_property
    def earnings_facts(self) -> DataFrame:
        return ingest.earnings_facts(self.t.earnings_pages)

    @cached_property
    def earnings_rollup(self) -> DataFrame:
        return rollups.earnings_rollup(self.earnings_facts)

    @cached_property
    def retention(self) -> DataFrame:
        return ingest.retention_table(self.t.api_pages, self.t.analytics_apps)

    @cached_property
    def activity(self) -> DataFrame:
        return ingest.activity_table(self.t.api_pages)

    @cached_property
    def campaigns(self) -> DataFrame:
        return catalog.campaign_table(self.t.api_pages)

    @cached_property
    def campaign_stats(self) -> DataFrame:
        return rollups.campaign_stats(self.spend_facts, self.today)
