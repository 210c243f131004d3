"""spend_snapshot_refresh: filed rollup rows replace or add, all else unchanged."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import rows_of
from spendwise.plans import ingest as jobs
from spendwise.sources.tables import read_table

KEY = ["advertiser_id", "package_name", "country", "stat_date", "record_date"]
VALUES = ["cost", "iaa", "active", "install_count"]


def test_refresh_laws(spark, sf0001):
    today, yesterday = dt.date(2025, 6, 1), dt.date(2025, 5, 31)
    out = jobs.spend_snapshot_refresh(spark, sf0001)
    src = read_table(spark, sf0001, "spend_snapshots")
    roll = jobs.spend_rollup(spark, sf0001)
    filed = roll.withColumn(
        "record_date",
        F.when(F.col("stat_date") == F.lit(today), F.lit(today)).when(
            F.col("stat_date").between(F.lit(dt.date(2025, 3, 3)), F.lit(yesterday)), F.lit(yesterday)
        ),
    ).filter(F.col("record_date").isNotNull())
    cols = [*KEY, *VALUES]
    # every filed row is present with the new values
    assert filed.select(*cols).exceptAll(out.select(*cols)).count() == 0
    # every other stored row is unchanged
    untouched = src.join(filed.select(*KEY), KEY, "left_anti")
    assert rows_of(untouched.select(*cols)) == rows_of(out.join(filed.select(*KEY), KEY, "left_anti").select(*cols))
    assert out.groupBy(*KEY).count().filter("count > 1").count() == 0
