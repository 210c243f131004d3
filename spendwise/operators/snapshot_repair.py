"""Package snapshots checked against the advertiser-level ones they sum up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.operators.tables import delete_by_key

MONEY = "decimal(18,6)"
PACKAGE_SNAPSHOT_KEY = ["package_name", "country", "stat_date", "record_date"]
PACKAGE_SNAPSHOT_VALUES = ["cost", "iaa", "active"]
# Snapshot rows that one task adds up.
ROWS = 500_000


def package_snapshot_faults(snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys whose stored package snapshot isn't the sum over advertisers.

    ``reason`` is 'missing', 'surplus' or 'different'; the absent side is null.
    A row whose values are all 0 counts as absent. Both tables meet in one
    aggregation. Their rows are dealt by key first, to more tasks the more there
    are, since most keys are new to a task and it has to hold all that it meets.
    """
    sides = {"stored": stored, "right": snapshots}
    tagged = [
        df.select(*PACKAGE_SNAPSHOT_KEY, *[(F.col(c) if own == side else F.lit(0).cast(df.schema[c].dataType)).alias(f"{own}_{c}") for own in sides for c in PACKAGE_SNAPSHOT_VALUES])
        for side, df in sides.items()
    ]
    names = [f"{side}_{c}" for side in sides for c in PACKAGE_SNAPSHOT_VALUES]
    tasks = (snapshots.count() + stored.count()) // ROWS + stored.sparkSession.sparkContext.defaultParallelism
    sums = tagged[0].unionByName(tagged[1]).repartition(tasks, *PACKAGE_SNAPSHOT_KEY).groupBy(*PACKAGE_SNAPSHOT_KEY).agg(
        *[F.sum(n).cast("bigint" if n.endswith("active") else MONEY).alias(n) for n in names]
    )
    values = {side: F.struct(*[F.col(f"{side}_{c}").alias(c) for c in PACKAGE_SNAPSHOT_VALUES]) for side in sides}
    there = {side: F.greatest(*[(F.col(f"{side}_{c}") != 0).cast("int") for c in PACKAGE_SNAPSHOT_VALUES]) == 1 for side in sides}
    reason = F.when(~there["stored"], "missing").when(~there["right"], "surplus").otherwise("different")
    return sums.where(values["stored"] != values["right"]).select(
        *PACKAGE_SNAPSHOT_KEY, reason.alias("reason"), *[F.when(there[n.partition("_")[0]], F.col(n)).alias(n) for n in names]
    )


def repaired_package_snapshots(stored: DataFrame, faults: DataFrame) -> DataFrame:
    """Stored package snapshots with each faulty row replaced, added or removed."""
    right = faults.where("reason <> 'surplus'").select(*PACKAGE_SNAPSHOT_KEY, *[F.col(f"right_{c}").alias(c) for c in PACKAGE_SNAPSHOT_VALUES])
    return delete_by_key(stored, faults, PACKAGE_SNAPSHOT_KEY).unionByName(right.select(*stored.columns))
