"""Keyed table updates expressed as DataFrame algebra.

Merges never join a table to itself row by row: they union the stored rows
with the new ones and pick, per key, the winning values with ``max_by`` /
``min_by`` over an ordering struct. That is one shuffle on the key with a
map-side partial aggregate, so a key that arrives many times (or a table
where one advertiser holds a third of the rows) never gathers its rows in
one task before they are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Arrival coordinates of a landed row: later fetch wins, then later page,
# then later position in the list; page_id breaks ties between two
# different pages with the same coordinates, and copies of one page tie.
ARRIVAL = ("fetched_at", "page", "pos", "page_id")


def with_arrival(df: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Stamps each row with ``_first`` and ``_last`` (its own arrival)."""
    arrival = F.struct(*[F.col(c) for c in order])
    return df.withColumn("_first", arrival).withColumn("_last", arrival)


def keep_latest(
    df: DataFrame,
    key: Sequence[str],
    latest: Sequence[str],
    earliest: Sequence[str] = (),
) -> DataFrame:
    """One row per key: ``latest`` columns from the latest arrival,
    ``earliest`` columns from the earliest.

    ``df`` carries ``_first``/``_last`` arrival structs (see
    :func:`with_arrival`); the result carries them too, so merging the
    result again with more rows, or with the same rows, gives the same
    answer as merging everything at once (the merge is idempotent and
    order-free).
    """
    aggs: list[Column] = [
        F.max_by(F.struct(*[F.col(c) for c in latest]), "_last").alias("_l"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    ]
    if earliest:
        aggs.append(
            F.min_by(F.struct(*[F.col(c) for c in earliest]), "_first").alias("_e")
        )
    out = df.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key] + [F.col(f"_l.{c}").alias(c) for c in latest]
    cols += [F.col(f"_e.{c}").alias(c) for c in earliest]
    return out.select(*cols, "_first", "_last")


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    replace: Sequence[str],
) -> DataFrame:
    """Inserts new keys; on a match replaces only ``replace`` columns.

    ``incoming`` must hold at most one row per key. Replaced columns take
    the incoming values, NULLs included; every other column keeps the
    stored value. Stored rows without an incoming match are unchanged.
    """
    others = [c for c in existing.columns if c not in key and c not in replace]
    both = existing.select(*key, *replace, *others, F.lit(0).alias("_prio")).unionByName(
        incoming.select(*key, *replace, *[F.col(c) if c in incoming.columns else F.lit(None).alias(c) for c in others], F.lit(1).alias("_prio")),
        allowMissingColumns=False,
    )
    merged = both.groupBy(*key).agg(
        F.max_by(F.struct(*replace), "_prio").alias("_r"),
        F.min_by(F.struct(*others), "_prio").alias("_o") if others else F.lit(None).alias("_o"),
    )
    cols = [F.col(k) for k in key] + [F.col(f"_r.{c}").alias(c) for c in replace]
    cols += [F.col(f"_o.{c}").alias(c) for c in others]
    return merged.select(*cols).select(*existing.columns)


def insert_missing(existing: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Adds the incoming rows whose key is not stored yet (first insert wins)."""
    new = incoming.dropDuplicates(list(key)).join(existing.select(*key), list(key), "left_anti")
    return existing.unionByName(new.select(*existing.columns))


def update_by_key(
    existing: DataFrame, edits: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Applies edits to stored rows; edits for unknown keys are ignored.

    ``edits`` holds the key and the edited columns; every other column and
    every row without an edit stays as it is.
    """
    edited = [c for c in edits.columns if c not in key]
    e = edits.select(*key, *[F.col(c).alias(f"_new_{c}") for c in edited]).withColumn(
        "_hit", F.lit(True)
    )
    joined = existing.join(e, list(key), "left")
    cols = [
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in edited
        else F.col(c)
        for c in existing.columns
    ]
    return joined.select(*cols)


def delete_by_key(existing: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Removes the rows whose key is listed; unknown keys are ignored."""
    return existing.join(keys.select(*key), list(key), "left_anti")


def take_snapshot(rollup: DataFrame, record_date: Column) -> DataFrame:
    """Stamps rollup rows with the day they are filed under."""
    return rollup.withColumn("record_date", record_date.cast("date"))


def in_order(df: DataFrame, order: Sequence[str], keep: dict[str, Column] | None = None) -> DataFrame:
    """``df`` sorted over all tasks, with each row's task and place in it.

    ``keep`` replaces the columns by others once the rows are sorted. The rows
    are stored, since sorting them again could cut them into tasks elsewhere.
    Adds ``_task`` and ``_at`` (from 0).
    """
    from spendwise.sinks.store import Store

    at = F.monotonically_increasing_id()
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at)
    if keep is not None:
        ordered = ordered.select(*[c for c in df.columns if c not in order], *[c.alias(n) for n, c in keep.items()], "_at")
    placed = ordered.withColumn("_task", F.shiftright("_at", 33)).withColumn("_at", F.col("_at").bitwiseAND(2**33 - 1))
    return Store.fresh(df.sparkSession, "sorted").stage(placed)


def number_rows(df: DataFrame, order: Sequence[str], start: DataFrame, column: str = "id") -> DataFrame:
    """Numbers ``df`` consecutively after the value in one-row ``start``.

    Rows are sorted over all tasks and numbered from the count of the tasks
    before theirs, so no task sees more than its part of them.
    """
    placed = in_order(df, order)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_at") + 1 + start.select(start.columns[0]).scalar()
    return placed.join(starts, "_task").select(*df.columns, number.cast("bigint").alias(column))


def number_in_groups(
    df: DataFrame, group: str, order: Sequence[str], column: str, keep: dict[str, Column] | None = None
) -> DataFrame:
    """Numbers the rows of each value of ``group`` from 0, sorted by ``order``.

    Returns ``group``, ``column`` and the columns of ``keep``, or all others of
    ``df`` without it. A group may hold any share of the rows: it is spread over
    tasks, and each part is numbered from the count of those before it.
    """
    keep = {c: F.col(c) for c in df.columns if c != group} if keep is None else keep
    placed = in_order(df, [group, *order], {group: F.col(group), **keep})
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    starts = parts.select(group, "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_before"))
    number = (F.col("_before") + F.col("_at")).cast("bigint").alias(column)
    return placed.join(starts, [group, "_task"]).select(group, number, *keep)
