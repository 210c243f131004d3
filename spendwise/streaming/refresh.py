"""Incremental refresh as pages land.

Landed pages are restatements, not increments: a later page replaces the
values of an earlier one, and a late page restates its whole day. So the
streams do not aggregate with watermarks (which would drop late revenue or
count restatements twice); each micro-batch merges its pages into the keyed
facts and recomputes the rollups of the stat days it touched from the full
facts. The merge is order-free and idempotent, which makes the final tables
independent of how the pages were split into batches, and a retried batch
harmless.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.operators import deliveries, rollups
from spendwise.operators.tables import upsert
from spendwise.plans.ingest import (
    SNAPSHOT_COLUMNS,
    SNAPSHOT_KEY,
    SNAPSHOT_VALUES,
    file_snapshots,
    ingest_earnings_pages,
    merge_delivery,
    merge_spend_pages,
    snapshot_view,
)
from spendwise.sinks.store import Store
from spendwise.sources.tables import SCHEMAS, table_path


def source_path(spark: SparkSession, root: str, name: str) -> str:
    """Path a file stream reads table ``name`` from (a folder, or one file)."""
    path = table_path(root, name)
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    # A stream reads folders; a lone file is found by a pattern that only its name fits.
    return path[:-1] + "[" + path[-1] + "]" if fs.isFile(p) else path


def page_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def refresh_touched_snapshots(store: Store, base: DataFrame, days: list[dt.date], as_of: dt.date) -> None:
    """Rebuilds the snapshot rows of the touched stat ``days``.

    For every record day those stat days are filed under, the stored rows of
    other stat days are kept, and the rows of the touched stat days are the
    run's starting snapshot (``base``) upserted with the current rollup of
    the full facts. Only those record-day partitions are rewritten.
    """
    days = [d for d in days if d is not None]
    if not days:
        return
    facts = store.read("spend_facts").where(F.col("stat_date").isin(days))
    filed = file_snapshots(rollups.spend_rollup(facts), as_of).select(*SNAPSHOT_COLUMNS)
    # A stat day is filed under one record day: today's under today, others under yesterday.
    record = F.when(F.col("stat_date") == F.lit(as_of), F.lit(as_of)).otherwise(F.lit(as_of - dt.timedelta(days=1)))
    redone = F.col("stat_date").isin(days) & (F.col("record_date") == record)
    records = {as_of if d == as_of else as_of - dt.timedelta(days=1) for d in days}
    keep = snapshot_view(store, base).where(F.col("record_date").isin(records) & ~redone)
    redo = base.select(*SNAPSHOT_COLUMNS).where(redone)
    merged = keep.unionByName(upsert(redo, filed, SNAPSHOT_KEY, SNAPSHOT_VALUES))
    store.write(merged, "spend_snapshots", partition_by="record_date")


def spend_batch_handler(
    store: Store,
    base: DataFrame,
    as_of: dt.date,
    after: Callable[[int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: merge pages, then refresh the touched days."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.persist()
        try:
            days = merge_spend_pages(store, pages)
            refresh_touched_snapshots(store, base, days, as_of)
            if after is not None:
                after(batch_id)
        finally:
            pages.unpersist()

    return handle


def earnings_batch_handler(store: Store, apps: DataFrame) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.persist()
        try:
            ingest_earnings_pages(store, pages, apps)
        finally:
            pages.unpersist()

    return handle


def catalog_batch_handler(store: Store, analytics_apps: DataFrame) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: merge analytics and catalog pages into their tables."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.persist()
        try:
            merge_delivery(store, deliveries.RETENTION, deliveries.retention_rows(pages, analytics_apps))
            merge_delivery(store, deliveries.ACTIVITY, deliveries.activity_rows(pages))
            merge_delivery(store, deliveries.CAMPAIGNS, deliveries.campaign_rows(pages))
            merge_delivery(store, deliveries.AUDIENCES, deliveries.audience_rows(pages))
            merge_delivery(store, deliveries.PLACEMENTS, deliveries.placement_rows(pages))
            store.clean()
        finally:
            pages.unpersist()

    return handle


def start_stream(stream: DataFrame, handler, checkpoint: str):
    """Starts a stream over everything landed so far; it stops by itself."""
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def await_streams(*queries) -> None:
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Runs a stream over everything landed so far, then stops."""
    await_streams(start_stream(stream, handler, checkpoint))
