"""Helpers shared by the corpus operators: reading documents, passing texts
to Python in batches, staged tables and numbering rows within groups."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from spendwise.sinks.store import checkpoint_root

# Texts turned into Python strings at a time inside a task.
SLICE = 256


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder on any file system Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The ``labels`` table of a folder: ``doc_id``, ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def held_out(doc_id: Column) -> Column:
    """Documents kept for testing: never fitted to, and held out wherever they appear."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def importable(spark: SparkSession) -> None:
    """Lets Python workers on this machine import the package from where it is.

    On a cluster it is installed on the workers or passed with ``--py-files``.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def map_texts(df: DataFrame, make: Callable[[], Callable[[Iterable[tuple]], Iterable[tuple]]], schema: str) -> DataFrame:
    """Runs a function of row tuples over ``df`` in every task.

    ``make`` builds the function once per task, so what it loads or caches
    lives as long as the task. The function yields tuples of ``schema``.
    Rows are handled as a stream: memory holds one slice of texts.
    """

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = make()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                out = list(fn(zip(*(c.to_pylist() for c in part.columns))))
                if out:
                    columns = [pa.array(v, type=f.type) for v, f in zip(zip(*out), arrow)]
                    yield pa.RecordBatch.from_arrays(columns, schema=arrow)
        # The worker lives on: what this task held goes back before the next one starts.
        del fn
        pa.default_memory_pool().release_unused()

    importable(df.sparkSession)
    return df.mapInArrow(run, schema)


def scratch(spark: SparkSession) -> str:
    """A new folder for staged tables, in the folder ``spark.checkpoint.dir`` names."""
    return f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"


def staged(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Writes ``df`` below ``folder`` and returns the stored rows.

    Later steps read the files, so a lost executor costs a re-read and not
    the work before it, and several readers don't repeat that work.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_within(rows: DataFrame, group: str, order: list[str], per_bucket: int = 20_000) -> DataFrame:
    """Adds ``rank``: a gapless number from 0 within each value of ``group``.

    A group may hold any share of the rows. Rows are spread over hashed
    buckets, counted per bucket and group, and numbered inside their bucket
    from the count of the buckets before it, so no task sees a whole group.
    ``rows`` is read three times and should be a stored table.
    """
    buckets = rows.count() // per_bucket + 1
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy("_bucket", group).orderBy(*order)
    return (
        rows.withColumn("_row", F.row_number().over(inside))
        .join(starts, [group, "_bucket"])
        .withColumn("rank", F.col("_start") + F.col("_row") - 1)
        .drop("_bucket", "_row", "_start")
    )


def place_runs(ranked: DataFrame, group: str, runs: pd.DataFrame, schema: str) -> DataFrame:
    """Gives each row of ``number_within`` the values of the run it falls into.

    ``runs`` has a row for each run of ranks of a group that is treated alike:
    ``group``, ``first`` (its first rank) and the columns of ``schema``. It is
    sent to every task and must be small whatever the number of rows. Adds
    ``place``: a struct of ``schema`` and ``at``, the rank within the run.
    """
    runs = runs.sort_values(["group", "first"])
    keys = runs["group"].to_numpy(np.int64) * 2**44 + runs["first"].to_numpy(np.int64)
    first = runs["first"].to_numpy(np.int64)
    values = {name: runs[name].to_numpy() for name in StructType.fromDDL(schema).names}

    @F.pandas_udf(f"{schema}, at long")
    def place(groups: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, groups.to_numpy(np.int64) * 2**44 + ranks.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({k: v[at] for k, v in values.items()} | {"at": ranks.to_numpy(np.int64) - first[at]})

    return ranked.withColumn("place", place(group, "rank"))
