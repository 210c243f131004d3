"""Parquet tables that jobs maintain, in versions that readers see whole.

A table is a folder ``<root>/<name>`` of version folders and one small file,
``current.json``, that names the folders its rows are in. A write adds a new
version and then switches the file, so a reader sees the table before the
write or after it, and a write that fails halfway changes nothing. A merge may
read the table that it replaces, since it never writes over it. Of partitioned
tables only the partitions that are written anew move to the new version.

Versions and staged copies that a store no longer needs stay until
:meth:`Store.clean`, because data frames read earlier may still use them.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode, where none may be configured, a new folder on this machine
    is set; on a cluster the setting is required, since executors must share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="spendwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


class Store:
    """A folder of versioned Parquet tables maintained by the jobs."""

    def __init__(self, spark: SparkSession, root: str):
        from spendwise.session import configure

        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self._written: set[str] = set()
        self._unused: list[str] = []
        self._staged: list[str] = []

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Store":
        """A new, empty store in the shared checkpoint folder."""
        base = checkpoint_root(spark).rstrip("/")
        return cls(spark, f"{base}/spendwise-{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _files(self, path: str):
        """The file system of a path, and the path as its object."""
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _current(self, name: str) -> dict | None:
        """The table's schema and the folders of its rows; None without a table."""
        fs, p = self._files(f"{self.path(name)}/current.json")
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _switch(self, name: str, current: dict) -> None:
        """Makes ``current`` what readers of the table see from now on."""
        jvm, path = self.spark._jvm, f"{self.path(name)}/current.json"
        fs, new = self._files(f"{path}.{uuid.uuid4().hex}")
        stream = fs.create(new, True)
        stream.write(bytearray(json.dumps(current).encode()))
        stream.close()
        replace = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self.spark._jsc.hadoopConfiguration())
        context.rename(new, self._files(path)[1], replace)

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def partitions(self, name: str) -> list[str]:
        """Values of the partition column that the table has rows for."""
        current = self._current(name) or {"folders": []}
        return [f.rpartition("=")[2] for f in current["folders"] if f.count("=") == 2]

    def read(self, name: str) -> DataFrame:
        """The stored rows as they are now, also if the table is replaced later."""
        current = self._current(name)
        if current is None:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        schema = StructType.fromJson(current["schema"])
        if not current["folders"]:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(*[f"{self.path(name)}/{f}" for f in current["folders"]]).select(*schema.names)

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """The stored table, or an empty frame with ``like``'s schema."""
        if self.exists(name):
            return self.read(name).select(*like.columns)
        return self.spark.createDataFrame([], like.schema)

    def write(self, df: DataFrame, name: str, *, partition_by: str | None = None, append: bool = False, parts: Sequence = ()) -> DataFrame:
        """Writes ``df`` as the new version of a table and returns the stored table.

        With ``partition_by`` only the partitions present in ``df`` are
        replaced, and those of ``parts``, which end up empty if ``df`` has no
        rows for them; with ``append`` nothing is.
        """
        before = self._current(name) or {"folders": []}
        version = f"version={uuid.uuid4().hex}"
        target = f"{self.path(name)}/{version}"
        if partition_by:
            # Rows of a day come together, so each day has few files.
            df.hint("rebalance", F.col(partition_by)).write.partitionBy(partition_by).parquet(target)
            fs, p = self._files(target)
            new = [f"{version}/{x.getPath().getName()}" for x in fs.listStatus(p) if x.isDirectory()]
            for emptied in {f"{version}/{partition_by}={value}" for value in parts} - set(new):
                fs.mkdirs(self._files(f"{self.path(name)}/{emptied}")[1])
                new.append(emptied)
        else:
            df.write.parquet(target)
            new = [version]
        written = {f.partition("/")[2] for f in new}
        kept = [f for f in before["folders"] if append or partition_by and f.partition("/")[2] not in written]
        self._unused += [f"{self.path(name)}/{f}" for f in before["folders"] if f not in kept and f.partition("/")[0] in self._written]
        self._switch(name, {"schema": df.schema.jsonValue(), "folders": kept + new})
        self._written.add(version)
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Adds rows to table ``name`` and returns the stored table."""
        return self.write(df, name, append=True)

    def stage(self, df: DataFrame) -> DataFrame:
        """``df`` as a stored copy, so that what reads it doesn't repeat the work before it."""
        path = self.path(f"_staging/{uuid.uuid4().hex}")
        df.write.parquet(path)
        self._staged.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clean(self) -> None:
        """Removes staged copies and replaced versions that this store object wrote.

        Call it when no data frame read before is needed any more.
        """
        for path in self._staged + self._unused:
            fs, p = self._files(path)
            fs.delete(p, True)
        self._staged, self._unused = [], []
