"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.llm.documents import importable, staged

# Edges that one task joins to trees, and nodes whose trees it holds at a time.
EDGES = 1_000_000
NODES = 1_000_000


def trees(batches: Iterable[pd.DataFrame], most: int = NODES) -> Iterator[pd.DataFrame]:
    """Edges ``a, b`` that connect what the given ones do: from each node to the least.

    Holds the trees of about ``most`` nodes and starts anew beyond, so what is
    connected through nodes met before stays connected by their edges.
    """
    above: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := above.setdefault(x, x)) != x:
            above[x] = x = above[up]
        return x

    def stars() -> pd.DataFrame:
        return pd.DataFrame([(x, root(x)) for x in above if above[x] != x], columns=["a", "b"], dtype="int64")

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            above[max(a, b)] = min(a, b)
        if len(above) > most:
            yield stars()
            above.clear()
    yield stars()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node of each node's component: ``node, root``.

    ``edges`` has columns ``a`` and ``b``. Tasks first replace the edges they
    hold by trees, which shortens paths without a shuffle. Then each round every
    node takes the smallest root among its neighbours and then the root of that
    root, which halves the paths, so rounds grow with the logarithm of the
    longest. The roots of a round are written to ``folder``; a hub's edges are
    combined before they are shuffled.
    """
    importable(edges.sparkSession)
    # Written once before they are turned round: edges that were found twice might differ.
    found = staged(edges.select("a", "b").where("a <> b").mapInPandas(trees, "a long, b long"), folder, "found")
    tasks = found.count() // EDGES + 1
    edges = staged(found.coalesce(tasks).mapInPandas(trees, "a long, b long"), folder, "edges")
    both = edges.union(edges.select("b", "a"))
    roots = staged(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")), folder, "roots-0")
    number = 0
    while True:
        number += 1
        offered = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("offer"))
        # The old root of a node hears of the node's offer, too, so that whole trees move.
        moved = roots.join(offered, F.col("node") == F.col("a"))
        heard = moved.select("node", "offer").union(moved.select(F.col("root").alias("node"), "offer")).groupBy("node").agg(F.min("offer").alias("offer"))
        nearer = roots.join(heard, "node").select("node", "root", F.least("root", "offer").alias("next"))
        above = nearer.select(F.col("node").alias("next"), F.col("next").alias("top"))
        new = nearer.join(above, "next", "left").select("node", F.least("next", F.coalesce("top", "next")).alias("root"), "root")
        new = staged(new.toDF("node", "root", "before"), folder, f"roots-{number}")
        roots = new.select("node", "root")
        if new.where("root <> before").isEmpty():
            return roots
