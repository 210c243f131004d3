"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points of a ring, and a document belongs to the first
point clockwise of its key. A shard takes documents up to its bound; those
beyond it go on clockwise to the next shard with room. The bounds add up to
the number of documents, so the shards' counts are at most one apart, and
only what overflows leaves its first shard.

The ring is cut into a fixed number of cells, whose counts alone decide how
the documents of a cell are dealt out.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.llm.documents import number_within, place_runs, scratch, staged

# Cells of the ring, as a power of two, and points of each shard.
CELL_BITS = 16
POINTS = 128


def ring(shards: int, points: int = POINTS, cell_bits: int = CELL_BITS) -> list[tuple[int, int]]:
    """The points of all shards as (cell, shard), clockwise."""
    def cell(shard: int, point: int) -> int:
        return int.from_bytes(blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()) >> (64 - cell_bits)

    return sorted((cell(s, p), s) for s in range(shards) for p in range(points))


def deal(counts: np.ndarray, points: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Runs (cell, first rank, shard, first slot) that deal the cells' documents to shards."""
    total = int(counts.sum())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    slots, runs, over = [0] * shards, [], []

    def give(cell: int, first: int, n: int, shard: int) -> int:
        n = min(n, room[shard])
        if n:
            runs.append((cell, first, shard, slots[shard]))
            slots[shard] += n
            room[shard] -= n
        return n

    owners = np.searchsorted([c for c, _ in points], np.arange(len(counts))) % len(points)
    for cell in np.flatnonzero(counts):
        n, owner = int(counts[cell]), int(owners[cell])
        got = give(int(cell), 0, n, points[owner][1])
        if got < n:
            over.append((int(cell), got, n - got, owner))
    for cell, first, n, owner in over:
        while n:
            owner = (owner + 1) % len(points)
            got = give(cell, first, n, points[owner][1])
            first, n = first + got, n - got
    return runs


def shard(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Puts every document into a shard and numbers the documents of a shard.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.
    ``size`` is the text's bytes and eight more; a null text has none. The law
    is ``rows``: counts of shards are at most one apart. Repeated and null ids
    are spread by their text, too.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text_crc32"), 64 - CELL_BITS).cast("long")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    ).withColumn("cell", key)
    rows = staged(rows, scratch(docs.sparkSession), "sizes")
    counts = np.zeros(2**CELL_BITS, np.int64)
    for r in rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[r["cell"]] = r["n"]
    runs = pd.DataFrame(deal(counts, ring(shards), shards), columns=["group", "first", "shard", "slot"], dtype=np.int64)
    placed = place_runs(number_within(rows, "cell", ["doc_id", "text_crc32", "size"]), "cell", runs, "shard int, slot long")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("place.shard").alias("shard"),
        (F.col("place.slot") + F.col("place.at")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
