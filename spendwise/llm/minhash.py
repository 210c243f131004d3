"""Near-duplicate groups by SuperMinHash signatures.

Every element of a set ranks the signature's places in an order of its own,
and a place goes to the element that ranks it first. A set's elements win about
equally many places, so signatures vary less than with independent hashes, and
once all places are taken later ranks need no look. Bands of places are the
keys by which similar sets meet.

Sets that meet are compared in full, but not in all pairs. Each is first
compared with one other, which links most copies. What a group's largest part
doesn't hold by then is compared with the whole group, in blocks if it is large.
Links are grouped by union-find.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.llm.components import components
from spendwise.llm.documents import map_texts, scratch, staged
from spendwise.llm.jaccard import mixed, shingles, signed

# Places of a signature (a power of two), and of a band. Two sets that share 80 in
# 100 of their union have no band in common in 5 of 100 million cases.
PLACES, BAND = 128, 4
# Elements of the sets that a block holds.
BLOCK = 1_000_000


def signatures(sets: list[np.ndarray], places: int = PLACES) -> np.ndarray:
    """A row of ``places`` numbers for each set of 64-bit hashes, none of them empty."""
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    taken = np.full((len(sets), places), 2**64 - 1, np.uint64)
    # An odd step from a start visits all places: the element's own order of them.
    start, step = mixed(elements + np.uint64(1)), mixed(elements + np.uint64(2)) | np.uint64(1)
    for rank in range(places):
        place = ((start + step * np.uint64(rank)) % np.uint64(places)).astype(np.int64)
        value = (np.uint64(rank) << np.uint64(56)) | (mixed(elements + np.uint64(3 + rank)) >> np.uint64(8))
        np.minimum.at(taken.reshape(-1), owner * places + place, value)
        # Later ranks can't win where all places are taken by this one or earlier ones.
        going = (taken >> np.uint64(56) > rank).any(axis=1)[owner]
        if not going.any():
            break
        if not going.all():
            elements, owner, start, step = elements[going], owner[going], start[going], step[going]
    return taken


def bands(signature: np.ndarray, size: int = BAND) -> np.ndarray:
    """The keys of each row's bands as signed 64-bit numbers."""
    parts = signature.reshape(len(signature), -1, size)
    keys = np.arange(parts.shape[1], dtype=np.uint64)[None, :]
    for i in range(size):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys.view(np.int64)


def linked(nodes: np.ndarray, parts: np.ndarray, asks: np.ndarray, main: int, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect all that are.

    Each set that ``asks`` is compared with all others, unless links lead from it
    to the part ``main`` by then. ``parts`` tells which sets are connected already.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    marked, parts, links = np.zeros(codes.max() + 1, np.int64), parts.copy(), []
    for i in np.flatnonzero(asks):
        if parts[i] == main:
            continue
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        similar = np.flatnonzero((100 * common >= percent * (sizes + sizes[i] - common)) & (parts != parts[i]))
        for part, j in zip(*np.unique(parts[similar], return_index=True)):
            links.append((int(nodes[i]), int(nodes[similar[j]])))
            low, high = (part, parts[i]) if part == main else (parts[i], part)
            parts[parts == high] = low
    return links


def alike(sets: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between sets and their ``first`` where these are similar."""
    other = others.select(F.col("node").alias("first"), F.col("elements").alias("others"))
    both = F.size(F.array_intersect("elements", "others"))
    union = F.size("elements") + F.size("others") - both
    return sets.join(other, "first").where(100 * both >= percent * union).select(F.col("node").alias("a"), F.col("first").alias("b"))


def group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose n-gram sets are similar, directly or by others.

    Words are what stands between blanks, with A-Z in lower case. Two documents
    link if their sets of ``n`` words share at least ``percent`` in 100 of their
    union, 80 or more. Returns ``doc_id, n_shingles, component_id`` (the smallest
    id that links lead to) and ``kept`` (whether it is the document's own).
    Fewer than ``n`` words make one n-gram. Texts without words, and rows without
    an id, link with nothing and are kept. Repeated rows keep their rows.
    """
    if percent < 80:
        raise ValueError("signatures find sets that share 80 in 100 of their union or more")
    folder = scratch(docs.sparkSession)
    docs = docs.select("doc_id", "text")

    def make_rows() -> Callable[[Iterable[tuple]], Iterator[tuple]]:
        def rows(batch: Iterable[tuple]) -> Iterator[tuple]:
            ids, texts = zip(*batch)
            sets = [shingles(t, n) for t in texts]
            full = [i for i, s in enumerate(sets) if len(s) and ids[i] is not None]
            keys = dict(zip(full, bands(signatures([sets[i] for i in full])))) if full else {}
            for i, (doc_id, s) in enumerate(zip(ids, sets)):
                yield doc_id, len(s), signed(int(s.sum())) if i in keys else None, keys.get(i)

        return rows

    rows = staged(map_texts(docs, make_rows, "doc_id long, n_shingles long, node long, bands array<long>"), folder, "rows")
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.any_value("bands").alias("bands"))
    nodes = staged(nodes, folder, "nodes")

    # Sets that share a key with others, each with the least of these.
    keyed = nodes.select("node", "n", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    members = staged(keyed.join(shared.select("key", "least"), "key"), folder, "members")
    firsts = members.groupBy("node").agg(F.min("least").alias("first"))
    wanted = firsts.join(nodes.select("node", "doc_id"), "node")

    def make_sets() -> Callable[[Iterable[tuple]], Iterator[tuple]]:
        def sets(batch: Iterable[tuple]) -> Iterator[tuple]:
            for node, first, text in batch:
                s = shingles(text, n)
                # Rows of one id may have several texts.
                if signed(int(s.sum())) == node:
                    yield node, first, s.view(np.int64)

        return sets

    texts = docs.join(wanted, "doc_id").select("node", "first", "text")
    sets = staged(map_texts(texts, make_sets, "node long, first long, elements array<long>"), folder, "sets")
    centres = sets.join(firsts.select(F.col("first").alias("node")).distinct(), "node", "left_semi")
    links = staged(alike(sets.where("node <> first"), centres, percent), folder, "links")

    # Sets that meet directly or by others, and how they are linked so far.
    meet = components(members.select(F.col("node").alias("a"), F.col("least").alias("b")), f"{folder}/meet").withColumnRenamed("root", "meet")
    placed = meet.join(nodes.select("node", "n"), "node").join(components(links, f"{folder}/first"), "node", "left")
    placed = staged(placed.withColumn("part", F.coalesce("root", "node")).drop("root"), folder, "placed")
    parts = placed.groupBy("meet", "part").agg(F.count(F.lit(1)).alias("m"), F.sum("n").alias("weight"))
    main = F.max_by(F.struct("part", "m", "weight"), F.struct("m", "part"))
    open_groups = parts.groupBy("meet").agg(main.alias("main"), F.sum("m").alias("m"), F.sum("weight").alias("weight")).where("m > main.m and m > 2")
    blocks = lambda weight: F.floor(weight / BLOCK).cast("int")
    open_groups = open_groups.select("meet", F.col("main.part").alias("main"), blocks(F.col("weight") - F.col("main.weight")).alias("rows"), blocks(F.col("weight")).alias("columns"))
    # A block of sets that ask is a row, a block of all sets a column, and a task has one of either.
    at = lambda last, salt: F.pmod(F.xxhash64("node", F.lit(salt)), F.col(last) + 1).cast("int")
    dealt = placed.join(open_groups, "meet").withColumn("row", F.when(F.col("part") != F.col("main"), at("rows", 1))).withColumn("column", at("columns", 2))
    answers = F.transform(F.sequence(F.lit(0), "rows"), lambda r: F.struct(r.alias("r"), F.col("column").alias("c")))
    asks = F.transform(F.sequence(F.lit(0), "columns"), lambda c: F.struct(F.col("row").alias("r"), c.alias("c")))
    dealt = dealt.select("node", "meet", "part", "main", "row", F.explode(F.when(F.col("row").isNull(), answers).otherwise(F.array_union(answers, asks))).alias("cell"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = linked(*(group[c].to_numpy() for c in ("node", "part")), (group["row"] == group["r"]).to_numpy(), group["main"].iloc[0], list(group["elements"]), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    cells = dealt.select("node", "meet", "part", "main", "row", "cell.r", "cell.c").join(sets.select("node", "elements"), "node")
    links = links.union(cells.groupBy("meet", "r", "c").applyInPandas(compare, "a long, b long"))
    roots = components(links, f"{folder}/roots")
    named = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    placed = rows.select("doc_id", "n_shingles", "node").join(named.join(smallest, "root").select("node", "component_id"), "node", "left")
    own = F.coalesce("component_id", "doc_id")
    return placed.select("doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept"))
