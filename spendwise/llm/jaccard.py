"""Exact Jaccard join of documents on word n-grams, by the size of their sets.

Documents with equal sets are one node from the start. Small (light) sets are
joined without a look at other sets: a pair is similar exactly if both become
equal after few deletions, so every subset of the needed sizes is a key. The
number of subsets explodes with the size; from the size where they outnumber
the set's elements, sets are heavy and inverted lists are scanned instead.

Lists are scanned side by side only where a pair can be: sets that are mostly
of n-grams no other document has drop out, the rest are grouped by parts that
similar sets must share (if so many elements differ at most, some of more parts
don't), and each group's lists fit a task. As similar sets share several parts,
each set does without its most common ones, so a passage that many documents
quote doesn't bring them together. Larger groups are cut into blocks, each pair
of which is one task. Only links that connect are kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendwise.llm.components import components
from spendwise.llm.documents import importable, map_texts, scratch, staged

# Elements whose lists one task scans, and one element in so many that tells rare ones.
BLOCK = 2_000_000
SAMPLE = 4
# Word hashes that are remembered, in bytes of their words.
REMEMBERED = 4_000_000
PART_KEYS = "array<struct<size_class:int,spare:int,keys:array<long>>>"


class WordHashes(dict):
    """64-bit hashes of words; starts anew beyond ``REMEMBERED`` bytes of them."""

    held = 0

    def __missing__(self, word: bytes) -> int:
        self.held += len(word)
        if self.held > REMEMBERED:
            self.clear()
            self.held = len(word)
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest())
        return value


_words = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, n: int) -> np.ndarray:
    """The set of a text's n-grams of words as sorted hashes; fewer words make one."""
    # Of bytes, only A-Z have a lower case, and only blanks and \t to \r split words.
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.array([_words[w] for w in words], np.uint64)
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(words) - n + 1 + i]
    return np.unique(mixed(grams))


@lru_cache(maxsize=8)
def light_below(percent: int) -> int:
    """The size from which subsets outnumber what scanning lists costs."""
    size = 1
    while sum(math.comb(size, d) for d in range(size * (100 - percent) // 100 + 1)) <= 2 * size:
        size += 1
    return size


def subset_keys(elements: np.ndarray, percent: int) -> Iterator[tuple[int, int, int]]:
    """Keys of the subsets that a similar set can share: ``key, size, deleted``."""
    total = int(elements.sum())
    for deleted in range(len(elements) * (100 - percent) // 100 + 1):
        for gone in combinations(elements.tolist(), deleted):
            yield (total - sum(gone)) % 2**64, len(elements) - deleted, deleted


@lru_cache(maxsize=4096)
def parts(size: int, most: int, percent: int) -> tuple[int, int, int]:
    """For sets from ``size`` to ``most``: parts, how many must agree, and the least strong size.

    Weak parts hold few elements and agree by chance. There are enough parts
    that, but for rare sets, more must agree than are weak.
    """
    differ = most * (100 - percent) // percent
    for strong in (3, 2, 1):
        for agree in range(2, differ + 8):
            mean = size / (differ + agree)
            weak = (differ + agree) * math.exp(-mean) * sum(mean**i / math.factorial(i) for i in range(strong))
            if weak + 4 * math.sqrt(weak) < agree:
                return differ + agree, agree, strong
    return differ + 2, 2, 1


@lru_cache(maxsize=8)
def size_classes(percent: int) -> list[int]:
    """Least sizes of classes; similar sets are in the same or neighbouring ones."""
    least = [1]
    while least[-1] < 2**40:
        least.append(least[-1] * 100 // percent + 1)
    return least


def part_keys(elements: np.ndarray, percent: int) -> list[tuple[int, int, list[int]]]:
    """Keys of a set's parts, of which any two similar sets share some: ``size_class, spare, keys``.

    In one of their size classes they still share a key if each set leaves out
    its ``spare`` most common ones there.
    """
    least = size_classes(percent)
    own = int(np.searchsorted(least, len(elements), side="right")) - 1
    keys = []
    for k in {max(own - 1, 0), own}:
        n, agree, strong = parts(least[k], least[k + 1] - 1, percent)
        part = ((elements >> np.uint64(17)) % np.uint64(n)).astype(np.int64)
        held = np.bincount(part, minlength=n)
        sums = np.zeros(n, np.uint64)
        np.add.at(sums, part, elements)
        weak = int((held < strong).sum())
        use = held >= strong if weak < agree else np.ones(n, bool)
        place = np.arange(n, dtype=np.uint64) + np.uint64(k << 40)
        keys.append((k, max(agree - 1 - weak, 0), mixed(mixed(sums) + mixed(place + np.uint64(1)))[use].view(np.int64).tolist()))
    return keys


def meetings(sets: DataFrame) -> DataFrame:
    """Sets that may be similar to others, each with the first set of a shared part: ``node, first``.

    Similar sets meet directly or by others. Of the parts that two of them share,
    the rarest stays: the others are more common, and too many to be all left out.
    """
    keys = sets.select("node", F.explode("keys").alias("k")).select("node", "k.size_class", "k.spare", F.explode("k.keys").alias("key"))
    shared = keys.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("holders > 1")
    common = F.dense_rank().over(Window.partitionBy("node", "size_class").orderBy(F.desc("holders"), "key"))
    rare = shared.withColumn("common", common).where("common > spare").select("node", "key")
    return rare.withColumn("first", F.min("node").over(Window.partitionBy("key"))).where("node <> first").select("node", "first").distinct()


def signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets, found by scanning their elements' lists."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(np.concatenate(sets), kind="stable")
    listed = owner[order]
    _, list_of, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    group, links, at = np.arange(len(sets)), [], 0
    for i, size in enumerate(sizes):
        own = list_of[at : at + size]
        at += size
        own = own[lengths[own] > 1]
        if not len(own):
            continue
        n = lengths[own]
        places = np.repeat(starts[own] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        common = np.bincount(listed[places], minlength=i)[:i]
        similar = np.flatnonzero((common > 0) & (100 * common >= percent * (size + sizes[:i] - common)))
        for g, j in zip(*np.unique(group[similar], return_index=True)):
            if g != group[i]:
                links.append((int(ids[i]), int(ids[similar[j]])))
                group[group == g] = group[i]
    return links


def link(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Groups documents whose n-gram sets are similar, directly or by others.

    Two documents link if their sets share at least ``percent`` in 100 of
    their union. Returns ``doc_id, n_shingles, component_id`` (the smallest id
    that links lead to). Texts without words, and rows without an id, link with
    nothing. Repeated rows keep their rows.
    """
    spark, folder = docs.sparkSession, scratch(docs.sparkSession)
    docs, light = docs.select("doc_id", "text"), light_below(percent)

    def make_sizes() -> Callable[[Iterable[tuple]], Iterator[tuple]]:
        def rows(batch: Iterable[tuple]) -> Iterator[tuple]:
            for doc_id, text in batch:
                s = shingles(text, n)
                node = signed(int(s.sum())) if len(s) and doc_id is not None else None
                some = s[s % np.uint64(SAMPLE) == 0].view(np.int64) if len(s) >= light else s[:0].view(np.int64)
                keys = [(signed(k), size, d) for k, size, d in subset_keys(s, percent)] if 0 < len(s) < light else []
                yield doc_id, len(s), node, some, keys

        return rows

    schema = "doc_id long, n_shingles long, node long, some array<long>, subsets array<struct<key:long,size:int,deleted:int>>"
    sizes = staged(map_texts(docs, make_sizes, schema), folder, "sizes").where("node is not null")
    nodes = sizes.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))

    # Light sets: a pair that shares a subset is similar if few enough elements are beyond it.
    subsets = sizes.select("node", F.explode("subsets").alias("s")).select("node", "s.*").distinct()
    least = F.min(F.struct("deleted", "node")).over(Window.partitionBy("key", "size"))
    beyond = F.col("deleted") + F.col("least.deleted")
    light_links = (
        subsets.withColumn("least", least)
        .where((F.col("least.node") != F.col("node")) & (100 * F.col("size") >= percent * (F.col("size") + beyond)))
        .select(F.col("node").alias("a"), F.col("least.node").alias("b"))
    )

    # Heavy sets: at most (100 - percent) in 100 elements of a linked set are its own alone.
    alone = (
        sizes.select("node", F.explode("some").alias("element")).groupBy("element")
        .agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
        .groupBy("node").agg(F.count(F.lit(1)).alias("alone"))
    )
    # Bernstein's bound: a linked set drops out with a chance below 1e-12.
    mean = F.col("n") * (100 - percent) / (100 * SAMPLE)
    most = mean + 9.3 + F.sqrt(85 + 55.4 * mean)
    heavy = nodes.where(F.col("n") >= light * percent // 100).join(alone, "node", "left").where(F.coalesce("alone", F.lit(0)) <= most)

    def make_sets() -> Callable[[Iterable[tuple]], Iterator[tuple]]:
        def rows(batch: Iterable[tuple]) -> Iterator[tuple]:
            for (text,) in batch:
                s = shingles(text, n)
                if len(s):
                    yield signed(int(s.sum())), len(s), s.view(np.int64), part_keys(s, percent)

        return rows

    texts = docs.join(heavy.select("doc_id"), "doc_id", "left_semi").select("text")
    sets = staged(map_texts(texts, make_sets, f"node long, n long, elements array<long>, keys {PART_KEYS}"), folder, "sets")
    # All a node's firsts belong together, so they are tied to the least of them, not each to the node.
    tied = meetings(sets).withColumn("least", F.min("first").over(Window.partitionBy("node")))
    ends = F.explode(F.array("node", "first")).alias("a")
    groups = components(tied.select(ends, F.col("least").alias("b")), f"{folder}/groups")

    grouped = groups.join(sets.select("node", "n"), "node").groupBy("root").agg(F.sum("n").alias("weight"))
    tasks = grouped.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0] // BLOCK + spark.sparkContext.defaultParallelism
    blocks = (F.floor(F.col("weight") / BLOCK) + 1).cast("int")
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    pair = lambda other: F.xxhash64("root", F.least(block, other), F.greatest(block, other))
    placed = groups.join(grouped.select("root", blocks.alias("blocks")), "root").select(
        "node", F.explode(F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("root"), F.lit(tasks))))
                          .otherwise(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair))).alias("task"),
    )

    def scan(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node")
        found = linked(group["node"].to_numpy(), list(group["elements"]), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    importable(spark)
    heavy_links = placed.join(sets.select("node", "elements"), "node").groupBy("task").applyInPandas(scan, "a long, b long")

    roots = components(light_links.union(heavy_links), f"{folder}/links")
    named = nodes.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "root").select("node", "component_id")
    all_rows = spark.read.schema(schema).parquet(f"{folder}/sizes").select("doc_id", "n_shingles", "node")
    return all_rows.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
