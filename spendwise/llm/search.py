"""Ranked lexical search of many queries over all documents at once.

Queries share words, so their scores share sums. Words that the same queries
ask for are one accumulator; and the queries' words, most shared first, form a
tree whose every node is its parent's sum and one accumulator more. Each sum is
worked out once for a block of documents and used by all queries below it.

Two passes do the work. The first reads each text once and keeps what queries
ask for: the counts of their words in each document. The second scores whole
blocks of documents, and a task sends on the best of each query only.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendwise.llm.documents import importable, map_texts, scratch, staged

# Bytes that aren't part of words become blanks, and A-Z lower case.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Bytes of query texts that are searched for at a time.
QUERIES = 32_000_000
# Sums that are held at a time, over all documents of a block.
SUMS = 4_000_000
# Candidates that a task holds before it drops all but the best.
HELD = 500_000
# The id of documents without one, which rank last among equals.
NO_ID = 2**63 - 1


def words(text: str | None) -> list[bytes]:
    """Letters and digits that stand together, with A-Z in lower case."""
    return (text or "").encode().translate(LETTERS).split()


class Sharing:
    """Which sums the queries share.

    ``group[word]`` is the accumulator of a word. Sum ``i`` is that of
    ``parent[i]`` and accumulator ``added[i]``; sum 0 is empty. Sums are sorted
    by ``levels``, so those of a level depend on earlier ones only. ``ends``
    has each query's own sum.
    """

    def __init__(self, queries: list[set[int]]):
        askers: defaultdict[int, list[int]] = defaultdict(list)
        for number, asked in enumerate(queries):
            for word in asked:
                askers[word].append(number)
        groups: dict[tuple[int, ...], int] = {}
        self.group = {word: groups.setdefault(tuple(by), len(groups)) for word, by in askers.items()}
        paths: list[list[int]] = [[] for _ in queries]
        for by, group in sorted(groups.items(), key=lambda g: (-len(g[0]), g[1])):
            for number in by:
                paths[number].append(group)
        parent, added, level, ends, known = [0], [0], [0], [], {}
        for path in paths:
            at = 0
            for group in path:
                below = known.get((at, group))
                if below is None:
                    below = known[at, group] = len(parent)
                    parent.append(at)
                    added.append(group)
                    level.append(level[at] + 1)
                at = below
            ends.append(at)
        order = np.argsort(level, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.parent, self.added, self.ends = place[np.array(parent)[order]], np.array(added)[order], place[ends]
        self.levels = np.searchsorted(np.array(level)[order], np.arange(1, max(level) + 2))
        self.groups = len(groups)

    def sums(self, shares: np.ndarray) -> np.ndarray:
        """Each query's total, from the accumulators' values for a row of documents."""
        out = np.zeros((len(self.parent), shares.shape[1]), np.int64)
        for start, stop in zip(self.levels, self.levels[1:]):
            out[start:stop] = out[self.parent[start:stop]] + shares[self.added[start:stop]]
        return out[self.ends]


POSTINGS = (
    "doc_ids array<long>, lengths array<long>, docs array<int>, words array<int>, counts array<long>, "
    "held array<struct<word:int,docs:long>>, n_docs long, n_words long"
)


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Blocks of documents that have words, with their counts of the numbered ones."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def make() -> Callable[[Iterable[tuple]], Iterator[tuple]]:
        known = shared.value

        def block(batch: Iterable[tuple]) -> Iterator[tuple]:
            ids, lengths, at, which, counts = [], [], [], [], []
            for doc_id, text in batch:
                said = words(text)
                if not said:
                    continue
                found = Counter(said)
                for word in found.keys() & known.keys():
                    at.append(len(ids))
                    which.append(known[word])
                    counts.append(found[word])
                ids.append(NO_ID if doc_id is None else doc_id)
                lengths.append(len(said))
            if ids:
                yield ids, lengths, at, which, counts, list(Counter(which).items()), len(ids), sum(lengths)

        return block

    return map_texts(docs.select("doc_id", "text"), make, POSTINGS)


def best(found: list[tuple[np.ndarray, ...]], top: int) -> tuple[np.ndarray, ...]:
    """Of columns query, score and document: the best ``top`` rows of each query, in order."""
    query, score, doc = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((doc, -score, query))
    query, score, doc = query[order], score[order], doc[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < top
    return query[keep], score[keep], doc[keep]


def scores(blocks: DataFrame, sharing: Sharing, weights: np.ndarray, n_docs: int, n_words: int, top: int) -> DataFrame:
    """The best documents that each task found for each query: ``query, doc_id, score``."""
    group = np.array([sharing.group[w] for w in range(len(weights))])
    shared = blocks.sparkSession.sparkContext.broadcast((sharing, group, weights))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sharing, group, weights = shared.value
        queries = len(sharing.ends)
        least, found = np.ones(queries, np.int64), []
        for batch in batches:
            for ids, lengths, docs, which, counts in zip(*(batch[c] for c in ("doc_ids", "lengths", "docs", "words", "counts"))):
                spread = np.array([50 + 50 * n * n_docs // n_words for n in lengths.tolist()], np.int64)
                value = weights[which] * (10**9 * counts // (1000 * counts + 20 * spread[docs]))
                wide = max(1, SUMS // len(sharing.parent))
                for start in range(0, len(ids), wide):
                    here = (docs >= start) & (docs < start + wide)
                    shares = np.zeros((sharing.groups, min(wide, len(ids) - start)), np.int64)
                    np.add.at(shares, (group[which[here]], docs[here] - start), value[here])
                    total = sharing.sums(shares)
                    query, doc = np.nonzero(total >= least[:, None])
                    found.append((query, total[query, doc], ids[doc + start]))
                if sum(len(f[0]) for f in found) > HELD + 2 * top * queries:
                    found = [best(found, top)]
                    # Whoever scores less than the last of a full list can't enter it.
                    query, score, _ = found[0]
                    full = np.flatnonzero(np.bincount(query, minlength=queries) >= top)
                    least[full] = score[np.searchsorted(query, full, side="right") - 1]
        if found:
            query, score, doc = best(found, top)
            yield pd.DataFrame({"query": query, "doc_id": doc, "score": score})

    importable(blocks.sparkSession)
    # Few tasks send few rows: their number follows the cluster and not the documents.
    tasks = 8 * blocks.sparkSession.sparkContext.defaultParallelism
    return blocks.coalesce(tasks).mapInPandas(run, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. A word's
    weight falls with the documents that hold it, and its count weighs less the
    longer the document; an item's words count once each. Scores are whole
    numbers above 0, equal ones rank by ``doc_id``, those without one last.
    Rows with the same ``item_id`` are one item with the words of all. Items
    and documents without words find nothing and aren't found; repeated
    documents rank each.
    """
    spark, folder = docs.sparkSession, scratch(docs.sparkSession)
    items = items.select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts, found = size // QUERIES + 1, []
    for part in range(parts):
        asked: defaultdict[object, set[bytes]] = defaultdict(set)
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toLocalIterator():
            asked[item].update(words(text))
        asked = {item: said for item, said in asked.items() if said}
        numbers = {word: n for n, word in enumerate(sorted(set().union(*asked.values())))}
        blocks = staged(postings(docs, numbers), folder, f"postings-{part}")
        n_docs, n_words = blocks.agg(F.sum("n_docs"), F.sum("n_words")).first()
        if not asked or not n_docs:
            continue
        held = np.zeros(len(numbers), np.int64)
        for word, n in blocks.select(F.explode("held").alias("h")).groupBy("h.word").agg(F.sum("h.docs")).collect():
            held[word] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        sharing = Sharing([{numbers[w] for w in said} for said in asked.values()])
        names = spark.createDataFrame(list(enumerate(asked)), f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(scores(blocks, sharing, weights, n_docs, n_words, top).join(F.broadcast(names), "query"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    if not found:
        found = [items.limit(0).select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))]
    rows = found[0].select("item_id", "doc_id", "score")
    for more in found[1:]:
        rows = rows.union(more.select("item_id", "doc_id", "score"))
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
