"""Prefix tries of conversations: which turns they share from the start on.

Every turn has an id of a fixed width, so a conversation is a string of bytes
and an adaptive radix tree holds those of a task. Paths without branches are
compressed and nodes grow with the bytes that follow, but only where a turn
ends does a prefix count as a node of the trie. Each task sends one row per
node it met; equal nodes of different tasks are added up. So a turn that all
conversations start with costs a row per task, not one per conversation.

Long conversations are cut into segments, whose trees start at an id of all
turns before, so no row or task holds a whole one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendwise.llm.documents import importable, scratch, staged
from spendwise.operators.tables import number_in_groups

# Bytes of a turn's id, and turns in a segment.
WIDTH = 16
SEGMENT = 512
# Turns that a task's tree holds before it is sent on and started anew.
HELD = 500_000
# Conversation ids that one string joins.
JOINED = 10_000


class Node:
    """A node of the radix tree: compressed bytes, a value, and what follows.

    Up to 16 next bytes are searched in a short string, up to 48 are looked up
    in an index of one byte each, and more have a place of their own.
    """

    __slots__ = ("path", "value", "bytes", "below")

    def __init__(self, path: bytes, value: tuple | None = None):
        self.path, self.value = path, value
        self.bytes: bytearray | None = bytearray()
        self.below: list[Node | None] = []

    def after(self, byte: int) -> Node | None:
        """The child behind a byte."""
        if self.bytes is None:
            return self.below[byte]
        at = self.bytes[byte] - 1 if len(self.bytes) == 256 else self.bytes.find(byte)
        return self.below[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Adds a child, or replaces the one behind the same byte."""
        if self.bytes is None:
            self.below[byte] = node
            return
        indexed = len(self.bytes) == 256
        at = self.bytes[byte] - 1 if indexed else self.bytes.find(byte)
        if at >= 0:
            self.below[at] = node
        elif len(self.below) == 48:
            places: list[Node | None] = [None] * 256
            for b, n in enumerate(self.bytes):
                if n:
                    places[b] = self.below[n - 1]
            places[byte], self.bytes, self.below = node, None, places
        else:
            self.below.append(node)
            if indexed:
                self.bytes[byte] = len(self.below)
            else:
                self.bytes.append(byte)
                if len(self.bytes) > 16:
                    index = bytearray(256)
                    for n, b in enumerate(self.bytes):
                        index[b] = n + 1
                    self.bytes = index


def common(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    if b.startswith(a):
        return len(a)
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class RadixTree:
    """Values by keys of whole turn ids; ``merge`` combines those of equal keys."""

    def __init__(self, merge):
        self.top, self.merge = Node(b""), merge

    def add(self, key: bytes, value: tuple) -> None:
        node, at = self.top, 0
        while True:
            shared = common(node.path, key[at : at + len(node.path)])
            if shared < len(node.path):
                # The node is split: what it held moves below the shared bytes.
                lower = Node(node.path[shared + 1 :], node.value)
                lower.bytes, lower.below = node.bytes, node.below
                byte, node.path, node.value, node.bytes, node.below = node.path[shared], node.path[:shared], None, bytearray(), []
                node.put(byte, lower)
            at += shared
            if at == len(key):
                node.value = value if node.value is None else self.merge(node.value, value)
                return
            below = node.after(key[at])
            if below is None:
                node.put(key[at], Node(key[at + 1 :], value))
                return
            node, at = below, at + 1

    def prefixes(self) -> Iterator[tuple[bytes, tuple]]:
        """Every prefix of whole ids with the merged values of all keys that start
        with it, longer prefixes first."""
        waiting: dict[int, tuple] = {}

        def hand(level: int, value: tuple) -> None:
            waiting[level] = self.merge(waiting[level], value) if level in waiting else value

        stack = [(self.top, b"", 0, False)]
        while stack:
            node, before, start, done = stack.pop()
            prefix = before + node.path if not done else before
            if not done:
                stack.append((node, prefix, start, True))
                children = enumerate(node.below) if node.bytes is None else (
                    ((b, node.below[n - 1]) for b, n in enumerate(node.bytes) if n) if len(node.bytes) == 256 else zip(node.bytes, node.below))
                stack += [(child, prefix + bytes([b]), len(prefix), False) for b, child in children if child]
                continue
            if node.value is not None:
                hand(len(prefix) // WIDTH + 1, node.value)
            for level in range(len(prefix) // WIDTH, start // WIDTH, -1):
                total = waiting.pop(level + 1)
                hand(level, total)
                yield prefix[: level * WIDTH], total


def number_turns(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation in order: ``conv_id, position, turn_id, size``.

    ``conversations`` has ``conv_id, turn, role, text``. Turns are ordered by
    ``turn``, null first, and equal ones by role and text. A null role or text
    counts as empty. Rows without a conversation id belong to none and are left
    out. ``position`` counts from 0, ``turn_id`` is the same for equal turns and
    ``size`` is the text's UTF-8 bytes. A conversation may have any share of the rows.
    """
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    keep = {"turn_id": said, "size": F.octet_length("text").cast("long")}
    return number_in_groups(rows, "conv_id", ["turn", "role", "text"], "position", keep)


def segments(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Conversations cut into rows of up to ``SEGMENT`` turns.

    ``root`` is the id of the turns before the segment and ``last`` that with
    the segment's; ``ends`` marks a conversation's last segment. A conversation
    without turns has an empty one.
    """
    cut = (F.col("position") - F.col("position") % SEGMENT) / SEGMENT
    parts = turns.groupBy("conv_id", cut.cast("long").alias("segment")).agg(
        F.array_sort(F.collect_list(F.struct("position", "turn_id", "size"))).alias("turns"))
    nothing = conv_ids.select("conv_id").distinct().join(parts.select("conv_id").distinct(), "conv_id", "left_anti")
    parts = parts.unionByName(nothing.withColumn("segment", F.lit(0).cast("long")).withColumn("turns", F.array().cast(parts.schema["turns"].dataType)))
    ids = F.unhex(F.array_join(F.transform("turns", lambda t: t["turn_id"]), ""))
    parts = parts.select("conv_id", "segment", ids.alias("ids"), F.transform("turns", lambda t: t["size"]).alias("sizes"))
    along = Window.partitionBy("conv_id").orderBy("segment")
    # Sums of hashes grow along a conversation without a look at all that was said before.
    total = lambda seed: F.coalesce(F.sum(F.xxhash64("ids", "segment", F.lit(seed)).cast("decimal(38,0)")).over(
        along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("decimal(38,0)"))
    hashed = lambda seed: F.xxhash64("ids", "segment", F.lit(seed)).cast("decimal(38,0)")
    named = lambda number, a, b: F.unhex(F.md5(F.concat_ws("/", number.cast("string"), a.cast("string"), b.cast("string")).cast("binary")))
    parts = parts.withColumn("a", total(1)).withColumn("b", total(2)).withColumn("ends", F.lead("segment").over(along).isNull())
    parts = parts.withColumn("root", named(F.col("segment"), F.col("a"), F.col("b")))
    full = named(F.col("segment") + 1, F.col("a") + hashed(1), F.col("b") + hashed(2))
    last = F.when(F.size("sizes") == 0, F.col("root")).when(F.size("sizes") == SEGMENT, full).otherwise(F.unhex(F.md5(F.concat("root", "ids"))))
    return parts.select("conv_id", "segment", "root", "ids", "sizes", last.alias("last"), "ends")


def fragments(values: str, merge) -> callable:
    """A function for ``mapInPandas`` that adds up values over the trie's nodes.

    Its rows have ``segment, root, ids, sizes, last`` and ``values``: structs of
    how many of the segment's turns a value's key has, and the value's two numbers.
    """
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, sizes, known, level = RadixTree(merge), {}, {}, {}

        def name(prefix: bytes) -> bytes:
            return prefix if len(prefix) == WIDTH else known.get(prefix) or hashlib.md5(prefix).digest()

        def rows() -> pd.DataFrame:
            out = []
            for prefix, (a, b) in tree.prefixes():
                root, n = prefix[:WIDTH], len(prefix) // WIDTH - 1
                if n or not level[root]:
                    parent = name(prefix[:-WIDTH]) if n else None
                    out.append((name(prefix), parent, level[root] * SEGMENT + n, sizes[prefix[-WIDTH:]] if n else 0, a, b))
            return pd.DataFrame(out, columns=["node", "parent", "depth", "size", "a", "b"])

        for batch in batches:
            for segment, root, ids, lengths, last, held in zip(*(batch[c] for c in ("segment", "root", "ids", "sizes", "last", values))):
                level[root] = segment
                key = root + ids
                if len(lengths) == SEGMENT:
                    known[key] = last
                sizes.update(zip((ids[i : i + WIDTH] for i in range(0, len(ids), WIDTH)), map(int, lengths)))
                for v in held:
                    tree.add(key[: WIDTH * (v["turns"] + 1)], (v["a"], v["b"]))
            if len(sizes) > HELD:
                yield rows()
                tree = RadixTree(merge)
                for held in (sizes, known, level):
                    held.clear()
        yield rows()

    return run


FRAGMENT = "node binary, parent binary, depth long, size long, a long, b long"


def digests(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's joined ids, which come in order, a part at a time."""
    node, digest = None, None
    for batch in batches:
        out = []
        for at, part in zip(batch["last"], batch["part"]):
            if at != node:
                if node is not None:
                    out.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(part.encode())
            else:
                digest.update(b"," + part.encode())
        yield pd.DataFrame(out, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def build(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The trie of numbered turns, one row for each node.

    ``turns`` is as :func:`number_turns` gives it; ``conv_ids`` names
    conversations that count even without turns. A node stands for the
    conversations that start with the same turns; the root is at depth 0.
    Returns ``conv_id`` (the smallest of them), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` of the
    subtree (bytes of each node's last text that conversations share, after the
    first), and ``ends_sha256`` of the ids that end here. Without conversations
    there is no node, not even the root.
    """
    spark, folder = turns.sparkSession, scratch(turns.sparkSession)
    importable(spark)
    parts = staged(segments(turns, conv_ids if conv_ids is not None else turns), folder, "segments")
    path = ["segment", "root", "ids", "sizes", "last"]

    member = F.array(F.struct(F.size("sizes").cast("long").alias("turns"), F.lit(1).cast("long").alias("a"), F.col("conv_id").alias("b")))
    met = parts.select(*path, member.alias("members")).mapInPandas(
        fragments("members", lambda x, y: (x[0] + y[0], min(x[1], y[1]))), FRAGMENT)
    nodes = staged(met.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("size").alias("size"),
        F.sum("a").alias("n_convs"), F.min("b").alias("conv_id")), folder, "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = staged(nodes.join(children, "node", "left").fillna(0, ["n_children"]), folder, "counted")

    # Each node's own share of the sums is added by its smallest conversation, which
    # passes all nodes above; shares of later segments are added where a segment ends.
    inside = F.when(F.col("depth") == 0, 0).otherwise((F.col("depth") - 1) % SEGMENT + 1).cast("long")
    segment = F.floor(F.greatest(F.col("depth") - 1, F.lit(0)) / SEGMENT).cast("long")
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("size")
    own = nodes.where(leaf + saved > 0).groupBy("conv_id", segment.alias("segment")).agg(
        F.collect_list(F.struct(inside.alias("turns"), leaf.alias("a"), saved.alias("b"))).alias("own"),
        F.sum(leaf).alias("leaves"), F.sum(saved).alias("saved"))
    later = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(1, Window.unboundedFollowing)
    shares = parts.join(own, ["conv_id", "segment"], "left")
    after = F.struct(F.size("sizes").cast("long").alias("turns"), F.coalesce(F.sum("leaves").over(later), F.lit(0)).alias("a"),
                     F.coalesce(F.sum("saved").over(later), F.lit(0)).alias("b"))
    held = F.concat(F.coalesce("own", F.array().cast(own.schema["own"].dataType)), F.filter(F.array(after), lambda v: v["a"] + v["b"] > 0))
    shares = shares.select(*path, held.alias("own")).where(F.size("own") > 0)
    sums = shares.mapInPandas(fragments("own", lambda x, y: (x[0] + y[0], x[1] + y[1])), FRAGMENT)
    sums = sums.groupBy("node").agg(F.sum("a").alias("n_leaves"), F.sum("b").alias("saved_tokens"))

    first = F.col("conv_id") - F.pmod("conv_id", F.lit(JOINED))
    ends = parts.where("ends").groupBy("last", first.alias("first")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("part"))
    ends = ends.repartition("last").sortWithinPartitions("last", "first").mapInPandas(digests, "node binary, ends_sha256 string")

    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node", "left").join(ends, "node", "left").join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def trie(conversations: DataFrame) -> DataFrame:
    """The trie of a table of conversations: see :func:`number_turns` and :func:`build`."""
    return build(number_turns(conversations), conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")))
