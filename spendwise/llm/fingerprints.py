"""Fingerprints of documents as Merkle trees.

The leaves are short blocks of paragraphs (lines); paragraphs form sections,
which end after paragraphs chosen by their content, so that an insertion
moves no later section. Equal roots mean equal texts, and where roots differ
the differing branches lead to the edit. A fingerprint is written as the root
and the leaves: ``root:block block,block;block``, with ``,`` between
paragraphs and ``;`` between sections.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.llm.documents import map_texts

# Characters of a paragraph's first blocks; the later ones are as long as the last.
BLOCKS = (16, 16, 32, 64, 128)
# One in so many paragraphs ends a section.
SECTION = 8
# Rows that are compared side by side, and the most groups of them.
GROUP, GROUPS = 2_000, 10_000
# Puts a 64-bit hash below every 64-bit id.
BELOW = 2.0**65


def digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def blocks(paragraph: str) -> Iterator[str]:
    at = 0
    for size in BLOCKS:
        if at < len(paragraph) or not at:
            yield paragraph[at : at + size]
        at += size
    for at in range(at, len(paragraph), BLOCKS[-1]):
        yield paragraph[at : at + BLOCKS[-1]]


def fingerprint(text: str) -> str:
    """The fingerprint of a text; the empty text has one of its own."""
    sections, paragraphs, above, inner = [], [], [], []
    for paragraph in text.split("\n"):
        leaves = [digest(b.encode()) for b in blocks(paragraph)]
        branch = digest(b"".join(leaves))
        paragraphs.append("".join(leaf[:4].hex() for leaf in leaves))
        inner.append(branch)
        if branch[0] % SECTION == 0:
            sections.append(",".join(paragraphs))
            above.append(digest(b"".join(inner)))
            paragraphs, inner = [], []
    if inner:
        sections.append(",".join(paragraphs))
        above.append(digest(b"".join(inner)))
    return f"{digest(b''.join(above)).hex()}:{';'.join(sections)}"


def differing(a: str, b: str) -> tuple[int, list[str], list[str]]:
    """Leaves that two fingerprints share, and the leaves only one of them has.

    Goes down from the root into branches that the other tree lacks.
    """
    if a == b:
        return len(a.partition(":")[2].replace(";", "").replace(",", "")) // 8, [], []
    left, right, shared = [a.partition(":")[2]], [b.partition(":")[2]], 0
    for split in (lambda t: t.split(";"), lambda s: s.split(","), lambda p: [p[i : i + 8] for i in range(0, len(p), 8)]):
        xs, ys = (Counter(part for branch in side for part in split(branch)) for side in (left, right))
        shared += sum(len(k.replace(",", "")) // 8 * n for k, n in (xs & ys).items())
        left, right = list((xs - ys).elements()), list((ys - xs).elements())
    return shared, left, right


def likeness(a: str, b: str) -> float:
    """Share of leaves that two fingerprints have in common, from 0 to 1."""
    if a == b:
        return 1.0
    shared, left, right = differing(a, b)
    return 2 * shared / (2 * shared + len(left) + len(right))


def beside_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text, guest`` by falling id, each group of ids in one task.

    The first row of the group above closes each group as a guest, and the
    first row of all closes the last, so every row meets the one after it. The
    groups are ranges of ids, and only one row of each is copied. Rows without
    an id come last, by a hash of their text that is below every id.
    """
    number, mixed = F.col("doc_id").cast("double"), F.xxhash64("text").cast("double") - BELOW
    # Only rows without an id need their text read here.
    ids = docs.where("doc_id is not null").select(number.alias("id")).unionAll(docs.where("doc_id is null").select(mixed.alias("id")))
    docs = docs.select("doc_id", "text", F.coalesce(number, mixed).alias("id"))
    n = min(GROUPS, ids.count() // GROUP + 1)
    cuts = sorted(set(ids.approxQuantile("id", [i / n for i in range(1, n)], 0.1 / n))) if n > 1 else []
    group = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="id", outputCol="group")
    firsts = sorted(tuple(r) for r in group.transform(ids).groupBy("group").agg(F.max("id")).collect())
    hosts = [(first, firsts[(i + 1) % len(firsts)][0]) for i, (_, first) in enumerate(firsts)]
    guests = docs.sparkSession.createDataFrame(hosts, "first double, host double")
    rows = group.transform(docs)
    places = F.array(F.struct(F.col("group").alias("group"), F.lit(False).alias("guest")), F.struct(F.col("host").alias("group"), F.lit(True).alias("guest")))
    return (
        rows.join(F.broadcast(guests), F.col("id") == F.col("first"), "left")
        .select("doc_id", "text", "id", F.explode(F.filter(places, lambda p: p["group"].isNotNull())).alias("place"))
        .select("doc_id", "text", "id", "place.group", "place.guest")
        .repartition("group").sortWithinPartitions("group", "guest", F.desc("id"), F.desc("doc_id"), F.xxhash64("text"))
        .drop("id")
    )


def compare(docs: DataFrame) -> DataFrame:
    """Fingerprints every whole text, and the text with its last half replaced.

    The last half of the characters gives way to the first as many of the next
    document by falling id; the first document follows the last. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. A null text counts as empty. Rows without an id
    follow all others; repeated ids follow each other.
    """
    def make() -> Callable[[Iterable[tuple]], Iterator[tuple]]:
        held: list[tuple] = []

        def rows(batch: Iterable[tuple]) -> Iterator[tuple]:
            for doc_id, text, group, guest in batch:
                text = text or ""
                mark = held[0][4] if held and held[0][1] == text else fingerprint(text)
                if held and held[0][2] == group and not held[0][3]:
                    before, old, _, _, old_mark = held[0]
                    half = len(old) // 2
                    edited = old[: len(old) - half] + text[:half]
                    edited_mark = fingerprint(edited)
                    sha = hashlib.sha256(edited.encode()).hexdigest()
                    yield before, len(old), sha, old_mark, edited_mark, likeness(old_mark, edited_mark), likeness(old_mark, mark)
                held[:] = [(doc_id, text, group, guest, mark)]

        return rows

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_texts(beside_next(docs), make, schema)
