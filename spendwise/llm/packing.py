"""Best-fit packing of documents into training sequences.

How documents fit together depends only on their lengths, of which there are
no more than a sequence has tokens. So the lengths are counted, the counts
are packed (a search over at most that many numbers, whatever the corpus),
and every piece finds its place from its number among pieces of its length.

The search is bin completion with branch and bound: it takes the largest
length left, enumerates the undominated ways to fill the rest of its
sequence, prunes what wastes more than an improvement allows, and keeps the
best-fit-decreasing packing as the first solution to beat.
"""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.llm.bpe import encoder, run_reader
from spendwise.llm.documents import map_texts, number_within, place_runs, scratch, staged

# A packing: how many sequences hold each combination of lengths.
Packing = list[tuple[tuple[int, ...], int]]

# Steps of the search for a packing better than best fit.
STEPS = 200_000


def token_pieces(docs: DataFrame, vocabulary_json: str, size: int = 2048, end: int = 0) -> DataFrame:
    """The token ids of every whole text, ended by ``end``, in pieces of ``size``.

    Returns ``doc_id, piece, start, length, ids_crc32``; only documents longer
    than ``size`` have several pieces. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def make() -> Callable[[Iterable[tuple]], Iterator[tuple]]:
        coder = encoder(shared.value)

        def packed(run: str) -> bytes:
            ids = coder.ids(run)
            return struct.pack(f"<{len(ids)}I", *ids)

        runs = run_reader(coder, packed)
        last = struct.pack("<I", end)

        def rows(batch: Iterable[tuple]) -> Iterator[tuple]:
            for doc_id, text in batch:
                ids = b"".join(runs(text or "")) + last
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    yield doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)

        return rows

    return map_texts(docs.select("doc_id", "text"), make, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: Counter[int], size: int) -> Packing:
    """Best-fit decreasing over counted lengths: each goes where it leaves least room."""
    rooms: dict[int, Counter[tuple[int, ...]]] = {size: Counter()}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, held in rooms.items() if r >= length and held), default=size)
            held = next(iter(rooms[room])) if rooms[room] else ()
            each = min(room // length, left)
            n = min(rooms[room][held], left // each) if held else left // each
            if held:
                rooms[room][held] -= n
                rooms[room] += Counter()
            rooms.setdefault(room - each * length, Counter())[held + (length,) * each] += n
            left -= n * each
    return [(held, n) for r in rooms.values() for held, n in r.items()]


def fillings(counts: Counter[int], lengths: list[int], room: int, top: int, waste: int) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with lengths up to ``top``, tightest first.

    ``lengths`` has all that occur, in order. A filling is dominated if a length
    left would still fit, or could take the place of a shorter one: packing that
    instead is never worse. ``None`` marks a step without a filling, so that a
    caller can stop a long search.
    """
    if room <= top and counts[room]:
        yield (room,)
    shortest = next((x for x in lengths if counts[x]), room + 1)
    if shortest > room and waste >= room:
        yield ()
    for at in range(bisect_right(lengths, min(top, room - 1)) - 1, -1, -1):
        x = lengths[at]
        # Equal lengths go in at once, so calls nest by different lengths only.
        for each in range(min(counts[x], room // x), 0, -1):
            left = room - each * x
            counts[x] -= each
            for rest in fillings(counts, lengths, left, x - 1, waste) if left else [()]:
                if rest is None:
                    yield None
                    continue
                spare = left - sum(rest)
                if not any(counts[y] for y in range(x + 1, x + spare + 1)):
                    yield (x,) * each + rest
            counts[x] += each
            yield None


def pack_lengths(counts: Counter[int], size: int, steps: float = STEPS) -> tuple[Packing, bool]:
    """Packs counted lengths into as few sequences of ``size`` as it can find.

    Stops at the lower bound, which no packing can beat, when all packings are
    ruled out, or after ``steps``; infinitely many always end in a proof. Returns
    the packing and whether fewer sequences are proved impossible.
    """
    best = best_fit(counts, size)
    total = sum(x * n for x, n in counts.items())
    least = max(-(-total // size), sum(n for x, n in counts.items() if 2 * x > size))
    while steps and (used := sum(n for _, n in best)) > least:
        found, steps = complete(counts, size, (used - 1) * size - total, steps)
        if found is None:
            return best, steps > 0
        best = found
    return best, sum(n for _, n in best) == least


def complete(counts: Counter[int], size: int, waste: int, steps: float) -> tuple[Packing | None, float]:
    """Depth-first search for a packing that leaves at most ``waste`` unused."""
    left = Counter({x: n for x, n in counts.items() if n})
    trail: list[tuple[Iterator, tuple[int, ...], int, int]] = []
    options = None
    while True:
        if not left:
            return [(held, n) for _, held, n, _ in trail], steps
        if options is None:
            longest = max(left)
            rest = left.copy()
            rest[longest] -= 1
            options = fillings(rest, sorted(rest), size - longest, longest, waste)
        for filling in options:
            steps -= 1
            if steps <= 0:
                return None, 0
            if filling is None:
                continue
            held = (max(left), *filling)
            unused = size - sum(held)
            if unused > waste:
                continue
            need = Counter(held)
            n = min(left[x] // k for x, k in need.items())
            n = min(n, waste // unused) if unused else n
            trail.append((options, held, n, unused * n))
            waste -= unused * n
            left = Counter({x: m for x, m in ((x, m - n * need[x]) for x, m in left.items()) if m})
            options = None
            break
        else:
            if not trail:
                return None, steps
            options, held, n, unused = trail.pop()
            waste += unused
            left.update({x: k * n for x, k in Counter(held).items()})


def pack(docs: DataFrame, vocabulary_json: str, size: int = 2048, end: int = 0, steps: float = STEPS) -> DataFrame:
    """Packs every document into sequences of at most ``size`` tokens.

    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset`` and ``fewest``, whether fewer sequences are proved
    impossible. Offsets have no gaps within a sequence. Texts of more than
    ``size`` tokens are cut into pieces, an empty table gives an empty result,
    and repeated rows are packed each. ``steps`` bounds the search; see
    :func:`pack_lengths`.
    """
    spark = docs.sparkSession
    pieces = staged(token_pieces(docs, vocabulary_json, size, end), scratch(spark), "pieces")
    counts = Counter({r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()})
    runs, used, sequence = [], Counter(), 0
    packing, fewest = pack_lengths(counts, size, steps)
    for held, n in packing:
        offset = 0
        for length, each in Counter(held).items():
            runs.append((length, used[length], sequence, offset, each))
            used[length] += each * n
            offset += each * length
        sequence += n
    plan = pd.DataFrame(runs, columns=["group", "first", "sequence", "offset", "each"], dtype=np.int64)
    ranked = number_within(pieces, "length", ["doc_id", "piece", "start", "ids_crc32"])
    placed = place_runs(ranked, "length", plan, "sequence long, offset long, each long")
    at, each = F.col("place.at"), F.col("place.each")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("place.sequence") + F.floor(at / each)).alias("sequence_id"),
        (F.col("place.offset") + at % each * F.col("length")).alias("offset"), F.lit(fewest).alias("fewest"),
    )
