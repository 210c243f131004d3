"""Operators that share work between queries, conversations and copies, against
brute-force readings of small tables. All texts and turns are made up."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from spendwise.llm import minhash, prefix_trie, search

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def tree_of(turns):
    """Every node of the trie, from all prefixes of all conversations."""
    talks = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: tuple(t[1:] for t in sorted(v)) for c, v in talks.items()}
    members, below = defaultdict(list), defaultdict(set)
    for conv, said in talks.items():
        for d in range(len(said) + 1):
            members[said[:d]].append(conv)
            if d:
                below[said[: d - 1]].add(said[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        saved[node] = own + sum(saved[b] for b in below[node])
    ends = lambda node: ",".join(map(str, sorted(c for c in members[node] if talks[c] == node)))
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(below[n]), leaves[n], saved[n], hashlib.sha256(ends(n).encode()).hexdigest())
        for n, m in members.items()
    }


@pytest.mark.parametrize("segment", [512, 3])
def test_trie_equals_all_prefixes(spark, monkeypatch, segment):
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)
    monkeypatch.setattr(prefix_trie, "HELD", 40)
    monkeypatch.setattr(prefix_trie, "JOINED", 7)
    rng = random.Random(segment)
    turns = [(None, 0, "user", "lost"), (1, None, None, None), (1, 0, "user", "é"), (1, 0, "user", "é"), (2, 5, "user", "")]
    for conv in range(3, 120):
        turns += [(conv, t, "user", rng.choice(["yes", "no, thanks", "maybe"][: 1 + t % 3])) for t in range(rng.randint(1, 8))]
    turns += [(conv, t, "a", "same") for conv in (-3, 200, 205, 209) for t in range(9)]
    # Many different turns in one place, so that nodes of every layout occur.
    turns += [(1000 + i, 0, "user", f"question {i}") for i in range(400)]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, node string")
    got = [tuple(r) for r in prefix_trie.trie(rows).collect()]
    assert set(got) == tree_of(turns) and len(got) == len(set(got))
    assert prefix_trie.trie(rows.limit(0)).isEmpty()


def test_conversations_without_turns_end_at_the_root(spark):
    turns = prefix_trie.number_turns(spark.createDataFrame([(4, 0, "user", "hi")], "conv_id long, turn int, role string, text string"))
    rows = {r.depth: r for r in prefix_trie.build(turns, spark.createDataFrame([(4,), (9,), (7,)], "conv_id long")).collect()}
    assert (rows[0].n_convs, rows[0].conv_id, rows[0].n_leaves) == (3, 4, 1)
    assert rows[0].ends_sha256 == hashlib.sha256(b"7,9").hexdigest() and rows[1].n_convs == 1


def ranked(docs, items, top):
    """Each item's best documents, one score after the other."""
    texts = [(i, WORDS.findall(lower(t))) for i, t in docs]
    texts = [(i, w) for i, w in texts if w]
    n_docs, n_words = len(texts), sum(len(w) for _, w in texts)
    held, asked = Counter(w for _, said in texts for w in set(said)), defaultdict(set)
    for item, text in items:
        asked[item].update(WORDS.findall(lower(text)))
    out = []
    for item, terms in asked.items():
        found = []
        for doc_id, said in texts:
            counts, m = Counter(said), 50 + 50 * len(said) * n_docs // n_words
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
            score = sum(weight(w) * (10**9 * counts[w] // (1000 * counts[w] + 20 * m)) for w in terms if counts[w])
            if score:
                found.append((-score, math.inf if doc_id is None else doc_id))
        out += [(item, r + 1, None if d == math.inf else d, -s) for r, (s, d) in enumerate(sorted(found)[:top])]
    return sorted(out, key=str)


@pytest.mark.parametrize("held", [500_000, 1])
def test_search_equals_scoring_each_item_alone(spark, monkeypatch, held):
    monkeypatch.setattr(search, "HELD", held)
    monkeypatch.setattr(search, "SUMS", 500)
    rng = random.Random(held)
    vocabulary = [f"w{i}" for i in range(60)] + ["Über", "naïve", "É"]
    text = lambda n: " ".join(rng.choice(vocabulary[: rng.choice([5, 63])]) for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(700)] + [(None, "w1 w2"), (700, None), (701, "..."), (3, "w1 W1-w2"), (3, "w1 W1-w2")]
    items = [(i, text(12)) for i in range(30)] + [(30, None), (31, "unheard"), (5, "w59 w58"), (None, "w7")]
    got = search.search(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"), top=20)
    assert sorted(map(tuple, got.collect()), key=str) == ranked(docs, items, 20)


def test_search_of_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.limit(0), items).isEmpty() and search.search(docs, items.limit(0)).isEmpty()


def test_queries_share_sums():
    asked = [{1, 2, 3, 4}, {1, 2, 3, 5}, {1, 2, 3, 4}, {6}, set()]
    sharing = search.Sharing(asked)
    # Words 1 to 3 are one accumulator, and the first and third query one sum.
    assert sharing.groups == 4 and len(sharing.parent) == 1 + 4 and sharing.ends[0] == sharing.ends[2]
    value = {w: 10**w for w in range(1, 7)}
    shares = np.zeros((sharing.groups, 1), np.int64)
    for word, group in sharing.group.items():
        shares[group] += value[word]
    assert sharing.sums(shares)[:, 0].tolist() == [sum(value[w] for w in s) for s in asked]


def test_signatures_estimate_likeness_with_less_variance_than_chance():
    rng = np.random.default_rng(1)
    for size in (12, 60, 400):
        errors = []
        for _ in range(200):
            shared, a, b = (rng.integers(0, 2**63, n, np.int64).astype(np.uint64) for n in (size * 8 // 10, size // 10, size // 10))
            x, y = minhash.signatures([np.concatenate([shared, a]), np.concatenate([shared, b])])
            errors.append((x == y).mean() - len(shared) / (len(shared) + len(a) + len(b)))
        assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 1.05 * math.sqrt(0.8 * 0.2 / minhash.PLACES)


@pytest.mark.parametrize(("n", "block"), [(4, 1_000_000), (5, 200)])
def test_groups_equal_brute_force(spark, monkeypatch, n, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rng = random.Random(n)
    texts = [None, "", "one two", "one two", "One Two", "É one", "é one"]
    for size in (8, 19, 60, 300):
        for _ in range(4):
            words = [f"w{rng.randrange(5000)}" for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, 4, 8, 3, 5, 6):
                copy = list(words)
                for _ in range(edits):
                    copy[rng.randrange(size)] = f"e{rng.randrange(5000)}"
                texts.append(" ".join(copy))
    sets, group = [], list(range(len(texts)))
    for t in texts:
        w = lower(t).split()
        sets.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "one two", "x"), (9, texts[9], "x")]
    got = minhash.group(spark.createDataFrame(rows, "doc_id long, text string, node string"), n).collect()
    want = [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]
    assert sorted(map(tuple, got), key=str) == sorted([*want, (None, 1, None, True), want[9]], key=str)
    assert minhash.group(spark.createDataFrame(rows, "doc_id long, text string, node string").limit(0)).isEmpty()
