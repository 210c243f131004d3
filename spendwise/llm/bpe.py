"""Byte-pair encoding and decoding of whole documents.

A vocabulary file of the ``tokenizers`` library splits text at white space
before it merges, so a document is encoded run by run, and a run seen before
in the task is looked up. Long runs without white space are encoded by tree
concatenation: their leaves are encoded side by side, and neighbouring parts
are joined by encoding a growing window around the join again until it
starts and ends with tokens that both sides already have. A byte-pair
encoding is valid exactly if each pair of neighbouring tokens is, so one
common token on either side proves the whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from spendwise.llm.documents import map_texts

# Characters per leaf of the tree; longer words are split.
LEAF = 512
# Words that a Python worker remembers, and bytes of text whose runs a task does; a full memory is emptied.
REMEMBERED, TEXT = 50_000, 2_000_000
# A lower-case word, perhaps with marks behind it. Vocabularies that lower the
# case and split letters from marks encode the two apart.
WORD = re.compile(r"([a-zß-öø-ÿ]+)([.,]*)")
# Characters whose lower case may depend on the library, and the start of special tokens.
CAREFUL = re.compile(r"[^\x00-\xFF]|<\|")
# Splits at a part of what the vocabularies treat as white space; the rest is left to the library.
BREAKS = str.maketrans("\n\t\r", "   ")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file, by default from the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write the characters up to U+00FF, by their UTF-8 bytes.

    Bytes of printable characters are written as these, the others by the
    characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    letter = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return {c: "".join(letter[b] for b in chr(c).encode()) for c in range(256)}


class Encoder:
    """Encodes runs of text without blanks, as the library encodes whole texts."""

    def __init__(self, vocabulary_json: str, leaf: int = LEAF):
        self.whole = Tokenizer.from_str(vocabulary_json)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.leaf = leaf
        spec = json.loads(vocabulary_json)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self._spec = spec["model"]
        rules = json.dumps([spec["normalizer"], spec["pre_tokenizer"]], ensure_ascii=False)
        self.apart = all(t.startswith("<|") for t in special) and '"Lowercase"' in rules and '"ByteLevel"' in rules and r"[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+" in rules
        self.bytes = byte_letters()
        self._words: dict[str, list[int]] = {}
        self.tokens = [self.whole.id_to_token(i) for i in range(self.whole.get_vocab_size())]

    @property
    def inner(self) -> Tokenizer:
        """Merges the inside of a word: no part of it ends the word."""
        if not hasattr(self, "_inner"):
            self._inner = Tokenizer(BPE(vocab=self._spec["vocab"], merges=[tuple(m) for m in self._spec["merges"]]))
        return self._inner

    def ids(self, run: str) -> list[int]:
        """Token ids of a run of text without blanks."""
        if len(run) <= self.leaf:
            m = self.apart and WORD.fullmatch(run.lower())
            return self._known(m[1]) + self._known(m[2]) if m else self.whole.encode(run, add_special_tokens=False).ids
        out, at = [], 0
        for m in [*self.special.finditer(run), None]:
            plain = self.whole.normalizer.normalize_str(run[at : m.start() if m else len(run)])
            for word, _ in self.whole.pre_tokenizer.pre_tokenize_str(plain):
                out += self.word(word)
            if m:
                out.append(self.whole.token_to_id(m[0]))
                at = m.end()
        return out

    def _known(self, word: str) -> list[int]:
        ids = self._words.get(word)
        if ids is None:
            if len(self._words) > REMEMBERED:
                self._words.clear()
            self._words[word] = ids = [t.id for t in self.whole.model.tokenize(word.translate(self.bytes))] if word else []
        return ids

    def word(self, word: str) -> list[int]:
        """Token ids of one word in the vocabulary's alphabet, by tree concatenation."""
        cuts = list(range(0, max(len(word) - 1, 1), self.leaf))
        parts = [word[a : a + self.leaf] if a != cuts[-1] else word[a:] for a in cuts]
        heads = self.inner.encode_batch(parts[:-1], add_special_tokens=False) if parts[1:] else []
        nodes = [[(t, len(s)) for t, s in zip(e.ids, e.tokens)] for e in heads] + [self._end(parts[-1])]
        starts = cuts
        while len(nodes) > 1:
            joined = []
            for i in range(0, len(nodes) - 1, 2):
                end = starts[i + 2] if i + 2 < len(starts) else len(word)
                joined.append(self._join(word, starts[i + 1], end, nodes[i], nodes[i + 1]))
            nodes = joined + nodes[len(nodes) - len(nodes) % 2 :]
            starts = starts[::2]
        return [t for t, _ in nodes[0]]

    def _end(self, part: str) -> list[tuple[int, int]]:
        """Tokens, with their lengths, of a part that ends its word."""
        tokens = [(t.id, len(t.value)) for t in self.whole.model.tokenize(part)]
        return [*tokens[:-1], (tokens[-1][0], tokens[-1][1] - len(self._spec["end_of_word_suffix"] or ""))]

    def _join(self, word: str, cut: int, end: int, left: list, right: list) -> list[tuple[int, int]]:
        """The tokens of two neighbouring parts of ``word`` that meet at ``cut``."""
        reach = 2
        while True:
            a, b = left[-reach:], right[:reach]
            start, stop = cut - sum(n for _, n in a), cut + sum(n for _, n in b)
            if stop == len(word):
                middle = self._end(word[start:stop])
            else:
                e = self.inner.encode(word[start:stop], add_special_tokens=False)
                middle = [(t, len(s)) for t, s in zip(e.ids, e.tokens)]
            whole_left, whole_right = len(a) == len(left), len(b) == len(right)
            if (whole_left or middle[0] == a[0]) and (whole_right or middle[-1] == b[-1]):
                return left[: len(left) - len(a)] + middle + right[len(b) :]
            reach *= 2


@lru_cache(maxsize=4)
def encoder(vocabulary_json: str) -> Encoder:
    return Encoder(vocabulary_json)


class Memory(dict):
    """Remembers what ``of`` gives for a run of text; emptied when full."""

    def __init__(self, of: Callable[[str], object]):
        self.of, self.held = of, 0

    def __missing__(self, run: str) -> object:
        self.held += len(run)
        if self.held > TEXT:
            self.clear()
            self.held = len(run)
        self[run] = value = self.of(run)
        return value


def run_reader(coder: Encoder, of: Callable[[str], object]) -> Callable[[str], Iterator]:
    """A function that gives ``of(run)`` for each run of a text between blanks.

    What ``of`` gave is remembered as long as the function lives, which is one
    task. Two blanks in a row have an empty run between them.
    """
    known = Memory(of).__getitem__

    def runs(text: str) -> Iterator:
        if coder.apart and not CAREFUL.search(text):
            text = text.lower()
        return map(known, (text.translate(BREAKS) if "\t" in text or "\r" in text else text.replace("\n", " ")).split(" "))

    return runs


def encode_decode(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """Encodes every whole text and decodes the ids again.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``: the digests are
    of the decimal ids joined by one blank and of the decoded text. A null
    text counts as empty; repeated rows each keep their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def make() -> Callable[[Iterable[tuple]], Iterator[tuple]]:
        coder = encoder(shared.value)
        name = coder.tokens.__getitem__

        def both(run: str) -> tuple[int, str, str]:
            ids = coder.ids(run)
            return len(ids), " ".join(map(str, ids)), decoded(ids)

        def decoded(ids: list[int]) -> str:
            return " ".join(map(name, ids))

        runs = run_reader(coder, both)

        def digest(parts: Iterable[str]) -> str:
            return hashlib.sha256(" ".join(parts).encode()).hexdigest()

        def rows(batch: Iterable[tuple]) -> Iterator[tuple]:
            for doc_id, text in batch:
                known = [r for r in runs(text or "") if r[0]]
                yield doc_id, sum(r[0] for r in known), digest([r[1] for r in known]), digest([r[2] for r in known])

        return rows

    return map_texts(docs.select("doc_id", "text"), make, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
