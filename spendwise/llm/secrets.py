"""Secret scans: known patterns, and strings that look random.

Markov models of characters tell random strings from ordinary words. There is
one model of random strings for each usual alphabet, trained on generated
samples, and one of ordinary words for each way to write them, trained on a
list and on the corpus. A word is taken for a secret if the best random model
makes it much likelier than the best ordinary one, whatever other secrets the
corpus holds.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.llm.documents import map_texts

# Start, end and kind of a found secret, in code points.
Span = tuple[int, int, str]
# Log-likelihood of each step between two characters.
Model = dict[tuple[str, str], float]
# Models of random strings, and of ordinary words.
Models = tuple[list[Model], list[Model]]

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Words that the models compare: long, with both letters and digits.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
# Words that can be samples of ordinary ones.
WORD = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
LETTERS = ascii_lowercase + ascii_uppercase + digits + "+/_=-"
# Alphabets of random strings: hex, base 32 and 36, letters and digits, base64 and its form for URLs.
ALPHABETS = (
    digits + "abcdef", digits + "ABCDEF", digits + ascii_lowercase, digits + ascii_uppercase,
    digits + ascii_lowercase + ascii_uppercase,
    digits + ascii_lowercase + ascii_uppercase + "+/", digits + ascii_lowercase + ascii_uppercase + "_-",
)
# Characters of each alphabet's sample.
SAMPLE = 200_000
# How often each ordinary sample counts: more finds more random strings, and takes more odd names for them.
WEIGHT = 2
# Samples of ordinary words.
ORDINARY = """
    account_number address application article available background between build_version category change
    child_node client_id collection column_name comment common company config_file configuration connection
    container content/images controller country created_at customer data_source database default delivery
    description development device different directory document_id download element en/latest english error_code
    example export_report fichier first_name following forschung framework function generation getElementById
    government gruppe guide header_image height history home/user/projects http_request image_size import
    important index information install instance interface international invoice item_count javaScript journal
    keyboard language last_modified level library list_view local location login manager market max_length
    message method mobile module month name network news/world next number objectName option order_items
    organisation output package page_title parameter parent people performance picture platform position
    president previous primary_key private problem process product_list production programme project property
    public quality question reading record reference region release report request research resource response
    result return schema school science search section server_name service session setting should simple size
    software solution source_code standard start_date state static/css/main status storage street string
    structure student style subject support system table target technology template test_case text_field their
    thought through time_zone title toString training transaction travel type universidad update_time upload
    user_profile using utf-8 value variable version video view wasserstrasse website weight whether width
    window without working world writing year zero
    1000 1024 1990 2000 2001-02-03 2010-11-12 2019 2020 2023-04-05 2024-12-31 10-20 100-200 12345 file1 file2
    item-3 mp3 part-2 section-4 v1-0 v2-1 version-10 x86_64 utf8 sha256 step12 page-15 20240115 20191231
""".split()
# Log-likelihood ratio per character from which a word is taken for random.
RANDOM = 0.5


def patterns(text: str) -> list[Span]:
    """Secrets that the patterns find, by start and then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def value(text: str, span: Span) -> str:
    """The secret itself: what is assigned, or the whole match."""
    found = text[span[0] : span[1]]
    return ASSIGN.match(found)[2] if span[2] == "assign" else found


def steps(word: str) -> Iterator[tuple[str, str]]:
    """Pairs of neighbouring characters."""
    return zip(word, word[1:])


def transitions(docs: DataFrame) -> DataFrame:
    """How often characters follow each other in ordinary words: ``first, second, n``.

    Counted over all documents, without what the patterns find and without the
    long words that the models are to judge.
    """
    def make() -> Callable[[Iterable[tuple]], Iterator[tuple]]:
        def rows(batch: Iterable[tuple]) -> Iterator[tuple]:
            words: Counter[str] = Counter()
            for (text,) in batch:
                text, at = text or "", 0
                for start, end, _ in patterns(text):
                    words.update(WORD.findall(text, at, max(at, start)))
                    at = max(at, end)
                words.update(WORD.findall(text, at))
            counts: Counter[tuple[str, str]] = Counter()
            for word, n in words.items():
                if not CANDIDATE.fullmatch(word):
                    for step in steps(word):
                        counts[step] += n
            for key, n in counts.items():
                yield *key, n

        return rows

    found = map_texts(docs.select("text"), make, "first string, second string, n long")
    return found.groupBy("first", "second").agg(F.sum("n").alias("n"))


def fitted(counts: Counter[tuple[str, str]]) -> Model:
    """The model of counted steps: how likely each is after its first character.

    Rare steps lean on how often the second character occurs at all.
    """
    after: Counter[str] = Counter()
    onto: Counter[str] = Counter()
    for (first, second), n in counts.items():
        after[first] += n
        onto[second] += n
    size, total = len(LETTERS), sum(onto.values())

    def chance(a: str, b: str) -> float:
        return (counts[a, b] + size * (onto[b] + 1) / (total + size)) / (after[a] + size)

    return {(a, b): math.log(chance(a, b)) for a in LETTERS for b in LETTERS}


def train(docs: DataFrame) -> Models:
    """Models of random strings by alphabet, and of ordinary words by how they are written.

    The last ordinary model knows the words of ``docs``, too.
    """
    source = random.Random(0)
    strings = [Counter(steps("".join(source.choices(letters, k=SAMPLE)))) for letters in ALPHABETS]
    forms = (str.upper, lambda word: word[0].upper() + word[1:], str)
    words = [Counter(step for word in ORDINARY * WEIGHT for step in steps(form(word))) for form in forms]
    own = Counter({(r["first"], r["second"]): r["n"] for r in transitions(docs).collect()})
    return [fitted(n) for n in strings], [fitted(n) for n in [*words, words[-1] + own]]


def likeliest(word: str, models: list[Model]) -> float:
    """Log-likelihood of a word under the model that fits it best."""
    return max(sum(model[step] for step in steps(word)) for model in models)


def random_words(text: str, models: Models, taken: list[Span]) -> list[Span]:
    """Words outside ``taken``, which is sorted, that the models take for random."""
    found, at, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        # Both lists are walked once: of the spans that start before the word ends, how far does one reach?
        while at < len(taken) and taken[at][0] < end:
            reach, at = max(reach, taken[at][1]), at + 1
        if reach <= start:
            if likeliest(m[0], models[0]) - likeliest(m[0], models[1]) >= RANDOM * (end - start - 1):
                found.append((start, end, "random"))
    return found


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def all_spans(text: str, models: Models) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those with the models' spans among them."""
    base = patterns(text)
    return base, sorted(base + random_words(text, models, base), key=lambda s: (s[0], KINDS.index(s[2])))


def scan(docs: DataFrame) -> DataFrame:
    """Finds the secrets of every whole text.

    Returns ``doc_id``, counts of the patterns' finds ``n_assign, n_access,
    n_hex``, their digest ``base_sha256``, and all ``spans`` as
    ``kind:start:end``. A null text counts as empty and has none; repeated rows
    keep their rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs))

    def make() -> Callable[[Iterable[tuple]], Iterator[tuple]]:
        def rows(batch: Iterable[tuple]) -> Iterator[tuple]:
            for doc_id, text in batch:
                base, spans = all_spans(text or "", shared.value)
                n = Counter(kind for *_, kind in base)
                yield doc_id, n["assign"], n["access"], n["hex"], hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)

        return rows

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs.select("doc_id", "text"), make, schema)


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret of ``text`` replaced by ``mark``; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs))

    @F.pandas_udf("string")
    def clean(texts):
        def one(text):
            if text is None:
                return None
            out, at = [], 0
            for start, end, _ in all_spans(text, shared.value)[1]:
                if start >= at:
                    out += [text[at:start], mark]
                at = max(at, end)
            return "".join([*out, text[at:]])

        return texts.map(one)

    return docs.withColumn("text", clean("text"))
