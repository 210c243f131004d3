"""Token counts of whole documents without encoding most of their words.

Which vocabulary strings encode alone as one token is proved once, by
encoding each of them. Words among these count one; only the others are
merged, and runs of text seen before are looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.llm.bpe import WORD, encoder, run_reader
from spendwise.llm.documents import map_texts


def single_tokens(vocabulary_json: str) -> frozenset[str]:
    """The words, in the vocabulary's alphabet, whose encoding is one token."""
    whole = encoder(vocabulary_json).whole
    suffix = whole.model.end_of_word_suffix or ""
    words = {w.removesuffix(suffix) for w in whole.get_vocab(with_added_tokens=False) if w.endswith(suffix)}
    return frozenset(w for w in words if w and len(whole.model.tokenize(w)) == 1)


def count_tokens(docs: DataFrame, vocabulary_json: str, limit: int = 2048) -> DataFrame:
    """Counts the tokens of every whole text.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``. A null text counts as
    empty: no bytes, no tokens. Repeated rows each keep their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary_json, single_tokens(vocabulary_json)))

    def make() -> Callable[[Iterable[tuple]], Iterator[tuple]]:
        vocabulary, single = shared.value
        coder = encoder(vocabulary)
        merge, normal, split = coder.whole.model.tokenize, coder.whole.normalizer, coder.whole.pre_tokenizer

        def count(run: str) -> int:
            if len(run) > coder.leaf or coder.special.search(run):
                return len(coder.ids(run))
            m = coder.apart and run.isascii() and WORD.fullmatch(run)
            words = filter(None, m.groups()) if m else (w for w, _ in split.pre_tokenize_str(normal.normalize_str(run)))
            return sum(1 if w in single else len(merge(w)) for w in words)

        runs = run_reader(coder, count)

        def rows(batch: Iterable[tuple]) -> Iterator[tuple]:
            for doc_id, n_bytes, text in batch:
                n = sum(runs(text or ""))
                yield doc_id, n_bytes, n, n > limit

        return rows

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return map_texts(docs.select("doc_id", n_bytes, "text"), make, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
