"""Quality rules: how far a text's make-up is from its language's.

A document's characters are counted by class and its common words by word.
Both histograms are compared with those of the language's documents by the
Jensen-Shannon distance. Short texts have rough histograms, so each
comparison asks for a minimum length. How far is too far follows from the
distances of documents labelled good.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.llm.documents import held_out, scratch, staged

SPACE = r"[ \t-\r]+"
# Patterns of all characters outside a class; letters that fit none are lower case.
OUTSIDE = {"upper": r"[^\p{Lu}]+", "digit": r"[^\p{Nd}]+", "mark": r"[^.,;:!?'\"()\-]+", "symbol": r"[^\p{S}#*%&@/\\\\|_~^\[\]{}]+"}
# Frequent words of English, German, French and Spanish.
COMMON = (
    "the and of to in is that for on with der die und das den von zu mit sich auf "
    "de la le les et des en un que el los y por para"
).split()
# Words, and characters, from which a histogram is compared.
LEAST_WORDS, LEAST_CHARS = 100, 200
# Share of a language's good documents that lie within each limit.
WITHIN = 0.99
# Labelled good documents from which a limit is drawn.
LEAST_GOOD = 100
# Limits of the distances (0 to 1) where too few documents are labelled.
FAR_CHARS, FAR_WORDS = 0.2, 0.2


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = 8) -> Column:
    """Number of words in windows of words that occur more than once in the array."""
    hashes = F.when(
        F.size(words) > window,
        F.transform(F.sequence(F.lit(1), F.size(words) - window + 1), lambda i: F.xxhash64(F.slice(words, i, window))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        again = let(placed, lambda p: F.filter(p, lambda x, i: (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"])))
        starts = F.array_sort(F.transform(again, lambda x: x["i"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - at, F.lit(window)))),
            F.lit(0), lambda total, n: total + n,
        ))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts of every whole text: words, symbols, repeated lines and words, histograms."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        "doc_id", *keep, F.col("lang").cast("string").alias("lang"), text.alias("text"),
        F.array_remove(F.split(text, SPACE), "").alias("words"), F.array_remove(F.split(F.lower(text), SPACE), "").alias("lower"),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    n_chars, word_chars = F.length("text"), F.length(F.array_join("words", ""))
    counts = [F.length(F.regexp_replace("text", pattern, "")) for pattern in OUTSIDE.values()]
    common = [F.size("lower") - F.size(F.array_remove("lower", word)) for word in COMMON]
    return words.select(
        "doc_id", *keep, "lang", F.size("words").cast("long").alias("n_words"), word_chars.cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array(n_chars - word_chars, *counts).alias("classes"), n_chars.alias("n_chars"), F.array(*common).alias("common"),
    )


def shares(counts: str, total: str) -> Column:
    """A histogram as shares of ``total``, with the rest as its last bin."""
    part = F.transform(counts, lambda n: n / F.greatest(F.col(total), F.lit(1)))
    return F.concat(part, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(part, F.lit(0.0), lambda a, b: a + b))))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, from 0 to 1."""
    towards = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: towards(x, y) + towards(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2))


def limits(near: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distances from which texts are rejected: by language, and for all others.

    Drawn from the documents labelled good that aren't held out.
    """
    good = labels.where((F.col("quality") == 1) & ~held_out(F.col("doc_id"))).select("doc_id")
    known = near.where(~F.col("base_failed")).join(good, "doc_id", "left_semi")
    limit = lambda name: F.when(F.count(name) >= LEAST_GOOD, F.percentile_approx(name, F.lit(WITHIN), F.lit(10_000)))
    by_lang = known.where("lang is not null").groupBy("lang").agg(limit("chars_distance").alias("far_chars"), limit("words_distance").alias("far_words"))
    overall = known.agg(
        F.coalesce(limit("chars_distance"), F.lit(FAR_CHARS)).alias("all_chars"), F.coalesce(limit("words_distance"), F.lit(FAR_WORDS)).alias("all_words"),
    )
    return by_lang, overall


def judge(docs: DataFrame, labels: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Judges every document by its measures and its distance from its language.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good documents; without
    enough of them fixed limits hold. Returns ``doc_id``, the measures,
    ``base_failed``, ``chars_distance``, ``words_distance`` and ``kept``. Texts
    under 20 words fail, and so do texts of which more than 30 in 100 words
    stand in repeated windows. A language's reference is the mean of its other
    long documents; documents without a language are compared with the mean of
    all. A null text has no words and fails; repeated rows keep their rows. The
    columns of ``keep`` are returned, too.
    """
    folder = scratch(docs.sparkSession)
    rows = measures(docs, [*keep]).withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    rows = staged(rows, folder, "measures")
    rows = rows.withColumn("p", shares("classes", "n_chars")).withColumn("q", shares("common", "n_words"))
    mean = lambda name, n: F.array(*[F.avg(F.col(name)[i]) for i in range(n)]).alias(f"{name}_mean")
    good = rows.where(~F.col("base_failed") & (F.col("n_words") >= LEAST_WORDS))
    means = [mean("p", len(OUTSIDE) + 2), mean("q", len(COMMON) + 1)]
    by_lang = good.withColumn("lang", F.coalesce("lang", F.lit(""))).groupBy("lang").agg(*means)
    overall = good.agg(*means).select(F.col("p_mean").alias("p_all"), F.col("q_mean").alias("q_all"))
    near = (
        rows.withColumn("_lang", F.coalesce("lang", F.lit(""))).join(by_lang.where("lang <> ''").withColumnRenamed("lang", "_lang"), "_lang", "left")
        .crossJoin(F.broadcast(overall))
        .withColumn("chars_distance", F.when(F.col("n_chars") >= LEAST_CHARS, distance(F.col("p"), F.coalesce("p_mean", "p_all"))))
        .withColumn("words_distance", F.when(F.col("n_words") >= LEAST_WORDS, distance(F.col("q"), F.coalesce("q_mean", "q_all"))))
    )
    near = near.select(
        "doc_id", *keep, "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "chars_distance", "words_distance",
    )
    far_chars, far_words = F.lit(FAR_CHARS), F.lit(FAR_WORDS)
    if labels is not None:
        near = staged(near, folder, "distances")
        by_lang, overall = limits(near, labels)
        near = near.join(F.broadcast(by_lang), "lang", "left").crossJoin(F.broadcast(overall))
        far_chars, far_words = F.coalesce("far_chars", "all_chars"), F.coalesce("far_words", "all_words")
    far = F.coalesce(F.col("chars_distance") >= far_chars, F.lit(False)) | F.coalesce(F.col("words_distance") >= far_words, F.lit(False))
    return near.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~far).alias("kept"), "chars_distance", "words_distance", *keep,
    )
