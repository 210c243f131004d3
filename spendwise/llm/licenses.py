"""License scans by diagonal voting.

The hash of every pair of neighbouring words is joined to the places where
license notices have that pair. A notice that stands in a document hits along
one diagonal: the place in the document less the place in the notice stays
the same. Each hit, checked word by word, votes for its diagonal; diagonals
that lie side by side, as a word put in or left out makes them, are merged,
and a span counts if enough of the notice's words stand there in their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Phrases that name a license, found only where their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Well-known sentences of license texts, found with small changes, too.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "the software is provided as is without warranty of any kind express or implied": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this work is licensed under a creative commons attribution": "cc-by",
}
# Diagonals that lie within so many words are merged: the most words put in or left
# out. And the share of a notice that must stand there in order.
DRIFT = 12
COVER = 0.7

OUTSIDE_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def places(spark: SparkSession) -> DataFrame:
    """Pairs of words of all phrases and notices: a small, fixed table."""
    rows = []
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words = text.split()
        rows += [(number, label, text in PHRASES, len(words), at, 1 << at, *pair) for at, pair in enumerate(zip(words, words[1:]))]
    table = spark.createDataFrame(rows, "notice int, label string, exact boolean, n int, at int, vote long, first string, second string")
    # Each document sends one row with hash 0, so that those without hits stay.
    mark = spark.createDataFrame([(-1, None, False, 1, 0, 0, None, None)], table.schema)
    return table.withColumn("hash", F.xxhash64("first", "second")).union(mark.withColumn("hash", F.lit(0).cast("long")))


def words_in_order(near: Column, n: Column) -> Column:
    """How many of a notice's ``n`` words stand in their order along merged diagonals.

    ``near`` lists each ``diagonal`` and, as bits, the ``words`` of the notice on it. This is the
    longest rising sequence of places, found by the least place at which each length ends.
    """
    on = lambda d: F.transform(
        F.filter(F.sequence(F.lit(0), n - 1), lambda at: F.getbit(d["words"], at) == 1),
        lambda at: F.struct(at.alias("at"), (-d["diagonal"] - at).alias("back")),
    )

    def extend(ends: Column, word: Column) -> Column:
        shorter = F.size(F.filter(ends, lambda end: end < -word["back"]))
        return F.concat(F.slice(ends, 1, shorter), F.array(-word["back"]), F.slice(ends, shorter + 2, F.size(ends)))

    # Places of one word come last first, so that no two of them follow each other.
    return F.size(F.aggregate(F.array_sort(F.flatten(F.transform(near, on))), F.array().cast("array<bigint>"), extend))


def scan(docs: DataFrame) -> DataFrame:
    """Finds license notices in every whole text.

    Returns ``doc_id, n_words, n_base, first_word, last_word`` (places of whole
    phrases), ``base_labels``, ``labels`` (with those of notices) and ``score``,
    the largest share of a notice that was found. A null text has no words;
    repeated rows keep their rows, and an empty table gives an empty one. Texts of any
    length are read whole.
    """
    # Lower case of other letters than A-Z doesn't change what is a word.
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), OUTSIDE_WORDS), "")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words"))
    pairs = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1)))
    hits = (
        rows.select("row", "doc_id", "words", F.posexplode(F.concat(F.array(F.lit(0).cast("long")), pairs)).alias("place", "hash"))
        .join(F.broadcast(places(docs.sparkSession)), "hash")
        .where((F.col("notice") < 0) | (F.get("words", F.col("place") - 1) == F.col("first")) & (F.get("words", F.col("place")) == F.col("second")))
        .where((F.col("notice") >= 0) | (F.col("place") == 0))
        .select("row", "doc_id", F.size("words").cast("long").alias("n_words"), "notice", "label", "exact", "n", "vote",
                (F.col("place") - 1 - F.col("at")).cast("long").alias("diagonal"))
    )
    document, notice = ["row", "doc_id", "n_words"], ["notice", "label", "exact", "n"]
    lines = hits.groupBy(*document, *notice, "diagonal").agg(F.bit_or("vote").alias("votes"))
    # A vote covers two words of the notice.
    lines = lines.withColumn("words", F.col("votes").bitwiseOR(F.shiftleft("votes", 1)))
    beside = Window.partitionBy("row", "notice").orderBy("diagonal").rangeBetween(0, DRIFT)
    enough = F.bit_count(F.bit_or("words").over(beside)) >= COVER * F.col("n")
    spans = (
        lines.withColumn("near", F.collect_list(F.struct("diagonal", "words")).over(beside)).withColumn("enough", enough)
        .withColumn("cover", F.when(F.col("exact"), (F.bit_count("votes") == F.col("n") - 1).cast("double"))
                    .when(F.col("enough"), words_in_order(F.col("near"), F.col("n")) / F.col("n")).otherwise(0.0))
        .withColumn("found", (F.col("notice") >= 0) & (F.col("cover") >= COVER))
    )
    base = F.col("found") & F.col("exact")
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy(*document).agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("diagonal"))).alias("first_word"),
        F.max(F.when(base, F.col("diagonal"))).alias("last_word"), joined(base).alias("base_labels"),
        joined(F.col("found")).alias("labels"), F.coalesce(F.max(F.when(F.col("found"), F.col("cover"))), F.lit(0.0)).alias("score"),
    ).drop("row")
