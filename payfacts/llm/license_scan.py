"""Finding license statements by diagonal voting.

Templates are short license phrases and notices. Every pair of neighbouring
words of a text is hashed and joined to the same pairs of the templates. A text
that holds a template gives many hits with one difference between position in
the text and position in the template: a diagonal. Hits are counted by diagonal
as bits of a mask, one bit for each pair of the template. Neighbouring diagonals
are merged, since an added or missing word moves the rest of a notice by one.
A span counts if enough of the template's pairs are there in a stretch of about
its length; a phrase only if its words stand together exactly.

Only hits are shuffled. The templates are fixed and small, so they are broadcast.

Defined results for odd input: a null or empty text has no words and no labels.
Rows equal in id and text get the same result. Other columns don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payfacts.llm.expressions import let

WORD_BREAKS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

#: Phrases that must stand word by word: label, phrase.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)
#: Notices that may differ in some words: label, notice (63 words at most).
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc", "licensed under cc by nc 4 0"),
    ("cc", "this work is licensed under a creative commons attribution license"),
)
MIN_COVERAGE = 0.7  # share of a notice's word pairs that must be there
DRIFT = 2  # added or missing words between merged diagonals


def templates(spark: SparkSession) -> DataFrame:
    """``(template, label, is_phrase, pairs, pair_hash, at)``, one row for each pair of neighbouring words."""
    rows = []
    for template, (label, text) in enumerate((*PHRASES, *NOTICES)):
        words = text.split()
        for at, (a, b) in enumerate(zip(words, words[1:], strict=False)):
            rows.append((template, label, template < len(PHRASES), len(words) - 1, a, b, at))
    schema = "template int, label string, is_phrase boolean, pairs int, a string, b string, at int"
    return spark.createDataFrame(rows, schema).withColumn("pair_hash", F.xxhash64("a", "b")).drop("a", "b")


def license_spans(rows: DataFrame) -> DataFrame:
    """Spans found in rows of ``(key, words)``.

    ``(key, label, is_phrase, first_word, coverage)``; ``first_word`` is where
    the template's first word stands or would stand.
    """
    pairs = F.when(
        F.size("words") > 1,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 2),
            lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1)),
        ),
    )
    hits = rows.select("key", F.posexplode(pairs).alias("word", "pair_hash")).join(
        F.broadcast(templates(rows.sparkSession)), "pair_hash"
    )
    diagonals = hits.groupBy(
        "key", "template", "label", "is_phrase", "pairs", (F.col("word") - F.col("at")).alias("diagonal")
    ).agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("mask"))
    along = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.col("is_phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT)
    merged = (
        diagonals.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along))
        .groupBy("key", "template", "label", "is_phrase", "pairs", "span")
        .agg(F.min("diagonal").cast("long").alias("first_word"), F.bit_or("mask").alias("mask"))
    )
    coverage = F.bit_count("mask") / F.col("pairs")
    return merged.select("key", "label", "is_phrase", "first_word", coverage.alias("coverage")).where(
        F.when(F.col("is_phrase"), F.col("coverage") == 1).otherwise(F.col("coverage") >= MIN_COVERAGE)
    )


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places and labels of license statements in each document.

    ``base_labels`` and the counts of places come from the phrases; ``labels``
    also from the notices. ``score`` is the best coverage found, 0 without any.
    """
    words = let(
        F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), WORD_BREAKS), lambda w: F.array_remove(w, "")
    )
    key = F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("text_hash")).alias("key")
    rows = docs.select(key, words.alias("words"))
    phrase = F.col("is_phrase")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    found = (
        license_spans(rows)
        .groupBy("key")
        .agg(
            F.count_if(phrase).alias("n_base"),
            F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
            F.max(F.when(phrase, F.col("first_word"))).alias("last_word"),
            joined(F.when(phrase, F.col("label"))).alias("base_labels"),
            joined(F.col("label")).alias("labels"),
            F.max("coverage").alias("score"),
        )
    )
    return (
        rows.select("key", F.size("words").cast("long").alias("n_words"))
        .join(found, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
            "first_word",
            "last_word",
            F.coalesce("base_labels", F.lit("")).alias("base_labels"),
            F.coalesce("labels", F.lit("")).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )
