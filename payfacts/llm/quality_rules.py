"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes good (1), bad (0) or
abstains (null). No rule is trusted by itself. Expectation-maximisation
estimates how often each rule is right about good and about bad texts, without
labels, from how the rules agree. The votes of a text then give the probability
that it is good. There are at most ``3 ** rules`` different vote patterns, so
the estimation works on their counts over all documents.

Everything is DataFrame expressions within one row plus the count of patterns;
texts are never shuffled.

Defined results for odd input: a null or empty text has no words and fails the
base rules. Repeated rows and null ids are judged row by row, and other columns
don't matter. With no documents the starting estimates stay.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payfacts.llm.expressions import let, record, white_space_words
from payfacts.session import materialize

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
ROUNDS = 15
START_GOOD = 0.85  # share of good texts before any round
# Before any round: a good text hardly ever breaks a rule, a bad one breaks some rules and meets the others.
START_RIGHT_IF_GOOD, START_RIGHT_IF_BAD = 0.995, 0.4
PRIOR_WEIGHT = 0.1  # the starting estimates count as this share of all documents


def _repeat_words(words: Column) -> Column:
    """Words in 3-word windows that occur twice or more in the text."""
    hashes = F.when(
        F.size(words) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashed: Column) -> Column:
        ordered = F.array_sort(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            ordered,
            lambda o: F.array_sort(
                F.transform(
                    F.filter(
                        o, lambda s, j: s["h"].eqNullSafe(F.get(o, j - 1)["h"]) | s["h"].eqNullSafe(F.get(o, j + 1)["h"])
                    ),
                    lambda s: s["i"],
                )
            ),
        )
        new_words = let(
            starts, lambda p: F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3))))
        )
        return F.aggregate(new_words, F.lit(0).cast("long"), lambda total, n: total + n)

    return let(
        hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h))
    )


def text_features(text: Column) -> Column:
    """Counts that the rules use, as a struct of ``FEATURES``."""
    filled = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(filled, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return let(
        white_space_words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda total, w: total + F.length(w)).alias("word_chars"),
            F.regexp_count(filled, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
            F.length(F.regexp_replace(filled, "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        ),
    )


def _between(value: Column, good_below: float, bad_above: float) -> Column:
    return F.when(value > bad_above, 0).when(value < good_below, 1)


def votes() -> dict[str, Column]:
    """The rules, as votes over the columns ``FEATURES``.

    Symbols have two rules: agreement between rules is what tells a bad text
    from a good one that breaks a single rule by chance.
    """
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    mean_length = F.col("word_chars") / words
    return {
        "length": F.when(F.col("n_words") < 50, 0).when(F.col("n_words") >= 80, 1),
        "word_length": F.when((mean_length < 2.5) | (mean_length > 15), 0).when(mean_length < 10, 1),
        "symbols": _between(F.col("n_symbols") / words, 0.05, 0.2),
        "symbol_share": _between(F.col("n_symbols") / chars, 0.01, 0.05),
        "repeated_lines": _between(F.col("n_dup_lines") * 10 / words, 0.1, 0.5),
        "repeated_words": _between(F.col("n_repeat_words") / words, 0.2, 0.5),
        "capitals": _between(F.col("n_capitals") / chars, 0.2, 0.5),
    }


@dataclass(frozen=True)
class VoteModel:
    """Share of good texts, and how often each rule is right about good and about bad ones."""

    good: float
    right_if_good: tuple[float, ...]
    right_if_bad: tuple[float, ...]

    def probability(self, ballots: list[Column]) -> Column:
        """Probability that the text behind these votes is good."""
        log_odds = F.lit(math.log(self.good / (1 - self.good)))
        for vote, a, b in zip(ballots, self.right_if_good, self.right_if_bad, strict=True):
            log_odds += F.when(vote == 1, math.log(a / (1 - b))).when(vote == 0, math.log((1 - a) / b)).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))


def fit_votes(ballots: DataFrame) -> VoteModel:
    """Estimate the model from all votes; ``ballots`` has one column for each rule."""
    names = ballots.columns
    counted = ballots.groupBy(*names).agg(F.count(F.lit(1)).alias("texts")).collect()  # 3 ** rules rows at most
    model = VoteModel(START_GOOD, (START_RIGHT_IF_GOOD,) * len(names), (START_RIGHT_IF_BAD,) * len(names))
    if not counted:
        return model
    schema = ", ".join(f"{n} int" for n in names) + ", texts long"
    patterns = ballots.sparkSession.createDataFrame(counted, schema).coalesce(1)
    weight = PRIOR_WEIGHT * sum(row.texts for row in counted)

    def estimates(sums: list[float], start: float) -> tuple[float, ...]:
        """Shares of right votes, from pairs of right votes and all votes."""
        pairs = zip(sums[::2], sums[1::2], strict=True)
        return tuple(min(0.999, max(0.05, (right + weight * start) / (voted + weight))) for right, voted in pairs)

    for _ in range(ROUNDS):
        good = F.col("texts") * model.probability([F.col(n) for n in names])
        bad = F.col("texts") - good
        sums = [F.sum(good), F.sum(bad)]
        for right_vote, weights in ((1, good), (0, bad)):
            for n in names:
                sums += [F.sum(F.when(F.col(n) == right_vote, weights)), F.sum(F.when(F.col(n).isNotNull(), weights))]
        all_good, all_bad, *rest = [x or 0.0 for x in patterns.agg(*sums).first()]
        model = VoteModel(
            (all_good + weight * START_GOOD) / (all_good + all_bad + weight),
            estimates(rest[: 2 * len(names)], START_RIGHT_IF_GOOD),
            estimates(rest[2 * len(names) :], START_RIGHT_IF_BAD),
        )
    return model


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judged(features: DataFrame) -> DataFrame:
    """``features`` with ``base_failed``, ``good_probability`` and ``kept``."""
    rules = votes()
    model = fit_votes(features.select(*[vote.cast("int").alias(name) for name, vote in rules.items()]))
    return (
        features.withColumn("base_failed", base_failed())
        .withColumn("good_probability", model.probability(list(rules.values())))
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5))
    )


def drop_low_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    features = docs.select(record(docs), text_features(F.col(text_col)).alias("f")).select("record", "f.*")
    return judged(features).where("kept").select("record.*")


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for each document."""
    features = docs.select(F.col(id_col).alias("doc_id"), text_features(F.col(text_col)).alias("f"))
    return judged(materialize(features.select("doc_id", "f.*"))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "good_probability",
    )
