"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic documents count as labels. All else is unlabelled, and a
known share of it, the class prior, is toxic too. The risk of a classifier is
estimated from the positives and the unlabelled texts with that share taken
out; where the estimate for clean texts would turn negative, which means that
the model learns single documents by heart, that part is pushed back.

The model is logistic over beginnings of words, which also covers inflected
forms. Beginnings are chosen by how much more often confirmed documents hold
them. Fitting uses bounded samples, ``MOST_POSITIVE`` and ``MOST_UNLABELLED``
documents; every whole text is scored.

Defined results for odd input: a null or empty text holds no beginnings and gets
the score of the bias alone. A null id counts as the empty text in the choice of
held-out rows. Repeated rows get equal scores and other columns don't matter.
Without any confirmed document all scores are 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfacts.session import materialize

FOLDS = 5  # fold 0 is held out
MOST_POSITIVE = 4_000
MOST_UNLABELLED = 12_000
MOST_FEATURES = 1_000
LEAST_POSITIVE_TEXTS = 3  # confirmed documents that must hold a beginning
BEGINNINGS = (4, 5, 6)  # letters; shorter words count whole
STEPS = 400
SEED = 11
LETTERS = re.compile(r"[^\W\d_]+")


def beginnings(text: str) -> set[str]:
    """The first letters of all words, in lower case."""
    words = set(LETTERS.findall(text.lower()))
    return {word[:n] for n in BEGINNINGS for word in words}


def fold(id_column: Column) -> Column:
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % FOLDS


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: dict[str, float]

    def score(self, text: str) -> float:
        found = beginnings(text) & self.weights.keys()
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[f] for f in sorted(found)))))


def fit_nn_pu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> np.ndarray:
    """Weights (bias last) that minimise the non-negative risk under logistic loss, by Adam.

    Rows are texts, columns 0/1 features. The gradient of the loss for a wanted
    sign is the distance of the score from that sign.
    """
    positive, unlabelled = (np.hstack([x, np.ones((len(x), 1), x.dtype)]) for x in (positive, unlabelled))
    w = np.zeros(positive.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        at_positive, at_unlabelled = positive @ w, unlabelled @ w
        p, u = 1 / (1 + np.exp(-at_positive)), 1 / (1 + np.exp(-at_unlabelled))
        clean_risk = np.logaddexp(0, at_unlabelled).mean() - prior * np.logaddexp(0, at_positive).mean()
        clean_gradient = u @ unlabelled / len(u) - prior * (p @ positive) / len(p)
        if clean_risk >= 0:
            gradient = prior * ((p - 1) @ positive) / len(p) + clean_gradient
        else:
            gradient = -clean_gradient
        gradient[:-1] += 1e-4 * w[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient**2 - square)
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on documents outside the held-out fold; ``labels`` has the id and ``toxic`` (1 if confirmed)."""
    known = labels.where(fold(F.col(id_col)) != 0).select(F.col(id_col).alias("id"), "toxic")
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    if not prior:
        return ToxicityModel(float("-inf"), {})
    prior = min(prior, 0.5)

    def sample(ids: DataFrame, most: int) -> DataFrame:
        return ids.orderBy(F.xxhash64(F.lit(SEED), "id"), "id").limit(most)

    ids = docs.where(fold(F.col(id_col)) != 0).select(F.col(id_col).alias("id"))
    chosen = sample(known.where("toxic = 1").select("id").distinct(), MOST_POSITIVE).withColumn("positive", F.lit(True))
    chosen = chosen.union(sample(ids, MOST_UNLABELLED).distinct().withColumn("positive", F.lit(False)))

    find = F.udf(lambda text: sorted(beginnings(text or "")), T.ArrayType(T.StringType()))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    held = materialize(texts.select(F.struct("id", "positive").alias("row"), "row.positive", find("text").alias("found")))

    sizes = {r.positive: r.n for r in held.groupBy("positive").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_positive, n_unlabelled = sizes.get(True, 0), sizes.get(False, 0)
    if not n_positive or not n_unlabelled:
        return ToxicityModel(float("-inf"), {})
    in_positive, in_unlabelled = F.count_if("positive"), F.count_if(~F.col("positive"))
    a, b = in_positive / n_positive, in_unlabelled / n_unlabelled
    features = [
        r.feature
        for r in held.select("positive", F.explode("found").alias("feature"))
        .groupBy("feature")
        .agg(in_positive.alias("n"), ((a - b) / F.sqrt(a + b)).alias("gain"))
        .where((F.col("n") >= LEAST_POSITIVE_TEXTS) & (F.col("gain") > 0))
        .orderBy(F.desc("gain"), "feature")
        .limit(MOST_FEATURES)
        .collect()
    ]
    column = {f: i for i, f in enumerate(features)}
    rows = held.select("positive", F.array_intersect("found", F.lit(features or [""])).alias("found")).collect()
    matrix = {k: np.zeros((n, len(features)), np.float32) for k, n in ((True, n_positive), (False, n_unlabelled))}
    filled = {True: 0, False: 0}
    for row in rows:
        matrix[row.positive][filled[row.positive], [column[f] for f in row.found if f in column]] = 1
        filled[row.positive] += 1
    w = fit_nn_pu(matrix[True], matrix[False], prior)
    return ToxicityModel(float(w[-1]), {f: float(x) for f, x in zip(features, w[:-1], strict=True)})


def toxicity_report(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each document."""
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, id_col, text_col))
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_col].dataType),
            T.StructField("held_out", T.BooleanType()),
            T.StructField("score", T.DoubleType()),
        ]
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.score(text or "") for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores, pa.float64())], names=schema.names
            )

    rows = docs.select(id_col, (fold(F.col(id_col)) == 0).alias("held_out"), text_col)
    return rows.mapInArrow(score_batches, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
