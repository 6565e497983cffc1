"""Text quality by positive-unlabelled learning.

Trusted documents are the positive examples; ordinary web text, good and bad,
is the unlabelled rest. With the share of good text known, the risk on bad
text is what remains of the unlabelled risk after the good part is taken out.
That remainder can't be negative, so it is held at zero or above while the
model is fitted.
"""

from __future__ import annotations

from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from estateflow.llm.inputs import read_table, utf8

#: Documents of each kind, trusted and unlabelled, that the model is fitted on at most.
FIT_DOCUMENTS = 10_000
KEEP_SCORE = 0.3
FOLDS = 5

_PUNCTUATION = np.array([c for c in range(33, 127) if not chr(c).isalnum()])
FEATURES = len(_PUNCTUATION) + 9


def text_features(text: bytes) -> np.ndarray:
    """The form of a UTF-8 text, whatever its words mean: punctuation marks, capitals, digits, line breaks, and how words repeat."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    capitals, small = counts[65:91].sum(), counts[97:123].sum()
    repeated = sum(map(eq, words, islice(words, 1, None)))
    marks = counts[_PUNCTUATION] / n
    form = [capitals / max(capitals + small, 1), counts[48:58].sum() / size, counts[128:].sum() / size, counts[10] / n,
            repeated / n, len(set(words)) / n, size / n / 10, 1 / n, len(words) == 0]
    return np.sqrt(np.concatenate([marks, form])).astype(np.float32)


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02,
                     decay: float = 1e-4, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model that minimise the non-negative unbiased risk.

    ``prior`` is the share of positives in the unlabelled rows. When the
    estimated risk on negatives falls below zero, the step goes against it,
    which keeps the model from explaining the unlabelled rows away.
    """
    rng = np.random.default_rng(seed)
    columns = positive.shape[1]
    theta, mean, square = np.zeros(columns + 1), np.zeros(columns + 1), np.zeros(columns + 1)
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), 1024)]
        u = unlabelled[rng.integers(0, len(unlabelled), 1024)]
        at_p, at_u = p @ theta[:-1] + theta[-1], u @ theta[:-1] + theta[-1]
        # Logistic loss: log(1 + exp(-z)) as a positive, log(1 + exp(z)) as a negative.
        p_sigmoid, u_sigmoid = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        negative_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        to_negative = (np.append(u_sigmoid @ u, u_sigmoid.sum()) - prior * np.append(p_sigmoid @ p, p_sigmoid.sum())) / len(p)
        to_positive = prior * np.append((p_sigmoid - 1) @ p, (p_sigmoid - 1).sum()) / len(p)
        gradient = to_positive + to_negative if negative_risk >= 0 else -to_negative
        gradient += decay * np.append(theta[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def held_out(id_col: str, folds: int = FOLDS) -> Column:
    """Whether the CRC-32 of the id, written as text, is divisible by ``folds``. A null id is not held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def _features(text_col: str) -> Column:
    @arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t) for t in utf8(texts)], pa.list_(pa.float32()))

    return features(text_col)


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", fit_documents: int = FIT_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Weights and bias fitted on at most ``fit_documents`` trusted and as many unlabelled documents.

    Only labels of ids outside the held-out fold are read: label 1 marks a
    trusted document, and the share of 1 among the labels is the class prior.
    Both samples are those with the smallest hashes of their ids, so a rerun
    draws the same. Without any trusted document every text scores one half.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).filter(~held_out("id") & F.col("label").isNotNull() & F.col("id").isNotNull())
    prior = known.agg(F.avg(F.col("label").cast("double"))).first()[0] or 0.0
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def sample(ids: DataFrame, trusted: bool) -> DataFrame:
        return ids.select("id", F.lit(trusted).alias("trusted")).distinct().orderBy(F.xxhash64("id"), "id").limit(fit_documents)

    chosen = sample(known.filter("label = 1"), True).unionByName(sample(texts.filter(~held_out("id") & F.col("id").isNotNull()), False))
    # At most 2 * fit_documents ids.
    rows = texts.join(F.broadcast(chosen), "id").select("trusted", _features("text").alias("features")).toArrow()
    table = np.array(rows["features"].to_pylist(), np.float64).reshape(-1, FEATURES)
    trusted = np.array(rows["trusted"].to_pylist(), bool)
    if not trusted.any() or trusted.all():
        return np.zeros(FEATURES), 0.0
    centre, spread = table.mean(axis=0), table.std(axis=0) + 1e-3
    table = np.clip((table - centre) / spread, -8, 8)
    weights, bias = fit_non_negative(table[trusted], table[~trusted], min(prior, 0.99))
    return weights / spread, bias - float(weights @ (centre / spread))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", keep_score: float = KEEP_SCORE) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``keep_score`` on).

    The whole text counts and nothing else; a null text scores as an empty
    one. Columns of the added names are replaced.
    """
    weights, bias = model

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        at = np.array([text_features(t) @ weights + bias for t in utf8(texts)])
        return pa.array(1 / (1 + np.exp(-np.clip(at, -500, 500))), pa.float64())

    return docs.withColumn("score", score(text_col)).withColumn("predicted", (F.col("score") >= keep_score).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether its label was kept from the model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
