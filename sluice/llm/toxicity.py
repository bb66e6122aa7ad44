"""Toxic texts by a linear classifier over character n-grams.

A text is the set of character n-grams of its words, word edges included. A
naive Bayes log-count ratio scales each n-gram by how much more often toxic
texts hold it, and a logistic regression over the scaled n-grams weighs them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.batches import annotate
from sluice.llm.decontamination import words_of
from sluice.llm.samples import fold, labelled_sample
from sluice.llm.tables import corpus_table, stored

GRAM_BYTES = (3, 4, 5, 6)
HASH_BITS = 18
#: Labelled texts of each class used for fitting, and n-grams kept in the model.
SAMPLE_PER_CLASS = 3_000
MODEL_GRAMS = 8_000
HELD_OUT_FOLDS = 5

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def text_grams(texts: list[bytes | None], keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text: text numbers and hashes, sorted by both.

    N-grams lie within one word and may hold the gap before or after it.
    ``keep`` marks the hashes wanted.
    """
    parts = [b" " + b" ".join(dict.fromkeys(words_of(text))) + b" " for text in texts]
    n = sum(map(len, parts))
    data = np.frombuffer(b"".join(parts) + b" " * max(GRAM_BYTES), np.uint8)
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    gaps = np.flatnonzero(data == 32)
    inner = gaps[np.searchsorted(gaps, np.arange(n), side="right")] - np.arange(n)  # bytes up to the next gap
    data = data.astype(np.uint64)
    code, found = data[:n].copy(), []
    for size in range(2, max(GRAM_BYTES) + 1):
        code = code * np.uint64(257) + data[size - 1:n + size - 1]
        if size in GRAM_BYTES:
            at = np.flatnonzero(inner >= size - 1)
            hashed = ((code[at] + np.uint64(size)) * _SPREAD >> np.uint64(64 - HASH_BITS)).astype(np.int64)
            if keep is not None:
                wanted = keep[hashed]
                at, hashed = at[wanted], hashed[wanted]
            found.append(owner[at] << HASH_BITS | hashed)
    both = np.unique(np.concatenate(found))
    return both >> HASH_BITS, both & (1 << HASH_BITS) - 1


@dataclass
class ToxicityModel:
    """Log-count ratio and weight by hashed n-gram; both are zero for n-grams outside the model."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        doc, gram = text_grams(texts, self.ratio != 0)
        return _sigmoid(_margin(doc, self.ratio[gram], self.weight[gram], len(texts)) + self.bias)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _unit(doc: np.ndarray, ratio: np.ndarray, n: int) -> np.ndarray:
    return ratio / np.sqrt(1 + np.bincount(doc, ratio * ratio, minlength=n))[doc]


def _margin(doc: np.ndarray, ratio: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(doc, _unit(doc, ratio, n) * weight, minlength=n)


def fit_weights(doc: np.ndarray, column: np.ndarray, ratio: np.ndarray, label: np.ndarray, columns: int,
                steps: int = 150, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression with balanced classes, by gradient steps with adaptive rates (Adam)."""
    n = len(label)
    x = _unit(doc, ratio, n)
    share = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, n - label.sum()))
    w, mean, square, bias = np.zeros(columns), np.zeros(columns), np.zeros(columns), 0.0
    for step in range(1, steps + 1):
        error = (_sigmoid(np.bincount(doc, x * w[column], minlength=n) + bias) - label) * share
        gradient = np.bincount(column, x * error[doc], minlength=columns) + decay * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        w = w - rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        bias -= 0.5 * error.sum()
    return w, float(bias)


def fit_toxicity(sample: DataFrame, model_grams: int = MODEL_GRAMS) -> ToxicityModel:
    """Fit a model on a bounded table of ``text`` and ``label`` (1: toxic).

    N-grams are counted by Spark; the driver receives the ``model_grams`` most
    telling ones and, for each text of the sample, which of them it holds.
    Without texts of both classes the model scores every text 0.
    """
    def grams(keep=None):
        def work(texts):
            doc, gram = text_grams(texts, keep)
            return [np.split(gram, np.searchsorted(doc, np.arange(1, len(texts))))]
        return lambda: work

    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    ratio, weight = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)
    if not (sizes.get(0) and sizes.get(1)):
        return ToxicityModel(ratio, weight, -50.0)
    counts = (annotate(sample, grams(), "grams array<int>", keep=["label"])
              .select("label", F.explode("grams").alias("gram")).groupBy("gram")
              .agg((F.sum("label") + 1).alias("toxic"), (F.sum(1 - F.col("label")) + 1).alias("clean")))
    log_ratio = F.log(F.col("toxic") / sizes[1]) - F.log(F.col("clean") / sizes[0])
    telling = F.abs("ratio") / F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
    best = counts.withColumn("ratio", log_ratio).orderBy(telling.desc(), "gram").limit(model_grams).collect()
    ratio[[r.gram for r in best]] = [r.ratio for r in best]
    rows = annotate(sample, grams(ratio != 0), "grams array<int>", keep=["id", "label"]).collect()
    rows.sort(key=lambda r: (r.id, len(r.grams)))
    gram = np.concatenate([np.array(r.grams, np.int64) for r in rows])
    doc = np.repeat(np.arange(len(rows)), [len(r.grams) for r in rows])
    weight, bias = fit_weights(doc, gram, ratio[gram], np.array([r.label for r in rows]), len(ratio))
    return ToxicityModel(ratio, weight, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Append ``toxicity``, from 0 to 1. Null and empty texts score as texts without a telling n-gram."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, lambda: lambda texts: [shared.value.score(texts)], "toxicity double",
                    text_col=text_col, keep=keep)


def toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on labelled documents outside the held-out fifth of ids."""
    sample = labelled_sample(docs, labels, "toxic", per_class, allowed=fold("doc_id", HELD_OUT_FOLDS) != 0)
    return fit_toxicity(stored(sample, "toxicity-sample"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; ``predicted`` is 1 from a score of 0.5 on."""
    docs = corpus_table(spark, data_dir, "documents")
    model = toxicity_model(docs, corpus_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
