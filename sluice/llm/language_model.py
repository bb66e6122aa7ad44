"""A language model for texts: hashed maximum entropy with word classes.

The probability of a word is that of its class, given the words before it,
times that of the word within its class. A maximum-entropy model over hashed
features (the last word, the one before it, and both together) gives the
first; smoothed counts over the whole training corpus, which are the
maximum-entropy solution for a word's own frequency, give the second.

Spark counts the words. Every task then improves the class weights by gradient
steps over its own documents, and the tasks' changes are averaged. Frequent
words travel to all tasks in a table of bounded size; the counts of the others
are joined by hash, so the vocabulary may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.batches import SLICE_BYTES, annotate, number_words
from sluice.llm.samples import fold
from sluice.llm.tables import corpus_table, stored

CLASSES = 32
#: The most frequent words, each of which is a class of its own; the others share classes by their endings.
OWN_CLASS = 12
#: Rows of feature weights grow with the vocabulary, from 2^13 to 2^15: one for about eight distinct words.
FEATURE_BITS = (13, 15)
#: Most frequent words sent to every task (16 bytes each).
SHARED_WORDS = 300_000
STEP_TOKENS = 16_384
PASSES, RATE = 1, 0.5
HELD_OUT_FOLD, FOLDS = 2, 7

END = b"\n"
_START = np.uint64(0)


def _tokens(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct tokens, their numbers in text order, and tokens per text; each text ends with END."""
    split = [(text or b"").lower().split() for text in texts]
    for words in split:
        words.append(END)
    return number_words(split)


def _hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def _ending_class(words: list[bytes]) -> np.ndarray:
    """Class of a word that has none of its own, by its last two bytes."""
    tail = np.frombuffer(b"".join(w[-2:].rjust(2) for w in words), np.uint8).reshape(-1, 2).astype(np.int64)
    return OWN_CLASS + (tail[:, 0] * 31 + tail[:, 1] * 7) % (CLASSES - OWN_CLASS)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences ``n`` of each token by ``hash``, with its ``ending`` class."""
    def start():
        def work(texts):
            words, number, _ = _tokens(texts)
            empty = [[]] * (len(texts) - 1)
            return [[_hashes(words).view(np.int64), *empty], [np.bincount(number), *empty], [_ending_class(words), *empty]]
        return work

    rows = annotate(docs, start, "hashes array<long>, counts array<long>, endings array<int>", text_col=text_col, keep=[])
    return (rows.select(F.explode(F.arrays_zip("hashes", "counts", "endings")).alias("w")).groupBy(F.col("w.hashes").alias("hash"))
            .agg(F.sum("w.counts").alias("n"), F.max("w.endings").alias("ending")))


@dataclass
class ClassModel:
    """Counts of frequent words in order of hash, totals by class, and weights of hashed features."""

    hashes: np.ndarray
    counts: np.ndarray
    own: dict[int, int]
    tokens: int
    vocabulary: int
    class_tokens: np.ndarray
    class_words: np.ndarray
    weights: np.ndarray

    def classes(self, words: list[bytes], hashes: np.ndarray) -> np.ndarray:
        found = _ending_class(words)
        for i in np.flatnonzero(np.isin(hashes, np.fromiter(self.own, np.uint64, len(self.own)))):
            found[i] = self.own[int(hashes[i])]
        return found

    @property
    def feature_bits(self) -> int:
        return len(self.weights).bit_length() - 1

    def bias(self) -> np.ndarray:
        return np.log((self.class_tokens + 1) / (self.class_tokens + 1).sum()).astype(np.float32)


def _features(hashes: np.ndarray, number: np.ndarray, lengths: np.ndarray, bits: int) -> np.ndarray:
    """Rows of weights for each token: by the last word, by the one before it, and by both."""
    word = hashes[number]
    place = np.arange(len(number)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    last = np.where(place > 0, np.roll(word, 1), _START)
    skip = np.where(place > 1, np.roll(word, 2), _START)
    mix = np.stack([last, skip * np.uint64(3) + np.uint64(1), (last ^ skip * np.uint64(5)) + np.uint64(2)])
    return (mix * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


def _class_probability(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> np.ndarray:
    z = weights.take(features[0], axis=0)
    for row in features[1:]:
        z += weights.take(row, axis=0)
    z += bias
    z -= z.max(1, keepdims=True)
    np.exp(z, out=z)
    z /= z.sum(1, keepdims=True)
    return z


def _train_pass(docs: DataFrame, model: ClassModel, text_col: str) -> np.ndarray:
    """One pass of gradient steps in every task; the mean weights, by how often each task met a feature."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["feature", "met", *(f"w{c}" for c in range(CLASSES))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights, bias = model.weights.copy(), model.bias()
        square, met = np.full_like(weights, 1e-2), np.zeros(len(weights))

        def step(features, classes):
            error = -_class_probability(weights, bias, features)
            error[np.arange(len(classes)), classes] += 1
            rows = features.ravel()
            order = np.argsort(rows.astype(np.uint16), kind="stable")
            ordered = rows[order]
            starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
            touched = ordered[starts]
            # Pairs of floats are added as complex numbers, which halves the number of sums.
            pairs = error.take(order % len(classes), axis=0).view(np.complex64)
            slope = np.add.reduceat(pairs, starts, axis=0).view(np.float32)
            square[touched] += slope * slope
            weights[touched] += RATE * slope / np.sqrt(square[touched])
            met[touched] += np.diff(np.append(starts, len(ordered)))

        def learn(texts):
            words, number, lengths = _tokens(texts)
            hashes = _hashes(words)
            features, classes = _features(hashes, number, lengths, model.feature_bits), model.classes(words, hashes)[number]
            for a in range(0, len(number), STEP_TOKENS):
                step(features[:, a:a + STEP_TOKENS], classes[a:a + STEP_TOKENS])

        for batch in batches:
            texts, size, group = batch.column(0).to_pylist(), 0, []
            for text in texts:
                group.append(text)
                size += len(text or b"")
                if size > SLICE_BYTES:
                    learn(group)
                    size, group = 0, []
            if group:
                learn(group)
        rows = np.flatnonzero(met)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(met[rows]), *(
            pa.array((weights[rows, c] * met[rows]).astype(np.float64)) for c in range(CLASSES))], names=names)

    schema = "feature long, " + ", ".join(f"{name} double" for name in names[1:])
    mean = (docs.select(F.col(text_col).cast("binary")).mapInArrow(run, schema).groupBy("feature")
            .agg(*((F.sum(name) / F.sum("met")).alias(name) for name in names[2:])).toPandas())
    weights = model.weights.copy()
    weights[mean["feature"].to_numpy(np.int64)] = mean[names[2:]].to_numpy(np.float32)
    return weights


def fit_language_model(training: DataFrame, *, text_col: str = "text", passes: int = PASSES) -> tuple[ClassModel, DataFrame]:
    """The model, and the stored counts of all words of the training texts."""
    counts = stored(count_words(training, text_col), "word-counts")
    # Words by frequency in steps of 1/16 of a power of two, which is at most 1,024 rows.
    spread = (counts.groupBy(F.floor(F.log2("n") * 16).alias("step"))
              .agg(F.min("n").alias("least"), F.count("*").alias("words"), F.sum("n").alias("tokens")).collect())
    least, words = 1 << 62, 0
    for r in sorted(spread, reverse=True):
        words += r.words
        if words > SHARED_WORDS:
            break
        least = r.least
    distinct = sum(r.words for r in spread)
    feature_bits = min(FEATURE_BITS[1], max(FEATURE_BITS[0], distinct.bit_length() - 3))
    frequent = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "hash"], ascending=[False, True])
    own = frequent[:OWN_CLASS]
    tokens, vocabulary = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens[r.ending], vocabulary[r.ending] = r.n, r.words
    for i, r in enumerate(own.itertuples()):
        tokens[[i, r.ending]] += r.n, -r.n
        vocabulary[[i, r.ending]] += 1, -1
    hashes = frequent["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model = ClassModel(hashes[order], frequent["n"].to_numpy(np.int64)[order], {int(h): i for i, h in enumerate(hashes[:OWN_CLASS])},
                       sum(r.tokens for r in spread), distinct, tokens, vocabulary,
                       np.zeros((1 << feature_bits, CLASSES), np.float32))
    for _ in range(passes if len(hashes) else 0):
        model.weights = _train_pass(training, model, text_col)
    return model, counts


def _score_texts(model: ClassModel, texts: list[bytes | None], first_row: int) -> list:
    words, number, lengths = _tokens(texts)
    hashes = _hashes(words)
    classes = model.classes(words, hashes)
    at = np.minimum(np.searchsorted(model.hashes, hashes), max(0, len(model.hashes) - 1))
    shared = model.hashes[at] == hashes if len(model.hashes) else np.zeros(len(words), bool)
    log_count = np.where(shared, np.log10(model.counts[at] + 1.0), 0.0) if len(model.hashes) else np.zeros(len(words))
    within = -np.log10(model.class_tokens + model.class_words + 1)
    features, token_class = _features(hashes, number, lengths, model.feature_bits), classes[number]
    log_class = np.concatenate([
        np.log10(_class_probability(model.weights, model.bias(), features[:, a:a + STEP_TOKENS])[
            np.arange(min(STEP_TOKENS, len(number) - a)), token_class[a:a + STEP_TOKENS]]) for a in range(0, len(number), STEP_TOKENS)])
    starts = np.cumsum(lengths) - lengths
    total = lambda values: np.add.reduceat(values.astype(np.float64), starts)
    owner = np.repeat(np.arange(len(texts)), lengths)
    rare = ~shared[number]
    pairs, times = np.unique(owner[rare] * len(words) + number[rare], return_counts=True)
    cut = np.searchsorted(pairs // len(words), np.arange(1, len(texts)))
    return [np.arange(first_row, first_row + len(texts)), lengths, total(shared[number]).astype(np.int64),
            total(log_count[number]), total(log_class + within[token_class]),
            np.split(hashes[pairs % len(words)].view(np.int64), cut), np.split(times, cut)]


def score_language(docs: DataFrame, model: ClassModel, counts: DataFrame, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The id with ``n_tokens``, ``n_known`` (tokens seen in training), ``unigram_score`` and ``score``.

    Both scores are log10 probabilities of the text: by smoothed word counts
    alone, and by the model. Null and empty texts are a single end token.
    Repeated ids stay separate rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        row = TaskContext.get().partitionId() << 40

        def work(texts):
            nonlocal row
            row += len(texts)
            return _score_texts(shared.value, texts, row - len(texts))
        return work

    scored = stored(annotate(docs, start, "row long, n_tokens long, known long, log_counts double, log_classes double, "
                             "rare array<long>, times array<long>", text_col=text_col, keep=[id_col]), "language-scores")
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w"))
            .select("row", F.col("w.rare").alias("hash"), F.col("w.times").alias("times")).join(counts, "hash")
            .groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_log")))
    log_counts = F.col("log_counts") + F.coalesce("more_log", F.lit(0.0))
    return scored.drop("rare", "times").join(rare, "row", "left").select(
        id_col, "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * F.lit(log10(model.tokens + model.vocabulary + 1))).alias("unigram_score"),
        (log_counts + F.col("log_classes")).alias("score"))


def in_training(id_col: str = "doc_id") -> Column:
    return F.coalesce(fold(id_col, FOLDS) != HELD_OUT_FOLD, F.lit(True))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a model of all documents outside the held-out seventh of ids."""
    docs = corpus_table(spark, data_dir, "documents")
    model, counts = fit_language_model(docs.where(in_training()))
    return score_language(docs, model, counts).select(
        "doc_id", (~in_training()).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"), "score")
