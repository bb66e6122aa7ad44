"""Language of words and documents by a linear-chain conditional random field.

A word's features are its letter n-grams, its beginnings and endings (n-grams
that hold the gap beside it) and the word itself. Learned transitions say how
likely the language changes from one word to the next, and forward-backward
gives each word the probability of each language, also where a text switches
between languages. A document's language is the one with most of its words.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.batches import annotate, number_words
from sluice.llm.samples import fold
from sluice.llm.tables import corpus_table

UNDETERMINED = "und"
GRAMS = (2, 3, 4)
HASH_BITS = 16
#: Words that form one chain.
CHAIN = 64
#: Documents used for fitting, shared evenly among languages; each gives one run of CHAIN words.
SAMPLE_DOCUMENTS = 4_000
HELD_OUT_FOLDS = 5

LETTER_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case runs of letters; none for a text without any letter."""
    words = (text or b"").translate(LETTER_BYTES).split()
    if words and not any(w.isascii() for w in words) and not any(c.isalpha() for c in text.decode("utf-8", "replace")):
        return []
    return words


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of distinct words: word numbers in order, and hashes."""
    data = np.frombuffer(b" " + b" ".join(words) + b" " * max(GRAMS), np.uint8)
    n = len(data) - max(GRAMS) + 1
    owner = np.cumsum(data == 32) - 1
    gaps = np.flatnonzero(data == 32)
    inner = gaps[np.searchsorted(gaps, np.arange(n - 1), side="right")] - np.arange(n - 1)
    wide = data.astype(np.uint64)
    code, number, hashes = wide[:n - 1].copy(), [np.arange(len(words))], [
        np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) * _SPREAD >> np.uint64(64 - HASH_BITS)]
    for size in range(2, max(GRAMS) + 1):
        code = code * np.uint64(257) + wide[size - 1:n + size - 2]
        if size in GRAMS:
            at = np.flatnonzero(inner >= size - 1)
            number.append(owner[at])
            hashes.append((code[at] + np.uint64(size)) * _SPREAD >> np.uint64(64 - HASH_BITS))
    number, hashes = np.concatenate(number), np.concatenate(hashes).astype(np.int64)
    order = np.argsort(number, kind="stable")
    return number[order], hashes[order]


def forward_backward(emission: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of states by chain and place, and expected transition counts.

    ``emission`` holds positive factors (chains x places x states); places from
    a chain's length on are ignored and keep zeros.
    """
    chains, places, states = emission.shape
    live = np.arange(places) < lengths[:, None]
    emission = np.where(live[:, :, None], emission, 1.0)
    ahead, scale = np.empty_like(emission), np.empty((chains, places))
    state = emission[:, 0] / states
    for t in range(places):
        if t:
            state = state @ transition * emission[:, t]
        scale[:, t] = state.sum(1)
        state = state / scale[:, t, None]
        ahead[:, t] = state
    behind, marginal, moves = np.ones((chains, states)), np.zeros_like(emission), np.zeros((states, states))
    for t in range(places - 1, -1, -1):
        marginal[:, t] = ahead[:, t] * behind * live[:, t, None]
        if t:
            factor = emission[:, t] * behind / scale[:, t, None]
            moves += (ahead[:, t - 1] * live[:, t, None]).T @ factor * transition
            behind = np.where(live[:, t, None], factor @ transition.T, 1.0)
    return marginal, moves


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transition: np.ndarray

    def _emission(self, words: list[bytes]) -> np.ndarray:
        number, hashed = word_features(words)
        starts = np.searchsorted(number, np.arange(len(words)))
        total = np.add.reduceat(self.weights[hashed], starts, axis=0)
        return np.exp(np.clip(total - total.max(1, keepdims=True), -30, 0))

    def word_languages(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """For all words of all texts in order: text numbers, and probabilities by language."""
        split = [words_of(text) for text in texts]
        distinct, word, counts = number_words(split)
        if not distinct or not self.languages:
            return np.empty(0, int), np.empty((0, len(self.languages)))
        owner = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        new = place % CHAIN == 0
        chain = np.cumsum(new) - 1
        lengths = np.bincount(chain)
        grid = np.zeros((len(lengths), min(CHAIN, lengths.max())), np.int64)
        grid[chain, place % CHAIN] = word
        marginal, _ = forward_backward(self._emission(distinct)[grid], lengths, self.transition)
        return owner, marginal[chain, place % CHAIN]

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        owner, probability = self.word_languages(texts)
        share = np.stack([np.bincount(owner, p, minlength=len(texts)) for p in probability.T] or [np.zeros(len(texts))], 1)
        total = share.sum(1)
        best = share.argmax(1)
        names = [self.languages[b] if t > 0 else UNDETERMINED for b, t in zip(best, total, strict=True)]
        return names, np.where(total > 0, share.max(1) / np.maximum(total, 1e-12), 0.0).clip(0, 1)


def fit_language(runs: list[tuple[str, list[bytes]]], steps: int = 60, rate: float = 0.1, decay: float = 1e-6) -> LanguageModel:
    """Fit on runs of words of a known language.

    Every second run goes on in another run's words halfway, so that
    transitions are learned from texts that switch. Likelihood is raised by
    gradient steps with adaptive rates (Adam).
    """
    runs = sorted((language, words) for language, words in runs if words)
    languages = sorted({language for language, _ in runs})
    states = len(languages)
    if not runs:
        return LanguageModel([], np.zeros((1 << HASH_BITS, 0)), np.zeros((0, 0)))
    order = np.random.default_rng(7).permutation(len(runs))
    code = {language: i for i, language in enumerate(languages)}
    chains = []
    for i, at in enumerate(order):
        parts = [runs[at]] if i % 2 else [(runs[at][0], runs[at][1][:CHAIN // 2]), (runs[order[i - 1]][0], runs[order[i - 1]][1][:CHAIN // 2])]
        chains.append([(w, code[language]) for language, words in parts for w in words])
    table = {word: i for i, word in enumerate(dict.fromkeys(w for chain in chains for w, _ in chain))}
    lengths = np.array([len(chain) for chain in chains])
    live = np.arange(lengths.max()) < lengths[:, None]
    word, gold = np.zeros(live.shape, np.int64), np.zeros(live.shape, np.int64)
    word[live] = [table[w] for chain in chains for w, _ in chain]
    gold[live] = [state for chain in chains for _, state in chain]
    number, hashed = word_features(list(table))
    starts = np.searchsorted(number, np.arange(len(table)))
    true_moves = np.bincount((gold[:, :-1] * states + gold[:, 1:])[live[:, 1:]], minlength=states ** 2).reshape(states, states)
    truth = np.eye(states)[gold]
    parameters = [np.zeros((1 << HASH_BITS, states)), np.zeros((states, states))]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        total = np.add.reduceat(parameters[0][hashed], starts, axis=0)
        emission = np.exp(np.clip(total - total.max(1, keepdims=True), -30, 0))
        marginal, moves = forward_backward(emission[word], lengths, np.exp(parameters[1]))
        error = (truth - marginal)[live]
        by_word = np.stack([np.bincount(word[live], e, minlength=len(table)) for e in error.T], 1)[number]
        slope = np.stack([np.bincount(hashed, e, minlength=1 << HASH_BITS) for e in by_word.T], 1)
        slopes = [slope / lengths.sum() - decay * parameters[0], (true_moves - moves) / lengths.sum()]
        for p, g, mean, square in zip(parameters, slopes, means, squares, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p += rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LanguageModel(languages, parameters[0], np.exp(parameters[1]))


def _one_run(text: bytes | None) -> list[bytes]:
    """CHAIN consecutive words from a place that depends on the text."""
    words = words_of(text)
    start = zlib.crc32(text or b"") % max(1, len(words) - CHAIN + 1)
    return words[start:start + CHAIN]


def sampled_documents(docs: DataFrame, documents: int) -> DataFrame:
    """Ids of at most ``documents`` documents with their ``language``, equally many of each as far as there are.

    Rare languages are thus sampled whole, and the others share what is left.
    """
    known = (docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (fold("doc_id", HELD_OUT_FOLDS) != 0))
             .groupBy("doc_id").agg(F.max("lang").alias("language")))
    sizes = known.groupBy("language").agg(F.count("*").alias("size"))
    # About twice as many as can be chosen are ranked, so that no task ranks all of a common language.
    parts = 1 << 40
    ranked = known.join(F.broadcast(sizes), "language").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < (2 * documents + 100) / F.col("size") * parts)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    place = F.row_number().over(Window.partitionBy("language").orderBy(*order))
    return ranked.withColumn("place", place).orderBy("place", *order).limit(documents).select("doc_id", "language")


def language_model(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit on documents with a known ``lang`` outside the held-out fifth of ids, at most ``documents`` of them."""
    chosen = sampled_documents(docs, documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = annotate(sample, lambda: lambda texts: [[_one_run(text) for text in texts]], "words array<binary>",
                    keep=["language"]).collect()
    return fit_language([(r.language, [bytes(w) for w in r.words]) for r in rows])


def identify_language(docs: DataFrame, model: LanguageModel, *, text_col: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Append ``language`` and ``language_score``, its share of the words.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, lambda: shared.value.predict, "language string, language_score double",
                    text_col=text_col, keep=keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = corpus_table(spark, data_dir, "documents")
    return identify_language(docs, language_model(docs), keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"))
