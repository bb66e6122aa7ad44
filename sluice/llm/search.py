"""Ranked search: the best documents for each of many queries.

Documents are reduced once to the query terms they hold. Every task then keeps
a posting list per term for a block of its documents, with a sparse table that
gives the largest impact in any range of the list. The sum of these maxima
bounds the score of every document in an interval. The most promising
intervals are split first, at the document of largest impact, until no interval
left can reach the best documents found.

Scores are whole numbers, so they do not depend on the order of summation.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sluice.llm.batches import annotate
from sluice.llm.decontamination import words_of
from sluice.llm.tables import corpus_table, stored

TOP = 10
#: Query words searched for in one pass over the documents, on average.
QUERY_WORDS = 1_000_000
#: Postings of one block of documents, and intervals split at once.
BLOCK_POSTINGS, SPLITS = 400_000, 256
#: Share of a document's length in its score, in percent.
LENGTH_SHARE = 75
#: Sorts documents without an id after all others of the same score.
NO_ID = np.iinfo(np.int64).max


def index_terms(docs: DataFrame, terms: list[bytes], *, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Each document's length ``n`` in terms, and which of ``terms`` it holds (``terms``, by number) how often (``counts``)."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def start():
        number = dict(zip(shared.value, range(len(shared.value)), strict=True)).get

        def work(texts):
            split = [words_of(text) for text in texts]
            lengths = np.fromiter(map(len, split), np.int64, len(split))
            found = np.fromiter((number(word, -1) for word in chain.from_iterable(split)), np.int64, lengths.sum())
            keys = (np.repeat(np.arange(len(split)), lengths) * len(shared.value) + found)[found >= 0]
            keys, counts = np.unique(keys, return_counts=True)
            doc, term = np.divmod(keys, max(len(shared.value), 1))
            cuts = np.searchsorted(doc, np.arange(1, len(split)))
            return [lengths, np.split(term.astype(np.int32), cuts), np.split(counts.astype(np.int32), cuts)]
        return work

    return annotate(docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text")), start,
                    "n long, terms array<int>, counts array<int>", keep=["doc_id"])


class RangeMaximum:
    """Positions of the largest value in ranges of an array, by a table of all ranges of 2^i values."""

    def __init__(self, values: np.ndarray, longest: int):
        self.values = values
        rows = [np.arange(len(values), dtype=np.int32)]
        for level in range(max(int(longest), 1).bit_length() - 1):
            row, half = rows[-1].copy(), 1 << level
            here, there = row[:-half], rows[-1][half:]
            row[:-half] = np.where(values[here] >= values[there], here, there)
            rows.append(row)
        self.table = np.stack(rows)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Position of the maximum of each non-empty range; the end is exclusive."""
        level = np.frexp((end - start).astype(np.float64))[1] - 1
        here, there = self.table[level, start], self.table[level, end - (1 << level)]
        return np.where(self.values[here] >= self.values[there], here, there)


class Best:
    """The ``top`` documents found so far for one query, the highest score first, then the smallest id."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        first = np.lexsort((ids, -scores))[:self.top]
        self.scores, self.ids = scores[first], ids[first]

    def open(self, bounds: np.ndarray, smallest_ids: np.ndarray) -> np.ndarray:
        """Which intervals may still hold a better document."""
        if len(self.scores) < self.top:
            return bounds > 0
        return (bounds > self.scores[-1]) | (bounds == self.scores[-1]) & (smallest_ids < self.ids[-1])


class Block:
    """Posting lists of some documents: ``term``, ``doc`` (its place among ``ids``) and ``impact`` of every posting."""

    def __init__(self, ids: np.ndarray, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int):
        # Documents with the same strongest term lie together, which keeps the bounds of intervals low.
        by_doc = np.lexsort((impact, doc))
        last = by_doc[np.flatnonzero(np.diff(doc[by_doc], append=-1))]
        strongest = np.full(len(ids), n_terms)
        strongest[doc[last]] = term[last]
        order = np.lexsort((ids, strongest))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids = ids[order]
        self.keys = term * len(ids) + place[doc]
        order = np.argsort(self.keys)
        self.keys, self.impact = self.keys[order], impact[order]
        self.doc = self.keys % len(ids)
        self.starts = np.searchsorted(self.keys, np.arange(n_terms + 1) * len(ids))
        self.largest = RangeMaximum(self.impact, np.diff(self.starts).max())
        self.first_id = RangeMaximum(-self.ids, len(ids))

    def _bounds(self, start: np.ndarray, end: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the largest impacts of each interval, and the document with the largest one."""
        filled = start < end
        at = np.zeros(start.shape, np.int64)
        at[filled] = self.largest(start[filled], end[filled])
        values = np.where(filled, self.impact[at] * times, 0)
        return values.sum(1), self.doc[at[np.arange(len(at)), values.argmax(1)]]

    def search(self, terms: np.ndarray, times: np.ndarray, best: Best) -> None:
        """Improve ``best`` by this block's documents for a query that holds each of ``terms`` so many ``times``."""
        held = self.starts[terms] < self.starts[terms + 1]
        terms, times = terms[held], times[held]
        if not len(terms):
            return
        # An interval: its range in every posting list, its range of documents, its bound and where to split it.
        start, end = self.starts[terms][None], self.starts[terms + 1][None]
        span = np.array([[0, len(self.ids)]])
        bound, split = self._bounds(start, end, times)
        width = best.top
        while True:
            may = best.open(bound, self.ids[self.first_id(span[:, 0], span[:, 1])])
            start, end, span, bound, split = start[may], end[may], span[may], bound[may], split[may]
            if not len(bound):
                return
            now = np.zeros(len(bound), bool)
            now[np.argpartition(-bound, width)[:width] if width < len(bound) else slice(None)] = True
            width = min(2 * width, SPLITS)
            doc = split[now]
            at = np.searchsorted(self.keys, terms * len(self.ids) + doc[:, None])
            here = at < end[now]
            here &= self.doc[np.where(here, at, 0)] == doc[:, None]
            best.add((np.where(here, self.impact[np.where(here, at, 0)], 0) * times).sum(1), self.ids[doc])
            new_start, new_end = np.concatenate([start[now], at + here]), np.concatenate([at, end[now]])
            new_span = np.concatenate([np.stack([span[now, 0], doc], 1), np.stack([doc + 1, span[now, 1]], 1)])
            some = (new_start < new_end).any(1)
            new_start, new_end, new_span = new_start[some], new_end[some], new_span[some]
            new_bound, new_split = self._bounds(new_start, new_end, times)
            start, end = np.concatenate([start[~now], new_start]), np.concatenate([end[~now], new_end])
            span, bound = np.concatenate([span[~now], new_span]), np.concatenate([bound[~now], new_bound])
            split = np.concatenate([split[~now], new_split])


def _blocks(batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_words: int) -> Iterator[Block]:
    """Posting lists of an index batch, in blocks of about BLOCK_POSTINGS."""
    ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
    norm = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // n_words for n in batch.column(1).to_pylist()], np.int64)
    held = batch.column(2).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(held)
    term = batch.column(2).flatten().to_numpy().astype(np.int64)
    count = batch.column(3).flatten().to_numpy().astype(np.int64)
    first = 0
    while first < len(ids):
        done = ends[first] - held[first]
        last = max(first + 1, int(np.searchsorted(ends, done + BLOCK_POSTINGS, "right")))
        some = slice(done, ends[last - 1])
        if some.start < some.stop:
            doc = np.repeat(np.arange(last - first), held[first:last])
            impact = weights[term[some]] * (1_000_000_000 * count[some] // (1000 * count[some] + 8 * norm[first:last][doc]))
            yield Block(ids[first:last], term[some], doc, impact, len(weights))
        first = last


def _search_index(index: DataFrame, queries: list[tuple], terms: list[bytes], item_type: T.DataType, top: int) -> DataFrame:
    """The best documents of every task for each query: ``item_id, doc_id, score``."""
    schema = T.StructType([T.StructField("item_id", item_type), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    total = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    holding = np.zeros(len(terms), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per query term
        holding[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    shared = index.sparkSession.sparkContext.broadcast((queries, weights))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [Best(top) for _ in queries]
        for batch in batches:
            for block in _blocks(batch, weights, total.docs, total.words):
                for (_, numbers, times), found in zip(queries, best, strict=True):
                    block.search(numbers, times, found)
        found = [(item, i, score) for (item, _, _), b in zip(queries, best, strict=True)
                 for i, score in zip(b.ids.tolist(), b.scores.tolist(), strict=True) if score > 0]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        ids = [None if i == NO_ID else i for i in columns[1]]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([columns[0], ids, columns[2]], arrow, strict=True)], schema=arrow)

    return index.mapInArrow(run, schema)


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, *, text_col: str = "text", id_col: str = "doc_id",
           query_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The ``top`` documents of each query with a score above 0: ``item_id, rank, doc_id, score``.

    A term that few documents hold weighs more, its repeats in a document count
    less and less, and so do terms of long documents. Terms repeated in a query
    count again. Equal scores are ranked by id, documents without one last.
    Repeated documents are ranked apart. Equal rows of ``queries`` are one query;
    different texts under one item are one query each, ranked together. Null and
    empty texts match nothing.

    Queries with more than QUERY_WORDS words in all are searched for in several
    passes, so what a task holds of them is bounded.
    """
    asked = queries.select(F.col(f"`{item_col}`").alias("item_id"), F.col(f"`{query_col}`").cast("string").alias("text")).distinct()
    asked = stored(asked.where("text IS NOT NULL"), "queries")
    size = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-size // (6 * QUERY_WORDS)))
    found = None
    for number in range(passes):
        some = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).orderBy("item_id", "text").collect()
        counted = [(r.item_id, Counter(words_of(r.text.encode()))) for r in some]
        terms = list(dict.fromkeys(chain.from_iterable(words for _, words in counted)))
        place = dict(zip(terms, range(len(terms)), strict=True))
        numbered = [(item, np.array([place[w] for w in words], np.int64), np.array(list(words.values()), np.int64))
                    for item, words in counted]
        index = stored(index_terms(docs, terms, text_col=text_col, id_col=id_col), "query-terms")
        part = _search_index(index, numbered, terms, asked.schema["item_id"].dataType, top)
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to every benchmark item."""
    return search(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
