"""Find benchmark questions and answers that leaked into documents.

Items and documents are reduced to lower-case words. What counts is a run of
``window`` consecutive words of an item. An Aho-Corasick automaton reads each
document once and looks for short runs taken from the items at such a distance
that every window holds one of them; where one is found, the words on both
sides are compared with the item's. So the automaton has about four words in
seven of the benchmark, where all windows together would have each word ten
times. Matches are mapped back to words and to character offsets of the
original text.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.batches import annotate
from sluice.llm.tables import corpus_table, stored

WINDOW = 10
#: Benchmark words of one automaton, on average where there are several: about 150 bytes of memory each.
MAX_WORDS = 4_000_000
#: Windows that start in one passage of an item; longer items are cut into several passages.
PASSAGE_WINDOWS = 1_000
#: Places compared at once.
COMPARED = 50_000

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def item_passages(benchmark: DataFrame, window: int = WINDOW, *, item_col: str = "item_id",
                  text_col: str = "text") -> DataFrame:
    """One row per distinct ``passage`` of items: its words, their number ``n`` and the sorted ids of its ``items``.

    Every window of an item lies in one of its passages. An item shorter than
    the window is one passage; an item without words has none.
    """
    def start():
        def cut(text):
            words = words_of(text)
            starts = range(0, max(1, len(words) - window + 1), PASSAGE_WINDOWS) if words else ()
            return list({b" ".join(words[a:a + PASSAGE_WINDOWS + window - 1]) for a in starts})
        return lambda texts: [list(map(cut, texts))]

    return (annotate(benchmark, start, "passages array<binary>", text_col=text_col, keep=[item_col])
            .select(F.col(item_col).cast("string").alias("item"), F.explode("passages").alias("passage"))
            .groupBy("passage").agg(F.sort_array(F.collect_set("item")).alias("items"))
            .withColumn("n", F.size(F.split(F.decode("passage", "ISO-8859-1"), " "))))


class PassageFinder:
    """Finds windows of some passages, each given with the ids of its items, in lists of words."""

    def __init__(self, passages: list[tuple[bytes, list[str]]], window: int):
        import ahocorasick

        self.window, self.items = window, [items for _, items in passages]
        seed = max(1, 2 * window // 5)
        self.numbers: dict[bytes, int] = {}
        stream, starts, seeds = [], [], {}
        for passage, _ in passages:
            words = passage.split()
            starts.append(len(stream))
            for at in range(0, max(1, len(words) - seed + 1), window - seed + 1):
                seeds.setdefault(b" ".join(words[at:at + seed]), []).append(len(stream) + at)
            stream.extend(self.numbers.setdefault(word, len(self.numbers)) for word in words)
            stream.extend([-2] * window)
        self.stream = np.array([-2] * window + stream, np.int32)
        self.starts = np.array(starts, np.int64)
        #: Words that must agree around a seed: the window, or all of a shorter passage.
        self.needed = np.minimum(window, np.diff(np.append(self.starts, len(stream))) - window)
        self.places = np.fromiter((at for places in seeds.values() for at in places), np.int64)
        self.first = np.concatenate(([0], np.cumsum([len(places) for places in seeds.values()], dtype=np.int64)))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, words in enumerate(seeds):
            self.automaton.add_word(f" {words.decode('latin-1')} ", number)
        self.automaton.make_automaton()
        self.seed_words = np.fromiter((words.count(b" ") + 1 for words in seeds), np.int64, len(seeds))

    def find(self, words: list[bytes]) -> tuple[np.ndarray, list[str]]:
        """Which words lie in a window that occurs, and the sorted ids of the items that have one."""
        hit, found = np.zeros(len(words), bool), set()
        clean = b" " + b" ".join(words) + b" "
        matches = list(self.automaton.iter(clean.decode("latin-1"))) if words and len(self.automaton) else []
        if not matches:
            return hit, []
        ends, seeds = np.array(matches, np.int64).T
        at = np.searchsorted(np.flatnonzero(np.frombuffer(clean, np.uint8) == 32), ends) - self.seed_words[seeds]
        own = np.full(len(words) + 2 * self.window, -1, np.int32)
        own[self.window:-self.window] = [self.numbers.get(word, -1) for word in words]
        # Each match is compared with all places of its seed; the pairs are numbered through and taken in parts.
        upto = np.cumsum(self.first[seeds + 1] - self.first[seeds])
        cover = np.zeros(len(words) + 1, np.int64)
        for a in range(0, int(upto[-1]), COMPARED):
            pair = np.arange(a, min(a + COMPARED, upto[-1]))
            match = np.searchsorted(upto, pair, "right")
            place = self.places[self.first[seeds[match] + 1] - (upto[match] - pair)]
            here = at[match]
            agree = lambda steps: np.logical_and.accumulate(
                own[(here + self.window)[:, None] + steps] == self.stream[(place + self.window)[:, None] + steps], axis=1).sum(1)
            before, after = agree(-np.arange(1, self.window)), agree(np.arange(self.window))
            passage = np.searchsorted(self.starts, place, "right") - 1
            right = before + after >= self.needed[passage]
            np.add.at(cover, (here - before)[right], 1)
            np.add.at(cover, (here + after)[right], -1)
            found.update(np.unique(passage[right]).tolist())
        return np.cumsum(cover)[:-1] > 0, sorted({item for passage in found for item in self.items[passage]})


def _spans_in_text(text: bytes, hit: np.ndarray) -> list[dict]:
    """Runs of hit words: their numbers, and their character ranges in the original text."""
    at = [m.span() for m in WORD.finditer(text.decode("utf-8", "replace"))]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    return [{"first": a, "last": b, "start": at[a][0], "end": at[b - 1][1]} for a, b in edges.reshape(-1, 2).tolist()]


#: Hit words from number ``first`` up to ``last`` (exclusive), and the same as characters.
_RUN = "struct<first: int, last: int, start: int, end: int>"


def _scan(docs: DataFrame, passages: list[tuple[bytes, list[str]]], window: int, text_col: str,
          keep: list[str] | None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    def start():
        finder = PassageFinder(shared.value, window)

        def scan(text):
            words = words_of(text)
            hit, items = finder.find(words)
            return len(words), int(hit.sum()), items, _spans_in_text(text, hit) if items else []

        return lambda texts: list(zip(*map(scan, texts), strict=True))

    return annotate(docs, start, "n_words long, n_hit long, items array<string>, "
                    f"passages array<{_RUN}>", text_col=text_col, keep=keep)


def _collected(passages: DataFrame) -> list[tuple[bytes, list[str]]]:
    return [(bytes(r.passage), list(r["items"])) for r in passages.select("passage", "items").collect()]


def _united(runs: Column) -> Column:
    """Runs of hit words in order, those that overlap or touch made one."""
    def add(done: Column, run: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"),
                          last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when(last["last"] >= run["first"],
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(run)))

    return F.aggregate(F.array_sort(runs), F.expr(f"cast(array() as array<{_RUN}>)"), add)


def _scan_in_blocks(docs: DataFrame, passages: DataFrame, blocks: int, window: int, text_col: str,
                    keep: list[str] | None) -> DataFrame:
    """The result of one automaton of all passages, from one scan for each block of them.

    Hits are kept by text, so equal texts share them.
    """
    text = F.col(f"`{text_col}`").cast("string")
    keyed = docs.withColumn("__key", F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b")))
    hits = None
    for block in range(blocks):
        some = _collected(passages.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == block))
        some = stored(_scan(keyed, some, window, text_col, ["__key"]).where("n_hit > 0").select("__key", "items", "passages")
                      .dropDuplicates(["__key"]), "benchmark-hits")
        hits = some if hits is None else hits.union(some)
    hits = (hits.groupBy("__key").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("__items"),
                                      _united(F.flatten(F.collect_list("passages"))).alias("__passages")))
    kept = None if keep is None else [*keep, "__key"]
    n_hit = F.aggregate("__passages", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"])
    return (_scan(keyed, [], window, text_col, kept).join(hits, "__key", "left")
            .withColumn("n_hit", F.coalesce(n_hit, F.lit(0))).withColumn("items", F.coalesce("__items", "items"))
            .withColumn("passages", F.coalesce("__passages", "passages")).drop("__key", "__items", "__passages"))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, *, text_col: str = "text",
                        item_col: str = "item_id", keep: list[str] | None = None) -> DataFrame:
    """Append to each document what it shares with the benchmark.

    New columns: ``n_words``; ``n_hit``, the words inside any occurrence of an
    item window; ``items``, the sorted ids (as strings) of items found; and
    ``passages``, their character ranges in the original text, end exclusive.
    Null and empty texts have no words and no hits; an empty benchmark hits
    nothing; repeated items are found under each of their ids.

    An automaton is built in every task, so it holds about MAX_WORDS benchmark
    words at most, which is some 100,000 questions; a benchmark with more of
    them is searched for in blocks.
    """
    passages = stored(item_passages(benchmark, window, item_col=item_col), "benchmark-passages")
    blocks = -(-(passages.agg(F.sum("n")).first()[0] or 0) // MAX_WORDS)
    found = (_scan(docs, _collected(passages), window, text_col, keep) if blocks <= 1
             else _scan_in_blocks(docs, passages, blocks, window, text_col, keep))
    return found.withColumn("passages", F.transform("passages", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, hit words and found items of every document; ``items_sha256`` digests the item ids."""
    found = find_benchmark_text(corpus_table(spark, data_dir, "documents"),
                                corpus_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "passages")
