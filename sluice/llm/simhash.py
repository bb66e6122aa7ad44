"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint holds 64 majority bits over the hashes of a text's word
shingles. Two fingerprints are linked when at most two bits differ. Candidates
come from keys that tolerate errors instead of from comparing all pairs:

* The 64 bits are cut into three segments. With two errors or fewer, at least
  one segment is the same in both fingerprints.
* The next segment may hold up to two errors. The perfect binary Golay code
  assigns each 23-bit word to the one codeword within three bits; the
  codewords of a word and of its 23 neighbours number one or six, and two
  words at most two bits apart always share one of them.

An exact segment with one codeword index of the next segment is a key. Linked
fingerprints share a key, and each candidate pair is then checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.batches import annotate
from sluice.llm.components import component_roots
from sluice.llm.tables import corpus_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: First bit and width of the segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the [23, 12, 7] Golay code.
GOLAY_GENERATOR = 0b110001110101
#: Fingerprints under one key beyond which the third segment's codewords split the key.
CROWDED = 512


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """Majority bits of the shingle hashes as a signed 64-bit integer; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    runs = map(b" ".join, zip(*(words[i:i + n] for i in range(shingle)), strict=True)) if len(words) >= shingle \
        else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(HASH_SEED)), np.uint64, n).astype(">u8")
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
               for i in range(0, n, 65536))
    return int(np.packbits(2 * ones > n).view(">i8")[0])


@cache
def _golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 23 single bits, and the error pattern of up to three bits for each remainder."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_GENERATOR << bit - 11
        return word

    single = np.array([remainder(1 << i) for i in range(23)])
    errors = np.zeros(2048, np.int64)
    for i in range(23):
        for j in range(i, 23):
            for k in range(j, 23):
                bits = {i, j, k}
                errors[np.bitwise_xor.reduce(single[list(bits)])] = sum(1 << b for b in bits)
    return single, errors


def golay_keys(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word, the indices of its codeword and of its neighbours' codewords.

    Rows hold six numbers; a word with a single codeword repeats it. Words at
    most two bits apart share at least one index.
    """
    single, errors = _golay_errors()
    words = words.astype(np.int64)
    syndrome = np.zeros(len(words), np.int64)
    for i in range(23):
        syndrome ^= (words >> i & 1) * single[i]
    near = np.empty((len(words), 24), np.int64)
    near[:, 23] = (words ^ errors[syndrome]) >> 11
    for i in range(23):
        near[:, i] = (words ^ 1 << i ^ errors[syndrome ^ single[i]]) >> 11
    near.sort(axis=1)
    new = np.concatenate([np.ones((len(words), 1), bool), near[:, 1:] != near[:, :-1]], axis=1)
    keys = np.repeat(near[:, :1], 6, axis=1)
    row, column = np.nonzero(new)
    keys[row, (np.cumsum(new, axis=1) - 1)[row, column]] = near[row, column]
    return keys


def _segment(fps: np.ndarray, which: int) -> np.ndarray:
    first, width = SEGMENTS[which % 3]
    return (fps.view(np.uint64) >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)


def _distinct_per_row(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and values of a table, without the values a row repeats from its first column."""
    use = np.ones(keys.shape, bool)
    use[:, 1:] = keys[:, 1:] != keys[:, :1]
    return np.nonzero(use)[0], keys[use]


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fps = batch.column("fp").to_numpy()
        for i in range(3):
            row, code = _distinct_per_row(golay_keys(_segment(fps, i + 1)))
            key = (np.int64(i) << 40) | (_segment(fps, i)[row] << 12) | code
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(fps[row])], names=["key", "fp"])


def _with_finer_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fps, keys = batch.column("fp").to_numpy(), batch.column("key").to_numpy()
        for i in range(3):
            mine = keys >> 40 == i
            row, code = _distinct_per_row(golay_keys(_segment(fps[mine], i + 2)))
            key = (keys[mine][row] << 12 | code) + (1 << 62)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(fps[mine][row])], names=["key", "fp"])


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``u`` < ``v`` of distinct values of ``fp`` that differ in at most ``max_bits`` (2 or fewer) bits.

    A crowded key is split by the codewords of the remaining segment, which
    separates no linked pair.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("Golay keys find fingerprints that differ in up to two bits")
    keys = fingerprints.select("fp").distinct().mapInArrow(_with_keys, "key long, fp long")
    crowded = keys.groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.lit(True).alias("crowded"))
    marked = stored(keys.join(crowded, "key", "left"), "fingerprint-keys")
    keys = marked.where("crowded is null").select("key", "fp").union(
        marked.where("crowded").select("key", "fp").mapInArrow(_with_finer_keys, "key long, fp long"))
    a, b = keys.select("key", F.col("fp").alias("u")), keys.select("key", F.col("fp").alias("v"))
    return (a.join(b, (a.key == b.key) & (F.col("u") < F.col("v"))
                   & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits))
            .select("u", "v").distinct())


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, *,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign each document to its group of near-duplicates.

    Returns one row per input row: the id, ``fingerprint`` (long) and
    ``component_id``, the smallest id reachable over links, its own included.
    Texts without words (null, empty, blank) have fingerprint 0 and are linked
    like any other. Repeated ids stay separate rows. A null id is larger than
    no other: a component of null ids alone has a null ``component_id``.

    Only distinct fingerprints are compared and linked, so a group of exact
    copies costs one fingerprint, however large it is.
    """
    def start():
        return lambda texts: [[fingerprint(text, shingle) for text in texts]]

    prints = stored(annotate(docs, start, "fp long", text_col=text_col, keep=[id_col])
                    .select(F.col(id_col).alias("id"), "fp"), "fingerprints")
    groups = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = component_roots(linked_fingerprints(groups, max_bits))
    rooted = groups.join(roots, groups.fp == roots.u, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = stored(rooted.join(lowest, "root").select("fp", "component_id"), "fingerprint-groups")
    return prints.join(members, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, *,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id.

    Rows are told apart by id and text, so that repeated ids with different
    texts are judged each by its own text, and of equal rows one stays.
    """
    columns = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    marks = F.xxhash64(*columns).alias("__a"), F.hash(*columns).alias("__b")
    keyed = docs.select(F.struct(columns[0].alias("id"), *marks).alias("key"), columns[1].alias("text"))
    first = (near_duplicate_groups(keyed, shingle, max_bits, id_col="key", text_col="text")
             .where(F.col("key").eqNullSafe(F.col("component_id"))).select("key.__a", "key.__b").distinct())
    return (docs.select("*", *marks).join(first, ["__a", "__b"]).dropDuplicates(["__a", "__b"])
            .select(*(F.col(f"`{c}`") for c in docs.columns)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of near-duplicates of every document."""
    groups = near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
