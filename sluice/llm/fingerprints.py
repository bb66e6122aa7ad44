"""Document fingerprints by winnowing.

Every run of GRAM characters is hashed, and of every WINDOW consecutive hashes
the smallest is kept with its position, the rightmost one if several are
equal. Two texts that share a passage of at least GRAM + WINDOW - 1 characters
therefore share a kept hash. A short text has a narrower window, so that it still
keeps about eight hashes; those of the full window are among them, so texts of any
lengths can be compared. Case (of ASCII letters) and white space are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.batches import SLICE_BYTES, annotate
from sluice.llm.tables import corpus_table

GRAM = 16
WINDOW = 32
#: Parts of a text that its window takes at most.
SHORT_TEXT_WINDOWS = 4
#: Documents that one range of ids holds at least, and the largest number of ranges.
RANGE_ROWS, MAX_RANGES = 5_000, 10_000


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) and the positions of their first characters, in text order.

    A text shorter than one gram has grams of the largest power of two that fits; a text without characters has none.
    """
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    at = np.flatnonzero((points > 32) & (points != 160))
    code = points[at].astype(np.uint64)
    if not len(code):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    code += np.uint64(32) * ((code >= 65) & (code <= 90))
    factor, length = 0x100000001B3, 1
    while length < GRAM and len(code) > length:
        code = code[:-length] * np.uint64(factor) + code[length:]
        factor, length = factor * factor % (1 << 64), 2 * length
    code = (code ^ code >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)
    # The lower half counts down, so that the smallest of equal hashes is the rightmost.
    best = code << np.uint64(32) | np.uint64(0xFFFFFFFF) - np.arange(len(code), dtype=np.uint64)
    width = min(WINDOW, max(1, len(best) // SHORT_TEXT_WINDOWS))
    span = 1
    while span < width:
        step = min(span, width - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    kept = best[np.concatenate(([True], best[1:] != best[:-1]))]
    return (kept >> np.uint64(32)).astype(np.uint32), at[(np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))).astype(np.int64)]


def likeness(a: frozenset[int], b: frozenset[int]) -> float:
    """Share of common hashes among all of both texts; 1 if neither has any."""
    return len(a & b) / len(a | b) if a or b else 1.0


def fingerprint_documents(docs: DataFrame, *, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``fingerprint``, the kept hashes with their positions. Null and empty texts have none."""
    def start():
        def work(texts):
            found = (winnow((text or b"").decode("utf-8", "replace")) for text in texts)
            return [[[{"hash": h, "at": p} for h, p in zip(hashes.tolist(), at.tolist(), strict=True)] for hashes, at in found]]
        return work

    return annotate(docs, start, "fingerprint array<struct<hash: long, at: int>>", text_col=text_col, keep=keep)


def _range_number(value: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, looked up in two steps; nulls come last."""
    if not bounds:
        return F.when(value.isNull(), 1).otherwise(0)
    width = math.isqrt(len(bounds) - 1) + 1
    rows = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    count = lambda array: F.size(F.filter(array, lambda bound: bound <= value))
    row = F.greatest(count(F.array(*(F.lit(r[0]) for r in rows))), F.lit(1))
    inner = count(F.element_at(F.array(*(F.array(*map(F.lit, r)) for r in rows)), row))
    return F.when(value.isNull(), len(bounds) + 1).otherwise((row - 1) * width + inner)


def with_following(docs: DataFrame) -> DataFrame:
    """Deal documents (``id``, ``text``) out by ranges of ids, each with the first document of the next range.

    Rows come sorted by id within a range, nulls last and repeated ids by the
    hash of their text. ``guest`` marks the copies that only close a range;
    the last range is closed by the very first document. Texts are shuffled
    once, and ranges hold about equally many documents.
    """
    rows = docs.agg(F.count("*")).first()[0]
    ranges = min(MAX_RANGES, rows // RANGE_ROWS)
    bounds = docs.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)], 10 * ranges + 1000)
                      ).first()[0] if ranges > 1 else None
    bounds = sorted(set(bounds or []))
    placed = docs.withColumn("range", _range_number(F.col("id"), bounds))
    firsts = sorted((r.range, r.first) for r in placed.groupBy("range").agg(F.min("id").alias("first")).collect())
    numbers = [number for number, _ in firsts]
    before = dict(zip(numbers, [*numbers[-1:], *numbers[:-1]], strict=True))
    if not firsts:
        return placed.withColumn("guest", F.lit(False))
    lookup = F.create_map(*(F.lit(x) for number, first in firsts for x in (
        number, F.struct(F.lit(first).cast("long").alias("first"), F.lit(before[number]).alias("before")))))
    mine = F.element_at(lookup, F.col("range"))
    copies = F.when(F.col("id").eqNullSafe(mine["first"]), F.array(
        F.struct(F.col("range").alias("range"), F.lit(False).alias("guest")),
        F.struct(mine["before"].alias("range"), F.lit(True).alias("guest")))).otherwise(F.array(
            F.struct(F.col("range").alias("range"), F.lit(False).alias("guest"))))
    return (placed.select("id", "text", F.explode(copies).alias("copy")).select("id", "text", "copy.*")
            .repartition(F.col("range")).sortWithinPartitions("range", "guest", F.asc_nulls_last("id"), F.xxhash64("text")))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in ("range", "guest", "id", "text")), strict=True)


_EDITED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double, positions array<int>")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with its edited text and with its successor, which is the next row."""
    def read(row):
        text = (row[3] or b"").decode("utf-8", "replace")
        hashes, at = winnow(text)
        return *row[:3], text, hashes, frozenset(hashes.tolist()), at

    def batch(rows):
        names = [column.split()[0] for column in _EDITED.split(", ")]
        kinds = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64(),
                  "array<int>": pa.list_(pa.int32())}[c.split()[1]] for c in _EDITED.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    before, out, size = None, [], 0
    for row in _rows(batches):
        if row[1] and (before is None or before[1]):
            continue  # a range is closed by one guest
        now = read(row)
        if before is not None and not before[1]:
            _, _, doc_id, text, hashes, known, at = before
            cut = len(text) // 4
            edited = text[:len(text) - cut] + now[3][:cut]
            changed = winnow(edited)[0]
            out.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), hashes.astype(">u4").tobytes().hex(),
                        changed.astype(">u4").tobytes().hex(), likeness(known, frozenset(changed.tolist())),
                        likeness(known, now[5]), at))
            size += len(text)
            if size > SLICE_BYTES:
                yield batch(out)
                out, size = [], 0
        before = now
    if out:
        yield batch(out)


def edited_document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints react to an edit: every document against itself with another ending.

    The last quarter of a text is replaced by the beginning of the next
    document. A fingerprint is the hexadecimal form of the kept hashes;
    ``positions`` says where in the text their characters begin.
    """
    docs = corpus_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return (with_following(docs).withColumn("text", F.col("text").cast("binary")).mapInArrow(_compare, _EDITED))
