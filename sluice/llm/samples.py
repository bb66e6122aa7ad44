"""Labelled rows for fitting classifiers: which ones may be used, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A fixed share number of a row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, *, id_col: str = "doc_id",
                    text_col: str = "text", allowed: Column | None = None) -> DataFrame:
    """Texts with a 0/1 ``label``, at most ``per_class`` ids of each value.

    Ids are taken in the order of their hash, so the sample is the same for
    the same labels. Of documents with the same id, the first text in order is taken. An id labelled twice counts by its largest label; null ids and
    null labels are left out. Only the sampled ids, whose number is bounded,
    are sent to the tasks that read the documents.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
    if allowed is not None:
        known = known.where(allowed)
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label).cast("int").alias("label"))
    order = [F.xxhash64("id"), F.col("id")]
    chosen = (known.where("label = 1").orderBy(*order).limit(per_class)
              .union(known.where("label = 0").orderBy(*order).limit(per_class)))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text"), F.first("label").alias("label")))
