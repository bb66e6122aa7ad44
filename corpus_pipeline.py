"""Prepare a document corpus for training: from raw texts to token ids.

Toxic documents go, one document of each group of near-duplicates stays,
documents that hold benchmark passages go, personal data is replaced, and what
remains is encoded. Each stage is written to the shared folder and read again
by the next one, so a lost executor costs part of one stage at most.

Null and empty texts are clean documents; as near-duplicates of each other, one
of them stays. Repeated rows are judged alike, and the near-duplicate stage
keeps one of them. Further columns are carried along, whatever their names.
An empty table gives an empty one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.bpe import VOCABULARY, encode_documents
from sluice.llm.decontamination import find_benchmark_text
from sluice.llm.privacy import sanitise
from sluice.llm.simhash import drop_near_duplicates
from sluice.llm.tables import corpus_table, stored
from sluice.llm.toxicity import score_toxicity, toxicity_model


def _filtered(docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge``, given a table and the name of its text column, keeps.

    Columns have numbered names meanwhile, so that none is taken for one that ``judge`` appends.
    """
    names = [f"column_{i}" for i in range(len(docs.columns))]
    return judge(docs.toDF(*names), names[docs.columns.index("text")]).select(*names).toDF(*docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity below one half, and those without text; the model learns from the labelled ones."""
    model = toxicity_model(docs, corpus_table(spark, data_dir, "labels"))
    return _filtered(docs, lambda rows, text: score_toxicity(rows, model, text_col=text).where(
        (F.col("toxicity") < 0.5) | ~F.coalesce(F.col(text).rlike(r"\S"), F.lit(False))))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    benchmark = corpus_table(spark, data_dir, "benchmark")
    return _filtered(docs, lambda rows, text: find_benchmark_text(rows, benchmark, text_col=text).where("n_hit = 0"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced and ``n_chars`` brought up to date."""
    clean = sanitise(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return clean.select(*(F.col(f"`{c}`") for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; ``restored`` says that decoding them gives the text back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    coded = encode_documents(docs, vocabulary, decoded=False, keep=["doc_id"])
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "restored")


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("personal data", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the table ``documents``; returns the last one's rows."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
