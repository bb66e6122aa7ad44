"""A positional index of program text, extended as snippets arrive, and phrase search in it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.tokens import token_table
from sluice.sources.tables import folder_names
from sluice.streaming.sinks import BATCH_COLUMN, run_to_end

_POSTING = "lexeme string, kind string, snippet_id bigint, pos int"


class PositionalIndex:
    """Where each token stands: a row per token of every snippet, in the order of tokens.

    The places of a token lie together in a file, or in a few if it is frequent, and
    the file format stores them as differences. A search skips all files and row
    groups without its tokens. Each batch of snippets adds files of its own.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def add(self, snippets: DataFrame, batch_id: int) -> None:
        """Index new snippets; a repeated batch replaces itself."""
        order = ["lexeme", "kind", "snippet_id", "pos"]
        (token_table(snippets).select(*order).repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite")
         .option("parquet.writer.version", "PARQUET_2_0").parquet(f"{self.path}/postings/{BATCH_COLUMN}={batch_id}"))

    def follow(self, snippets: DataFrame) -> None:
        """Index all snippets of a stream that are available now and were not before."""
        run_to_end(snippets.writeStream.foreachBatch(self.add).option("checkpointLocation", f"{self.path}/_checkpoint"))

    def postings(self, spark: SparkSession) -> DataFrame:
        if not folder_names(spark, f"{self.path}/postings"):
            return spark.createDataFrame([], _POSTING)
        return spark.read.schema(_POSTING).parquet(f"{self.path}/postings")

    def search(self, spark: SparkSession, phrases: Sequence[str]) -> DataFrame:
        """Snippets that hold a phrase's tokens one after the other: ``phrase, snippet_id, hits, first_pos``.

        Every occurrence counts, also overlapping ones. A phrase without tokens is found nowhere.
        """
        asked = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
        tokens = [tuple(r) for r in token_table(asked, "phrase", "phrase").select("phrase", "pos", "kind", "lexeme").collect()]
        lengths = {}
        for phrase, pos, _, _ in tokens:
            lengths[phrase] = max(pos, lengths.get(phrase, 0))
        wanted = spark.createDataFrame([(*t, lengths[t[0]]) for t in tokens], "phrase string, place int, kind string, lexeme string, length int")
        # Each token says where the phrase would start; it does where all of them agree.
        found = (self.postings(spark).where(F.col("lexeme").isin(sorted({t[3] for t in tokens})))
                 .join(F.broadcast(wanted), ["kind", "lexeme"])
                 .groupBy("phrase", "snippet_id", (F.col("pos") - F.col("place") + 1).alias("start")).agg(
                     F.count("*").alias("tokens"), F.first("length").alias("length")).where("tokens = length"))
        return found.groupBy("phrase", "snippet_id").agg(F.count("*").alias("hits"), F.min("start").alias("first_pos"))
