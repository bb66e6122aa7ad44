"""Token tables over program text, and corpus-wide token statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.tokens import raw_tokens, token_kind, token_lexeme


def token_table(snippets: DataFrame, key: str = "snippet_id", text: str = "body") -> DataFrame:
    """One row per token: ``key, pos`` (from 1), ``kind``, ``lexeme``. Whole texts are scanned."""
    toks = snippets.select(key, F.posexplode(raw_tokens(F.col(text))).alias("p", "tok"))
    return toks.select(key, (F.col("p") + 1).cast("int").alias("pos"),
                       token_kind(F.col("tok")).alias("kind"), token_lexeme(F.col("tok")).alias("lexeme"))


def token_frequency(tokens: DataFrame, key: str = "snippet_id") -> DataFrame:
    """Per ``(kind, lexeme)``: token rows and distinct texts containing it.

    Two aggregates: per text first, which also bounds a very common token to one
    row per text, then per token.
    """
    per_text = tokens.groupBy("kind", "lexeme", key).agg(F.count(F.lit(1)).alias("_n"))
    return per_text.groupBy("kind", "lexeme").agg(
        F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("snippets"))


def token_search(snippets: DataFrame, lexeme: str, key: str = "snippet_id", text: str = "body") -> DataFrame:
    """Texts containing identifier ``lexeme`` as a token, with hit count and first position.

    Texts that do not contain the lexeme as a substring cannot contain the token,
    so they are dropped before tokenizing.
    """
    candidates = snippets.where(F.instr(F.col(text), lexeme) > 0)
    hits = token_table(candidates, key, text).where((F.col("kind") == "ID") & (F.col("lexeme") == F.lit(lexeme)))
    return hits.groupBy(key).agg(F.count(F.lit(1)).alias("hits"), F.min("pos").alias("first_pos"))


def distinct_texts(snippets: DataFrame, key: str = "snippet_id", text: str = "body") -> DataFrame:
    """One row per distinct non-null text: first key, number of copies, length in characters."""
    return (snippets.where(F.col(text).isNotNull()).groupBy(text)
            .agg(F.min(key).alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .select("first_id", "copies", F.char_length(text).cast("int").alias("body_chars")))
