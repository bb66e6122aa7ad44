"""Batch jobs over program snippets (``snippet_id, body, submitted_at``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import tokens
from sluice.sources.tables import read_table

DEFAULT_LEXEME = "total"


def _snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_snippets")


def text_token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every snippet: position, kind and lexeme."""
    return tokens.token_table(_snippets(spark, data_dir))


def token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens by kind and lexeme: occurrences and number of snippets containing each."""
    return tokens.token_frequency(text_token_table(spark, data_dir))


def token_search(spark: SparkSession, data_dir: str, lexeme: str = DEFAULT_LEXEME) -> DataFrame:
    """Snippets containing identifier ``lexeme``, with hits and first position."""
    return tokens.token_search(_snippets(spark, data_dir), lexeme)


def snippet_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct snippet text once, with its first id and number of copies."""
    return tokens.distinct_texts(_snippets(spark, data_dir))


# Reference statement for DuckDB over the same table.
SNIPPET_DEDUP_DUCKDB = """
SELECT min(snippet_id) AS first_id, count(*) AS copies, CAST(length(body) AS INTEGER) AS body_chars
FROM source_snippets WHERE body IS NOT NULL GROUP BY body
"""
