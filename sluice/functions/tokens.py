"""Token rules for program text.

A scan goes left to right, skipping only space, tab and newline, and at each
point takes the longest of: a two-character operator, ``digits.digits`` (REAL),
``digits`` (NUM), a run of Unicode letters, or else a single character. The
whole scan is one Java regular expression applied by ``regexp_extract_all``;
alternatives are ordered so that the first that matches is also the longest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = r"&&|\|\||==|!=|<=|>=|[0-9]+\.[0-9]+|[0-9]+|\p{L}+|[^ \t\n]"

# Operator lexemes and their token kinds.
OPERATOR_KINDS = {
    "&&": "AND", "||": "OR", "==": "EQ", "!=": "NE", "<=": "LE", ">=": "GE",
    "+": "PLUS", "-": "MINUS", "{": "LEFT_BRACE", "}": "RIGHT_BRACE",
    "&": "AND_OPERATOR", "|": "OR_OPERATOR", "=": "ASSIGN_OPERATOR", "!": "NEGATE_OPERATOR",
    "<": "LESS_OPERATOR", ">": "GREATER_OPERATOR",
}
# Case-sensitive keywords and their kinds.
KEYWORD_KINDS = {"if": "IF", "else": "ELSE"}


def raw_tokens(text: Column) -> Column:
    """Token texts of ``text`` in order; empty for null or empty text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN), 0), F.array().cast("array<string>"))


def token_kind(tok: Column) -> Column:
    ops = F.create_map(*[x for k, v in OPERATOR_KINDS.items() for x in (F.lit(k), F.lit(v))])
    keywords = F.create_map(*[x for k, v in KEYWORD_KINDS.items() for x in (F.lit(k), F.lit(v))])
    return (F.when(tok.rlike(r"^[0-9]+\.[0-9]+\z"), F.lit("REAL"))
            .when(tok.rlike(r"^[0-9]+\z"), F.lit("NUM"))
            .when(keywords[tok].isNotNull(), keywords[tok])
            .when(tok.rlike(r"^\p{L}+\z"), F.lit("ID"))
            .otherwise(F.coalesce(ops[tok], F.lit("UNKNOWN"))))


def token_lexeme(tok: Column) -> Column:
    """Numbers lose leading zeros of their integer part, keeping one digit."""
    return F.when(tok.rlike(r"^[0-9]"), F.regexp_replace(tok, r"^0+(?=[0-9])", "")).otherwise(tok)
