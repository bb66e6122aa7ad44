"""Token table against a character-by-character scanner written independently here."""

import os
import unicodedata

import pytest

from sluice.operators.tokens import token_frequency, token_search, token_table
from sluice.sources.tables import read_table
from tests.reference import data_root

TWO = {"&&": "AND", "||": "OR", "==": "EQ", "!=": "NE", "<=": "LE", ">=": "GE"}
ONE = {"+": "PLUS", "-": "MINUS", "{": "LEFT_BRACE", "}": "RIGHT_BRACE", "&": "AND_OPERATOR", "|": "OR_OPERATOR",
       "=": "ASSIGN_OPERATOR", "!": "NEGATE_OPERATOR", "<": "LESS_OPERATOR", ">": "GREATER_OPERATOR"}


def _is_letter(ch):
    return unicodedata.category(ch).startswith("L")


def scan(text):
    out, i = [], 0
    while text and i < len(text):
        ch = text[i]
        if ch in " \t\n":
            i += 1
            continue
        if text[i:i + 2] in TWO:
            out.append((TWO[text[i:i + 2]], text[i:i + 2]))
            i += 2
        elif "0" <= ch <= "9":
            j = i
            while j < len(text) and "0" <= text[j] <= "9":
                j += 1
            kind = "NUM"
            if j + 1 < len(text) and text[j] == "." and "0" <= text[j + 1] <= "9":
                j += 1
                while j < len(text) and "0" <= text[j] <= "9":
                    j += 1
                kind = "REAL"
            lex = text[i:j]
            whole, dot, frac = lex.partition(".")
            out.append((kind, (whole.lstrip("0") or "0") + dot + frac))
            i = j
        elif _is_letter(ch):
            j = i
            while j < len(text) and _is_letter(text[j]):
                j += 1
            word = text[i:j]
            out.append(({"if": "IF", "else": "ELSE"}.get(word, "ID"), word))
            i = j
        else:
            out.append((ONE.get(ch, "UNKNOWN"), ch))
            i += 1
    return out


def test_examples(spark):
    df = spark.createDataFrame([(1, "else level <= 0.75"), (2, "7 || {flow != 3.50}"), (3, "IF Else a1 007 12.x\r _($")],
                               "snippet_id long, body string")
    got = {}
    for r in token_table(df).orderBy("snippet_id", "pos").collect():
        got.setdefault(r.snippet_id, []).append((r.kind, r.lexeme))
    assert [k for k, _ in got[1]] == ["ELSE", "ID", "LE", "REAL"]
    assert [k for k, _ in got[2]] == ["NUM", "OR", "LEFT_BRACE", "ID", "NE", "REAL", "RIGHT_BRACE"]
    assert got[3] == [("ID", "IF"), ("ID", "Else"), ("ID", "a"), ("NUM", "1"), ("NUM", "7"), ("NUM", "12"),
                      ("UNKNOWN", "."), ("ID", "x"), ("UNKNOWN", "\r"), ("UNKNOWN", " "), ("UNKNOWN", "_"),
                      ("UNKNOWN", "("), ("UNKNOWN", "$")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_corpus_matches_scanner(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    if not os.path.isdir(data_dir):
        pytest.skip("no tables")
    snippets = read_table(spark, data_dir, "source_snippets")
    got = {}
    for r in token_table(snippets).collect():
        got.setdefault(r.snippet_id, {})[r.pos] = (r.kind, r.lexeme)
    for r in snippets.collect():
        want = scan(r.body)
        have = got.get(r.snippet_id, {})
        assert [have[p] for p in sorted(have)] == want, r.snippet_id
        assert sorted(have) == list(range(1, len(want) + 1))


def test_frequency_and_search(spark):
    df = spark.createDataFrame([(1, "total x total"), (2, "totals Total x"), (3, None), (4, "")],
                               "snippet_id long, body string")
    freq = {(r.kind, r.lexeme): (r.occurrences, r.snippets) for r in token_frequency(token_table(df)).collect()}
    assert freq[("ID", "total")] == (2, 1) and freq[("ID", "x")] == (2, 2)
    hits = [(r.snippet_id, r.hits, r.first_pos) for r in token_search(df, "total").collect()]
    assert hits == [(1, 2, 1)]
