"""Texts cut for gap filling, against a one-by-one cut in Python."""

import hashlib
import re

import pytest

from sluice.llm.infilling import MARKS, fill_in_middle

TEXTS = ["one line", "one\ntwo\nthree", "ends in a line\nend\n", "\n\n\n", "\n", "", None, "a <S> inside\nb", "cost $1 \\ 2\nü 漢字 😀\r\nx\n",
         "<\nS>\n<P\n<", "same\ntext", "same\ntext", "line\n" * 200_000 + "last"]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in MARKS):
        return len(units), "plain", text, None, None, text
    spm = h[3] % 100 < 50
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", output, len(prefix), len(middle), text


def test_cuts_equal_those_of_a_loop(spark):
    rows = [(i, text, "kept", 5) for i, text in enumerate(TEXTS * 3)] + [(None, "no\nid\nhere", None, None), (1, TEXTS[1], "kept", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra string, N int")
    found = fill_in_middle(docs)
    assert found.columns == ["doc_id", "text", "extra", "n", "form", "output", "prefix_chars", "middle_chars", "restored"]
    got = found.collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars, r.restored) == expected(r.doc_id, r.text)
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0, 50])
def test_a_share_of_texts_stays_plain(spark, share):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'a b c d' AS text")
    forms = [r.form for r in fill_in_middle(docs, unit=r"[^ ]*+ |[^ ]++", share=share, suffix_first=100).collect()]
    assert abs(forms.count("spm") / 2000 - share / 100) < 0.05 and forms.count("psm") == 0
