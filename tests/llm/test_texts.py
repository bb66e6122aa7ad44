"""Licenses, personal data, encoding, models and language of single documents."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from sluice.llm import bpe, language, language_model, licenses, privacy, quality, toxicity
from sluice.llm.samples import labelled_sample

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.VOCABULARY)


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, entities string")


def test_license_rules_and_suppression(spark):
    texts = ["This file is licensed under the Apache License, Version 2.0.", "CC-BY or cc/by; All   rights\nreserved.",
             "The MIT License", "no statement here", "", None, "accredited by"]
    rows = sorted(licenses.find_licenses(_docs(spark, texts)).collect(), key=lambda r: r.doc_id)
    assert [[x.label for x in r.licenses] for r in rows] == [["apache"], ["reserved"], ["mit"], [], [], [], []]
    assert rows[0].licenses[0].priority == 1 and rows[0].licenses[0].start == 2
    assert [(p.start, p.label) for p in rows[1].phrases] == [(0, "cc-by"), (3, "cc-by"), (5, "reserved")]
    assert [r.n_words for r in rows] == [11, 8, 3, 3, 0, 0, 2]
    assert len(licenses.signature_rules()) > 200


def test_identifiers_and_short_license_names(spark):
    expected = {
        "SPDX-License-Identifier: MIT": ["mit"], "SPDX-License-Identifier: Apache-2.0": ["apache"],
        "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl"], "SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
        "SPDX-License-Identifier: MPL-2.0": ["mpl"], "SPDX-License-Identifier: (MIT OR Apache-2.0)": ["mit", "apache"],
        "Licensed under GPLv3": ["gpl"], "licensed under the LGPL 2.1": ["lgpl"], "released under Apache 2.0": ["apache"],
        "It is MIT licensed.": ["mit"], '{"license": "ISC"}': ["isc"], "licensed under the MIT License": ["mit"],
        "released under pressure, mit der Zeit": [], "the apache flew over the license office": []}
    found = licenses.find_licenses(_docs(spark, expected)).collect()
    assert {r.text: [x.label for x in r.licenses] for r in found} == expected


def test_phrases_equal_brute_force_also_in_long_texts(spark):
    rnd = random.Random(12)
    parts = ["CC", "by", "general", "Public", "license", "all", "rights", "reserved", "été", "x9"]
    texts = ["".join(rnd.choice(parts) + rnd.choice([" ", "-", ",\n"]) for _ in range(n)) for n in (0, 1, 9, 300, 300, 30_000)]
    for r in licenses.find_licenses(_docs(spark, texts), rules=licenses.signature_rules()[-3:]).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", r.text.lower())
        assert r.n_words == len(words)
        assert sorted((p.start, p.end, p.label) for p in r.phrases) == sorted(
            (i, i + len(phrase), label) for label, phrase in ((k, v.split()) for k, v in licenses.PHRASES.items())
            for i in range(len(words)) if words[i:i + len(phrase)] == phrase)


def test_entities_are_checked_and_placed(spark):
    # Addresses and numbers are made up for the test.
    text = "é a.b@c.example x@y 10.0.0.256 10.0.0.25, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999 +12"
    found = privacy.with_entities(_docs(spark, [text, "", None]).drop("entities")).orderBy("doc_id").collect()
    assert [(e.kind, e.value) for e in found[0].entities] == [
        ("email", "a.b@c.example"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert all(text[e.start:e.end] == e.value for e in found[0].entities)
    assert found[1].entities == found[2].entities == []


def test_words_that_occur_only_beside_an_entity_are_sanitised(spark):
    # A made-up nickname that stands beside one made-up address only.
    texts = [f"note {i} about the weather, written by zorblat m{'' if i else ''}@mail.example on day {i} of the year" for i in range(5)]
    texts += ["the weather by day and year about the note was written on paper"] * 60 + [None, ""]
    docs = _docs(spark, texts)
    clean = privacy.sanitise(docs)
    assert clean.columns == docs.columns and clean.count() == len(texts)
    rows = {r.doc_id: r.text for r in clean.collect()}
    assert all("zorblat" not in rows[i] and "[EMAIL]" in rows[i] and "weather" in rows[i] for i in range(5))
    assert rows[5] == texts[5] and rows[65] is None and rows[66] == ""


def _notes(n):
    return [f"please read note {i} about it before the end of the week and ask again" for i in range(n)]


def test_entities_seen_once_or_twice_are_judged(spark):
    # Made-up nicknames beside a made-up number and address.
    texts = ["please ask zorblat about it: +1 (555) 010-9999 before the end of the week",
             "read this note and ask quixel about it, q@mail.example before the week", "the end: quixel at q@mail.example, ask again"]
    rows = {r.doc_id: r.text for r in privacy.sanitise(_docs(spark, texts + _notes(200))).collect()}
    assert "zorblat" not in rows[0] and "[PHONE]" in rows[0] and "please ask" in rows[0] and "end of the week" in rows[0]
    assert all("quixel" not in rows[i] and "[EMAIL]" in rows[i] and "ask" in rows[i] for i in (1, 2))


def test_copies_do_not_change_what_is_disclosing(spark):
    # A made-up nickname beside a made-up number.
    texts = [f"on day {i} ask zorblat about it: +1 (555) 010-9999 before the end of the week" for i in range(3)] + _notes(60)
    rows = {r.doc_id: r.text for r in privacy.sanitise(_docs(spark, texts * 40)).collect()}
    assert not any("zorblat" in text for text in rows.values())
    assert rows[0] == rows[len(texts)] and "end of the week" in rows[0]


def test_disclosing_words_are_replaced_throughout_a_text(spark):
    # A made-up nickname with digits, at the very start and far from a made-up number.
    far = " please read the note about it before the end of the week and ask again" * 3
    texts = [f"Zorro99: +1 (555) 010-9999{far} zorro99, or ZORRO99", f"+1 (555) 010-9999{far}: Zorro99", "zorro990 about the note"]
    docs = _docs(spark, texts + _notes(200))
    rows = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert "zorro99" not in (rows[0] + rows[1]).lower() and far in rows[0] and far in rows[1] and rows[2] == texts[2]
    found = {r.doc_id: r.terms for r in privacy.find_personal_data(docs).collect()}
    assert [texts[0][t.start:t.end] for t in found[0]] == ["Zorro99", "zorro99", "ZORRO99"]


def test_texts_with_very_many_entities(spark):
    # Made-up users, each named beside a made-up address, as in a log file.
    text = "".join(f"é user{i} logged in as u{i}@mail.example\n" for i in range(5_000))
    docs = _docs(spark, [text, *_notes(200)])
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}[0]
    lines = clean.splitlines()
    assert len(lines) == 5_000 and all("[EMAIL]" in line and "user" not in line and "@" not in line for line in lines)


def test_names_of_two_chinese_characters_are_judged(spark):
    # A made-up name beside a made-up number.
    texts = ["please ask 王芳 about it: +1 (555) 010-9999 before the end of the week", *_notes(200)]
    clean = {r.doc_id: r.text for r in privacy.sanitise(_docs(spark, texts)).collect()}[0]
    assert "王芳" not in clean and "[PHONE]" in clean


def test_entities_equal_brute_force(spark):
    rnd = random.Random(13)
    parts = ["a", "b@", "c.", "@d", "é", " ", ", ", "1", "255.", "10.0.", "4111 1111 1111 1111", "+1 555", "-010-", "9999", "(0)"]
    texts = ["".join(rnd.choice(parts) for _ in range(n)) for n in [*range(3, 60), 400, 4000] for _ in range(4)]

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(part) <= 255 for part in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 10 <= len(d) <= 15)}
    for r in privacy.with_entities(_docs(spark, texts).drop("entities")).collect():
        expected = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, valid)) in enumerate(kinds.items())
                    for m in re.finditer(pattern, r.text) if valid(m[0], re.sub("[^0-9]", "", m[0]))]
        assert [(e.start, e.rank, e.end, e.kind) for e in r.entities] == sorted(expected)


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs TOKENIZER_DIR")
def test_encoding_equals_the_library_and_decodes_back(spark):
    from tokenizers import Tokenizer

    rnd = random.Random(4)
    texts = ["", None, "it's  two\n\n spaces <|endoftext|>!", "a\x1cb\u0085c", *(
        "".join(chr(rnd.choice([32, 39, *range(65, 123), *range(0xC0, 0x250), *range(0x1F300, 0x1F400)])) for _ in range(80))
        for _ in range(40))]
    library = Tokenizer.from_file(VOCABULARY)
    for r in bpe.encode_documents(_docs(spark, texts), VOCABULARY).collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_sample_takes_each_labelled_id_once(spark):
    docs = _docs(spark, ["a", "b", "c", None])
    labels = spark.createDataFrame([(0, 1), (0, 0), (1, 0), (2, None), (None, 1), (3, 0)], "doc_id long, toxic int")
    assert {(r.id, r.label) for r in labelled_sample(docs, labels, "toxic", 5).collect()} == {(0, 1), (1, 0), (3, 0)}
    assert labelled_sample(docs, labels, "toxic", 1).count() == 2
    repeated = labelled_sample(docs.union(docs).union(docs.selectExpr("doc_id", "'z' AS text", *docs.columns[2:])), labels, "toxic", 5)
    assert sorted((r.id, r.text) for r in repeated.collect()) == [(0, "a"), (1, "b"), (3, "z")]


def test_toxicity_learns_word_parts(spark):
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice(["ba", "lo", "mi", "tu", "re"]) for _ in range(3))
    text = lambda bad: " ".join([*(word() for _ in range(30)), *(["grr" + word()] if bad else [])])
    rows = [(i, text(i % 2), i % 2) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "id long, text string, label int"))
    scores = model.score([text(i % 2).encode() for i in range(100)] + [None, b""])
    assert sum((s >= 0.5) == i % 2 for i, s in enumerate(scores[:100])) >= 95
    assert scores[100] == scores[101]
    assert toxicity.fit_toxicity(spark.createDataFrame(rows[:1], "id long, text string, label int")).score([b"a"])[0] < 1e-9


def test_quality_learns_form():
    rnd = random.Random(8)
    good = lambda: " ".join(rnd.choice("one two three four five six seven".split()) for _ in range(40)).encode()
    bad = lambda: b" ".join([b"&&&", good()[:9]] * 20)
    texts = [(bad, good)[i % 2]() for i in range(600)]
    x = quality._measure_rows(texts)
    import numpy as np

    model = quality.fit_additive(x, np.arange(600) % 2)
    scores = model.score(quality._measure_rows([bad(), good(), b"", None]))
    assert scores[0] < 0.2 and scores[1] > 0.8 and scores[2] == scores[3]
    assert quality.fit_additive(x[:0], np.arange(0)).score(x[:2]).tolist() == [0.5, 0.5]


def test_language_of_switching_text(spark):
    # Made-up syllables stand for two languages.
    rnd = random.Random(9)
    word = lambda parts: "".join(rnd.choice(parts) for _ in range(3)).encode()
    parts = {"aa": ["ka", "to", "ri"], "bb": ["esh", "ulm", "ond"]}
    model = language.fit_language([(name, [word(p) for _ in range(40)]) for name, p in parts.items() for _ in range(60)])
    text = b" ".join([word(parts["aa"]) for _ in range(30)] + [word(parts["bb"]) for _ in range(10)])
    _, probability = model.word_languages([text])
    assert (probability[:28, 0] > 0.5).all() and (probability[32:, 1] > 0.5).all()
    names, scores = model.predict([text, None, b"12 !?", "。".encode()])
    assert names == ["aa", "und", "und", "und"] and 0.6 < scores[0] < 0.9 and scores[1] == 0
    assert language.fit_language([]).predict([b"word"])[0] == ["und"]


def test_rare_languages_are_learned(spark):
    rows = [(i, "esh ulm ond" if i % 500 == 7 else "ka to ri", "bb" if i % 500 == 7 else "aa") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = Counter(r.language for r in language.sampled_documents(docs, 20).collect())
    assert sample["aa"] + sample["bb"] == 20 and sample["bb"] >= 3
    assert language.language_model(docs, 20).predict([b"ulm esh", b"ri ka"])[0] == ["bb", "aa"]


def test_language_model_scores_equal_word_counts_and_improve_on_them(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARED_WORDS", 20)
    rnd = random.Random(10)
    texts = [" ".join(f"{w} {w}s" for w in (rnd.choice("red blue green".split()) + str(rnd.randrange(9)) for _ in range(60)))
             for _ in range(80)]
    docs = _docs(spark, texts + [None, "", "unseen Words"])
    model, counts = language_model.fit_language_model(docs.where("doc_id < 60"))
    known = Counter(w for t in texts[:60] for w in [*t.split(), "\n"])
    total, size = sum(known.values()), len(known)
    rows = {r.doc_id: r for r in language_model.score_language(docs, model, counts).collect()}
    for i, text in enumerate(texts + ["", "", "unseen words"]):
        words = [*text.split(), "\n"]
        assert rows[i].n_tokens == len(words) and rows[i].n_known == sum(w in known for w in words)
        assert math.isclose(rows[i].unigram_score, sum(math.log10((known[w] + 1) / (total + size + 1)) for w in words))
    features = np.random.default_rng(1).integers(0, len(model.weights), (3, 50))
    assert np.allclose(language_model._class_probability(model.weights, model.bias(), features).sum(1), 1)
    held_out = [rows[i] for i in range(60, 80)]
    assert sum(r.score for r in held_out) > sum(r.unigram_score for r in held_out)
    empty = language_model.fit_language_model(docs.limit(0))
    assert language_model.score_language(docs, *empty).where("score < 0").count() == len(texts) + 3
