"""Near-duplicates, components, decontamination and fingerprints against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sluice.llm import components, decontamination, fingerprints, simhash

DOCS = "doc_id long, text string, extra string, fingerprint string"


def test_words_two_bits_apart_share_a_golay_key():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 23, 5000)
    i, j = rng.integers(0, 23, (2, 5000))
    other = words ^ (1 << i) ^ np.where(i == j, 0, 1 << j)
    a, b = simhash.golay_keys(words), simhash.golay_keys(other)
    assert (a[:, :, None] == b[:, None, :]).any((1, 2)).all()


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "One two\tTHREE four five one two three".lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b"One two\tTHREE four five one two three") % (1 << 64) == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("crowded", [2, 512])
def test_links_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rnd = random.Random(5)
    values = {0, 1, 3, 7}
    for _ in range(60):
        base = rnd.getrandbits(64)
        values |= {base, *(base ^ 1 << rnd.randrange(64) ^ 1 << rnd.randrange(64) for _ in range(4))}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    expected = {(min(a, b), max(a, b)) for a, b in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 2}
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()
    assert {(r.u, r.v) for r in found} == expected and len(found) == len(expected)


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (100, 100), (7, 3)]
    roots = {r.u: r.root for r in components.component_roots(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_near_duplicate_groups_and_representatives(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(9, text, "a", "x"), (4, text.upper(), "b", "x"), (4, text.upper(), "b", "x"), (5, None, "c", None), (6, "", "d", None),
            (7, "something else altogether here", None, None), (None, "a text without an id", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups == {(9, 4), (4, 4), (5, 5), (6, 5), (7, 7), (None, None)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [4, 5, 7, None]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("words_at_once", "windows", "compared"), [(decontamination.MAX_WORDS, 1000, 1000), (15, 2, 3)])
def test_benchmark_hits_equal_brute_force(spark, monkeypatch, words_at_once, windows, compared):
    monkeypatch.setattr(decontamination, "MAX_WORDS", words_at_once)
    monkeypatch.setattr(decontamination, "PASSAGE_WINDOWS", windows)
    monkeypatch.setattr(decontamination, "COMPARED", compared)
    rnd = random.Random(2)
    word = lambda: rnd.choice("alpha beta gamma delta été x9".split())
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([3, 12, 4, 11, 0, 10])] + [(7, None), (1, "short item")]
    texts = [" ".join(word() for _ in range(60)) for _ in range(30)] + [f"Lead, {items[1][1].upper().replace(' ', '--')}!", "", None]

    def words(text):
        return decontamination.WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))

    def expected(text):
        own, hit, found = words(text), set(), set()
        for item, content in items:
            w = words(content)
            n = min(10, len(w))
            for a in range(len(w) - n + 1) if n else []:
                for b in range(len(own) - n + 1):
                    if own[b:b + n] == w[a:a + n]:
                        hit |= {*range(b, b + n)}
                        found.add(str(item))
        return len(own), len(hit), sorted(found)

    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    found = decontamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == expected(r.text)
        assert sum(len(words(r.text[p.start:p.end])) for p in r.passages) == r.n_hit


def test_windows_found_through_seeds_equal_brute_force():
    rnd = random.Random(5)
    for _ in range(300):
        window, letters = rnd.randrange(1, 12), [b"a", b"b", b"\xc3\xa9"][:rnd.randrange(1, 4)]
        some = lambda n: [rnd.choice(letters) for _ in range(n)]
        passages = [some(rnd.randrange(1, 30)) for _ in range(rnd.randrange(4))]
        own = some(rnd.randrange(40))
        hit, found = [False] * len(own), set()
        for number, words in enumerate(passages):
            n = min(window, len(words))
            known = {tuple(words[a:a + n]) for a in range(len(words) - n + 1)}
            for b in range(len(own) - n + 1):
                if tuple(own[b:b + n]) in known:
                    hit[b:b + n] = [True] * n
                    found.add(str(number))
        finder = decontamination.PassageFinder([(b" ".join(words), [str(i)]) for i, words in enumerate(passages)], window)
        got, items = finder.find(own)
        assert (got.tolist(), items) == (hit, sorted(found))


def test_a_benchmark_of_100_000_questions_needs_one_automaton():
    rnd = random.Random(6)
    words = [f"word{i}".encode() for i in range(30_000)]
    questions = [rnd.choices(words, k=37) for _ in range(100_000)]
    assert sum(map(len, questions)) <= decontamination.MAX_WORDS
    finder = decontamination.PassageFinder([(b" ".join(q), [str(i)]) for i, q in enumerate(questions)], 10)
    text = rnd.choices(words, k=500) + questions[777][5:17] + rnd.choices(words, k=500)
    hit, items = finder.find(text)
    assert items == ["777"] and hit.sum() == 12 and hit[500:512].all()
    assert finder.automaton.get_stats()["total_size"] < 150 * decontamination.MAX_WORDS


def test_winnowing_keeps_the_rightmost_minimum_and_finds_shared_passages():
    rnd = random.Random(1)
    text = lambda n: "".join(rnd.choice("abcdefgh") for _ in range(n))
    shared = text(fingerprints.GRAM + fingerprints.WINDOW - 1)
    a, b = (fingerprints.winnow(text(rnd.randrange(300)) + shared + text(rnd.randrange(300)))[0] for _ in range(2))
    assert set(a.tolist()) & set(b.tolist())
    hashes, at = fingerprints.winnow("z" * 200)
    assert len(set(hashes.tolist())) == 1
    assert at.tolist() == list(range(fingerprints.WINDOW - 1, 200 - fingerprints.GRAM + 1))
    assert [len(fingerprints.winnow(t)[0]) for t in ("", " \n", "a", "ab" * (fingerprints.GRAM // 2))] == [0, 0, 1, 1]


def test_kept_hashes_equal_brute_force():
    rnd = random.Random(3)
    for _ in range(200):
        text = "".join(rnd.choice("ab") for _ in range(rnd.randrange(1, 300)))
        size = max(k for k in (1, 2, 4, 8, fingerprints.GRAM) if k <= len(text))
        grams = [fingerprints.winnow(text[i:i + size])[0][0] for i in range(len(text) - size + 1)]
        width = min(fingerprints.WINDOW, max(1, len(grams) // fingerprints.SHORT_TEXT_WINDOWS))
        kept = {max(range(a, a + width), key=lambda i: (-int(grams[i]), i)) for a in range(len(grams) - width + 1)}
        hashes, at = fingerprints.winnow(text)
        assert at.tolist() == sorted(kept)
        assert hashes.tolist() == [grams[i] for i in sorted(kept)]


def test_short_texts_are_like_their_edited_forms_and_unlike_others():
    rnd = random.Random(4)
    text = lambda n: "".join(rnd.choice("abcdefghijklmnop") for _ in range(n))
    like = lambda a, b: fingerprints.likeness(*(frozenset(fingerprints.winnow(t)[0].tolist()) for t in (a, b)))
    for n in range(60, 120):
        own = text(n)
        assert like(own, own[:n - n // 4] + text(n // 4)) > 0
        assert like(own, text(n)) == 0


def test_each_document_meets_its_successor_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 3)
    rows = [(i * i, f"text {i}") for i in range(40)] + [(None, "last"), (49, "text 7 again")]
    for some in (rows, rows[:1], []):
        placed = fingerprints.with_following(spark.createDataFrame(some, "id long, text string"))
        parts = {}
        for r in placed.collect():
            parts.setdefault(r.range, []).append(r)
        order = [parts[k] for k in sorted(parts)]
        ids = [r.id for part in order for r in part if not r.guest]
        assert ids == sorted((i for i, _ in some if i is not None)) + [None] * sum(i is None for i, _ in some)
        for part, following in zip(order, order[1:] + order[:1], strict=True):
            assert next(r.id for r in part if r.guest) == following[0].id
