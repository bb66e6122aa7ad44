"""Stages of the corpus pipeline on small tables with odd rows and clashing column names."""

import os
import random

import pytest

import corpus_pipeline
from sluice.llm.bpe import VOCABULARY

COLUMNS = "doc_id long, text string, n_chars long, n_words int, N_Hit int, toxicity string, items string, fp int, `a.b` int"
PASSAGE = "how many of the seven old lamps in the harbour were lit before the ninth bell rang"


def _row(doc_id, text):
    return doc_id, text, len(text or ""), 777, 778, "mine", "own", 5, 6


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Made-up labels (ids from 1000 on, odd ones toxic) and one benchmark item."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1000 + i, 1, i % 2) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _ids(table):
    return sorted((r.doc_id for r in table.collect()), key=str)


def test_toxic_documents_go(spark, data_dir):
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice(["ba", "lo", "mi", "tu", "re"]) for _ in range(3))
    text = lambda bad: " ".join([*(word() for _ in range(30)), *(["grr" + word()] * 2 if bad else [])])
    docs = spark.createDataFrame([_row(1000 + i, text(i % 2)) for i in range(300)] + [
        _row(1, text(1)), _row(2, text(0)), _row(2, None), _row(3, ""), _row(3, "")], COLUMNS)
    kept = corpus_pipeline.remove_toxic(spark, docs, data_dir)
    assert kept.dtypes == docs.dtypes
    rows = [r for r in kept.collect() if r.doc_id < 1000]
    assert sorted(r.doc_id for r in rows) == [2, 2, 3, 3]
    assert {tuple(r)[3:] for r in rows} == {(777, 778, "mine", "own", 5, 6)}
    assert corpus_pipeline.remove_toxic(spark, docs.limit(0), data_dir).count() == 0


def test_documents_with_benchmark_passages_go(spark, data_dir):
    docs = spark.createDataFrame([_row(1, f"Quiz: {PASSAGE.upper()}?"), _row(2, "seven old lamps"), _row(2, "seven old lamps"),
                                  _row(3, None), _row(4, "")], COLUMNS)
    kept = corpus_pipeline.remove_benchmark_text(spark, docs, data_dir)
    assert kept.dtypes == docs.dtypes and _ids(kept) == [2, 2, 3, 4]
    assert {tuple(r)[3:] for r in kept.collect()} == {(777, 778, "mine", "own", 5, 6)}
    assert corpus_pipeline.remove_benchmark_text(spark, docs.limit(0), data_dir).count() == 0


def test_one_of_each_group_of_near_duplicates_stays(spark, data_dir):
    text = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame([_row(7, text), _row(3, text.upper()), _row(3, text.upper()), _row(4, None), _row(5, ""),
                                  _row(6, "quite another text")], COLUMNS)
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, data_dir)
    assert kept.dtypes == docs.dtypes and _ids(kept) == [3, 4, 6]
    assert corpus_pipeline.remove_near_duplicates(spark, docs.limit(0), data_dir).count() == 0


def test_personal_data_is_replaced_and_sizes_follow(spark, data_dir):
    # The address is made up for the test.
    docs = spark.createDataFrame([_row(1, "write to a@mail.example"), _row(1, "write to a@mail.example"), _row(2, "write to us"),
                                  _row(3, None), _row(4, "")], COLUMNS)
    clean = corpus_pipeline.replace_personal_data(spark, docs, data_dir)
    assert clean.dtypes == docs.dtypes
    assert sorted(((r.doc_id, r.text, r.n_chars) for r in clean.collect()), key=str) == [
        (1, "write to [EMAIL]", 16), (1, "write to [EMAIL]", 16), (2, "write to us", 11), (3, None, None), (4, "", 0)]


@pytest.mark.skipif(not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY)), reason="needs TOKENIZER_DIR")
def test_every_document_is_encoded(spark, data_dir):
    docs = spark.createDataFrame([_row(1, "two words"), _row(1, "two words"), _row(2, None), _row(3, "")], COLUMNS)
    coded = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, data_dir).collect()}
    assert coded[1].n_tokens == len(coded[1].ids) > 0 and coded[2].n_tokens == coded[3].n_tokens == 0
    assert all(r.restored for r in coded.values())
