"""Stages of the corpus pipeline on made-up documents with odd values and columns."""

import random

import pytest

import corpus_pipeline
from tidemark.llm import passage_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxic int, _kept int, _cut int, _id int, _size int, _spans int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = prose(60)
    texts = [prose(80) for _ in range(40)] + [None, "", "a � b", f"{prose(50)} {shared}", f"{prose(50)} é�{shared}é {prose(20)}", shared[5:-5]]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", len(t or ""), 1, 2, 3, 4, 5, 6) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_texts_without_repeats_stay_as_they_are(docs):
    before, after = ({r.doc_id: r for r in df.collect()} for df in (docs, passage_dedup.with_first_passages(docs)))
    assert after.keys() == before.keys() - {45}  # nothing is left of a text that is all repeated
    assert [i for i in after if after[i] != before[i]] == [44]
    assert after[44].text.startswith(before[44].text[:300]) and "�" in after[44].text and len(after[44].text) < len(before[44].text) - 300


def test_all_stages_take_odd_rows(spark, sf0001, docs):
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.count() > 0, name
        assert docs.columns == columns or name == "packing"
