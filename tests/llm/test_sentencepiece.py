"""Ids against the reference tokenizer library, and round trips."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from churnlab.llm import sentencepiece as sp


@pytest.fixture(scope="module")
def codecs():
    path = sp.default_model_file()
    return sp.codec(path), SentencePieceProcessor(model_file=path)


def made_up_texts(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("aé  ▁\n日本1<|x\x00\U0001d518thein") for _ in range(rng.randrange(80))) for _ in range(1500)]
    texts += ["", " ", "a" * 500, "  " * 40, "nbsp\xa0here", "x" * 70 + " " + "aaa" * 30]
    rows = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").select("text").collect()
    return texts + [r.text for r in rows if r.text]


def test_ids_and_texts_match_the_library(spark, codecs):
    own, library = codecs
    texts = made_up_texts(spark)
    ids, counts = own.encode(texts)
    start = 0
    for text, count in zip(texts, counts.tolist()):
        found = ids[start:start + count].tolist()
        start += count
        assert found == library.encode(text)
        assert own.decode(found) == library.decode(found)


def test_forgetting_and_small_indexes_change_nothing(spark, codecs, monkeypatch):
    monkeypatch.setattr(sp, "MOST_REMEMBERED", 10)
    monkeypatch.setattr(sp, "INDEXED_CHARS", 50)
    own, library = codecs
    for text in made_up_texts(spark)[:200]:
        assert own.encode([text, None])[0].tolist() == library.encode(text)


def test_table_with_odd_rows(spark):
    rows = [(1, "Hello world", 5), (None, None, 5), (2, "", 5), (1, "Hello world", 5), (3, "a▁b", 5), (4, "x y " * 30000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = sp.tokenized(docs, sp.default_model_file()).collect()
    assert sorted((str(r.doc_id), r.n_tokens > 0, r.restored) for r in got) == [
        ("1", True, True), ("1", True, True), ("2", False, True), ("3", True, False), ("4", True, True), ("None", False, True)]
    assert all(r.n_tokens == len(r.ids) for r in got)
    assert sp.tokenized(docs.limit(0), sp.default_model_file()).count() == 0
