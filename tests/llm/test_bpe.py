from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farebox.llm.bpe import WordBpe, encode_texts
from tests.llm.rows import documents, prose

ODD = ["", " ", "Σ ΑΣ Σίσυφος don't <|endoftext|> x<|startoftext|>", "a\x1cb\x85c\xa0d \x00\x01", "İstanbul ǅ ﬁ ½ x²",
       "日本語 テキスト é", "👩‍👩‍👧 ok", "x" * 5000, "ab" * 3000 + "!!!???", "it's WE'LL 'Sx 12345 ___", "ŉ ß ẞ ſ ª º"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def both(vocabulary):
    return WordBpe(vocabulary), Tokenizer.from_str(vocabulary)


def test_ids_and_decoded_text_equal_the_library(both):
    bpe, library = both
    texts = [*ODD, *(prose(n, 200) for n in range(20))]
    for text, ids in zip(texts, bpe.encode_all(texts)):
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_any_text(both, text):
    assert both[0].encode(text) == both[1].encode(text, add_special_tokens=False).ids


def test_short_and_long_word_methods_agree(both):
    words = {w for n in range(5) for w in prose(n, 300).replace(".", "").split()} | {"antidisestablishmentarianism"}
    assert all(both[0]._merge_long(word) == ids for word, ids in both[0].merge_words(words))


def test_every_row_is_encoded(spark, vocabulary, both):
    docs = documents(spark, [None, "", "Hello world", "Hello world", prose(1, 50)])
    rows = encode_texts(docs.withColumnRenamed("score", "decoded"), vocabulary).orderBy("doc_id").collect()
    assert [len(r.token_ids) // 4 for r in rows[:4]] == [0, 0, 2, 2]
    assert rows[2].decoded == "hello</w> world</w>" and rows[0].decoded == "" and rows[0].place == "somewhere"
    assert np.frombuffer(rows[4].token_ids, "<u4").tolist() == both[0].encode(prose(1, 50))
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def test_a_task_encodes_a_large_batch_in_small_parts(spark, vocabulary, both, monkeypatch):
    docs = documents(spark, [""]).select("text")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, task, schema: task)
    text = "Hello world " * 50_000
    parts = list(encode_texts(docs, vocabulary)(iter([pa.RecordBatch.from_pydict({"encoded text": [text] * 3})])))
    assert [part.num_rows for part in parts] == [1, 1, 1]
    ids = [np.frombuffer(part.column(0)[0].as_py(), "<u4").tolist() for part in parts]
    assert ids == [both[0].encode(text)] * 3
