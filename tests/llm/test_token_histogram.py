from __future__ import annotations

import os

from farebox.llm.token_histogram import encoded_lengths, length_histogram
from tests.llm.rows import documents


def test_totals_for_every_limit_equal_direct_sums(spark):
    lengths = [0, 0, 1, 5, 5, 5, 1023, 1024, 1025, 5000, 70000]
    rows = length_histogram(spark.createDataFrame([(n,) for n in lengths], "length long")).collect()
    assert sorted(r.length for r in rows) == sorted(set(lengths))
    for row in rows:
        assert row.documents == lengths.count(row.length) and row.tokens == row.length * row.documents
        assert row.documents_within == sum(n <= row.length for n in lengths)
        assert row.share_within == row.documents_within / len(lengths)
        assert row.truncated_tokens == sum(min(n, row.length) for n in lengths)


def test_lengths_of_texts(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    docs = documents(spark, [None, "", "Hello world", "Hello world", "<|endoftext|>"])
    assert sorted(r.length for r in encoded_lengths(docs, ranks).collect())[:4] == [0, 0, 2, 2]
    assert length_histogram(encoded_lengths(docs.limit(0), ranks)).count() == 0
