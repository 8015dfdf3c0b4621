from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from farebox.llm.interpolated_lm import Counts, context_level, estimates, in_chunks, learn_weights, score_texts
from farebox.llm.places import with_place
from farebox.session import checkpoint_root
from tests.llm.rows import documents, prose


def words_of(text):
    return (text or "").lower().split() + ["\n"]


def test_counts_and_base_scores_equal_direct_ones(spark):
    texts = [prose(n, 60, vocabulary=80) for n in range(60)] + [None, "", "w1 unseen-word", "W1 " * 30_000]
    rows = {r.id: r for r in score_texts(documents(spark, texts)).collect()}
    train = Counter(w for n, t in enumerate(texts) if zlib.crc32(str(n).encode()) % 5 != 1 for w in words_of(t))
    total = sum(train.values())
    for number, text in enumerate(texts):
        row, words = rows[number], words_of(text)
        base = sum(math.log10((train[w] + 0.5) / (total + 0.5 * (len(train) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(train[w] > 0 for w in words), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0 and math.isfinite(row.score)


def test_model_beats_single_words_on_held_out_texts(spark):
    # Made-up texts in which each word is followed by one of two others.
    texts = []
    for n in range(200):
        word, out = n, []
        for step in range(40):
            word = (word * 7 + (n * step) % 2) % 97
            out.append(f"w{word}")
        texts.append(" ".join(out))
    rows = [r for r in score_texts(documents(spark, texts)).collect() if r.fold == 1]
    assert sum(r.score for r in rows) > 0.5 * sum(r.base_score for r in rows)


def test_probabilities_after_a_context_add_up_to_one():
    texts = ["a b a c", "a b b", "c a"]
    counts = Counts(texts, np.array([2, 3, 4]))
    pair, context, word = counts.of_tokens(counts.train)
    tokens, known = 12, 4
    weights = learn_weights(pa.table({"level": pa.array([2], pa.int32()), "pair": [3.0], "word": [1.0], "number": [5]}))
    # After "a": b twice, c once and an end once; nothing else follows it.
    at = {"b": 1, "c": 3, "end": 11}
    by_pair, by_word, equal = estimates(pair, context, word, tokens, known)
    level = weights[context_level(context[[1]])[0]]
    seen = sum(level[0] * by_pair[k] for k in at.values())
    assert math.isclose(seen, level[0]) and math.isclose(level.sum(), 1)
    singles = {int(p): by_word[k] for k, p in enumerate(counts.places[:12])}
    assert math.isclose(sum(singles.values()), 1) and math.isclose(equal * (known + 1), 1)


def test_no_documents(spark):
    assert score_texts(documents(spark, []).limit(0)).count() == 0


def test_long_texts_that_stand_together_are_cut_into_chunks(spark):
    checkpoint_root(spark)
    texts = ["x" * 10] * 300 + ["y" * 900] * 60 + ["x" * 10] * 300
    placed = with_place(documents(spark, texts).coalesce(1).select("doc_id", "text"))
    sizes = [row[1] for row in in_chunks(placed, "text", 100, 1000).selectExpr("chunk", "length(text) as size")
             .groupBy("chunk").sum("size").collect()]
    assert sum(sizes) == sum(map(len, texts)) and max(sizes) <= 2 * 1000 + 900
