from __future__ import annotations

import random

import numpy as np

from farebox.llm.quality_classifier import QualityModel, drop_low_quality, score_documents, text_statistics
from tests.llm.rows import documents, prose


def junk(seed: int, words: int) -> str:
    """Made-up spam: few words, shouted again and again."""
    return " ".join(f"{w.upper()}!!" for w in random.Random(seed).choices(["buy", "now", "cheap"], k=words))


def test_held_out_texts_are_told_apart(spark):
    texts = [prose(n, 40 + n % 90) if n % 3 else junk(n, 30 + n % 70) for n in range(600)]
    docs = documents(spark, [*texts, None, "", "word " * 100_000])
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(600)] + [(5, None), (10**6, 1)], "doc_id long, quality int")
    scores = {r.id: r.score for r in score_documents(docs, labels).collect()}
    assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[n] >= 0.5) == (n % 3 > 0) for n in range(600)]) > 0.98
    kept = drop_low_quality(docs, labels, 0.3)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert len({n for n in range(600) if n % 3} - ids) <= 4 and len(ids & set(range(0, 600, 3))) <= 8


def test_without_labels_every_score_is_a_half(spark):
    docs = documents(spark, ["a", None])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_documents(docs, labels).collect()] == [0.5, 0.5]
    assert score_documents(docs.limit(0), labels).count() == 0


def test_calibration_never_falls():
    model = QualityModel(np.zeros(1), np.ones(1))
    model.calibrate(np.array([0.1, 0.2, 0.3, 0.4]), np.array([1, 0, 3, 4]), np.array([2, 2, 4, 4]))
    assert np.all(np.diff(model.chances) > 0) and model.chances[0] == 0.25 and model.chances[-1] == 1


def test_statistics_of_empty_texts_are_finite():
    assert np.isfinite([text_statistics(t) for t in (None, "", " ", "\n\n")]).all()
