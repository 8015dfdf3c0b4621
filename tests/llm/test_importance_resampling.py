from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from farebox.llm import importance_resampling
from farebox.llm.importance_resampling import resample
from farebox.llm.ranking import with_rank
from tests.llm.rows import documents, prose

TEXTS = [None, "", "...", "Ünï CÖDE été " * 9, "same words " * 15, "same words " * 15, "a-b_c d " * 8,
         *(prose(n, 5 + 3 * n, 40) for n in range(30))]
TARGET = [None, prose(500, 400, 30), "words " * 30]


def features(text, max_words):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, words + [" ".join(pair) for pair in zip(words, words[1:])] * (max_words > 1)


def expected(max_words, buckets):
    def bucket(feature):
        return crc32(feature.encode()) % buckets

    source = Counter(bucket(f) for text in TEXTS for f in features(text, max_words)[1])
    target = Counter(bucket(f) for text in TARGET for f in features(text, max_words)[1])
    gain = [math.floor(1000 * math.log((target[b] + 1) * (source.total() + buckets)
                                       / ((source[b] + 1) * (target.total() + buckets)))) for b in range(buckets)]
    rows = {}
    for number, text in enumerate(TEXTS):
        words, found = features(text, max_words)
        weight = sum(gain[bucket(f)] for f in found) // max(1, len(found))
        share = (int(hashlib.sha256(f"2024:{number}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        rows[number] = (len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))))
    able = sorted((n for n in rows if rows[n][0] >= 20), key=lambda n: (-rows[n][3], n))
    ranks = {n: rank for rank, n in enumerate(able[:len(able) * 30 // 100], 1)}
    return {n: (*row, ranks.get(n)) for n, row in rows.items()}


@pytest.mark.parametrize("max_words", [1, 2])
@pytest.mark.parametrize("head", [0, 7, 50_000])
def test_draws_equal_a_direct_computation_whatever_the_head_holds(spark, monkeypatch, max_words, head):
    monkeypatch.setattr(importance_resampling, "HEAD_FEATURES", head)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    rows = resample(documents(spark, TEXTS), target, percent=30, max_words=max_words, buckets=500).collect()
    assert {r.id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in rows} == expected(max_words, 500)


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = prose(3, 500)
    whole = [list(importance_resampling.features(text, 2))]
    monkeypatch.setattr(importance_resampling, "PIECE_BYTES", 100)
    pieces = list(importance_resampling.features(text, 2))
    assert len(pieces) > 20
    assert Counter(f for part in pieces for f in part) == Counter(f for part in whole[0] for f in part)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs, target = documents(spark, ["word " * 30] * 10), spark.createDataFrame([], "text string")
    twice = docs.union(docs).withColumn("doc_id", F.when(F.col("doc_id") > 4, F.col("doc_id")))
    rows = resample(twice, target, percent=50).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 11)) and len(rows) == 20
    assert resample(docs.limit(0), target).count() == 0


def test_ranks_number_all_rows_also_where_many_are_equal(spark):
    rows = spark.range(2000).select((F.col("id") % 3).alias("key"), F.xxhash64("id").alias("tie"))
    ranked = with_rank(rows.repartition(7), F.desc("key"), F.asc("tie")).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 2001))
    assert [(-r.key, r.tie) for r in ranked] == sorted((-r.key, r.tie) for r in ranked)
