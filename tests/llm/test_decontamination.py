from __future__ import annotations

import random

from farebox.llm.decontamination import drop_contaminated, find_passages
from tests.llm.rows import documents, prose


def substituted(words, share, seed):
    draw, words = random.Random(seed), list(words)
    for at in draw.sample(range(len(words)), int(share * len(words))):
        words[at] = f"other{at}"
    return words


def test_passages_are_found_with_up_to_a_fifth_of_words_substituted(spark):
    passages = [prose(900 + n, 15 + n) for n in range(30)]
    host = prose(1, 120).split()
    texts = [" ".join(host[:n] + substituted(p.split(), 0.2, n) + host[n:]) for n, p in enumerate(passages)]
    texts += [" ".join(host), None, "", " ".join(substituted(passages[20].split(), 0.5, 1))]
    items = [*enumerate(passages), (99, None), (98, "too short"), (3, passages[3])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = find_passages(documents(spark, texts), benchmark).collect()
    assert sorted((r.id, r.item, r.first_word) for r in rows) == [(n, n, n) for n in range(30)]
    assert all(0.8 <= r.similarity <= 1 for r in rows)


def test_a_part_of_a_long_passage_is_found(spark):
    passage, host = prose(5, 60).split(), prose(6, 80).split()
    texts = [" ".join(host[:30] + part + host[30:]) for part in (passage[20:45], passage[:12], passage[50:])]
    benchmark = spark.createDataFrame([(1, " ".join(passage))], "item_id int, text string")
    rows = find_passages(documents(spark, texts), benchmark).collect()
    assert [(r.id, r.first_word, r.similarity) for r in rows] == [(0, 10, 1.0)]


def test_contaminated_rows_go(spark):
    passage = "(" + prose(7, 40) + ")"
    docs = documents(spark, [prose(1, 100), prose(2, 50) + "\n" + passage.upper(), passage, None])
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_short_passages_are_found_where_exactly_their_words_stand(spark):
    items = [(1, "Yes!"), (2, "north by north west"), (3, "a b c d e"), (4, "?!"), (5, "")]
    texts = ["well, yes. yes", "north by south west", "go North, by north-west now", "a b c d", "a b c d e f", None]
    rows = find_passages(documents(spark, texts), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r.id, r.item, r.first_word, r.similarity) for r in rows) == [
        (0, 1, 1, 1.0), (0, 1, 2, 1.0), (2, 2, 1, 1.0), (4, 3, 0, 1.0)]


def test_repeated_documents_and_very_long_texts(spark):
    passage = prose(11, 20)
    long_text = prose(12, 40_000) + " " + passage
    docs = documents(spark, [passage, long_text])
    benchmark = spark.createDataFrame([(1, passage)], "item_id int, text string")
    rows = find_passages(docs.union(docs), benchmark).collect()
    assert sorted((r.id, r.first_word) for r in rows) == [(0, 0), (0, 0), (1, 40_000), (1, 40_000)]
