"""Document embedding, row transforms, wall-clock conversion, the streaming
JDBC sink and session windows on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

import numpy as np
from pyspark.sql import functions as F

from farebox.functions.time import to_naive_utc
from farebox.operators import retrieval
from farebox.operators.retrieval import embed_documents, top_k_cosine
from farebox.operators.scoring import row_transform


def hashed_embedder(texts):
    """Deterministic bag-of-words embedder for tests (8 dimensions)."""
    out = []
    for t in texts:
        v = np.zeros(8)
        for w in (t or "").split():
            v[int(hashlib.md5(w.encode()).hexdigest(), 16) % 8] += 1.0
        out.append(v)
    return out


def test_embed_chunks_whole_texts_and_retrieves(spark):
    docs = spark.createDataFrame([(1, "red car fast " * 5), (2, "blue sea calm"), (3, "red car")],
                                 "doc_id bigint, text string")
    emb = embed_documents(docs, hashed_embedder, chunk_words=4)
    rows = emb.collect()
    assert sorted((r.doc_id, r.chunk) for r in rows)[:4] == [(1, 0), (1, 1), (1, 2), (1, 3)]
    assert " ".join(r.text for r in sorted(rows, key=lambda r: (r.doc_id, r.chunk)) if r.doc_id == 1) \
        == ("red car fast " * 5).strip()
    store = emb.select(F.monotonically_increasing_id().alias("vec_id"), "embedding")
    question = spark.createDataFrame([(10_000_000_000, [float(x) for x in hashed_embedder(["red car"])[0]])],
                                     "vec_id bigint, embedding array<float>")
    best = top_k_cosine(question, store, 1).first()
    assert best.similarity > 0.99


def test_row_transform(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 4.0)], "id int, x double")
    out = row_transform(df, lambda r: r["x"] == r["x"] and r["x"] is not None,
                        lambda r: {"id": r["id"], "y": r["x"] * 10}, "id int, y double")
    assert sorted(tuple(r) for r in out.collect()) == [(1, 20.0), (3, 40.0)]


def test_to_naive_utc(spark):
    df = spark.sql("select timestamp_ltz'2022-10-01 04:10:41 UTC' as t, 1 as k")
    out = to_naive_utc(df)
    assert dict(out.dtypes)["t"] == "timestamp_ntz"
    assert out.first().t == dt.datetime(2022, 10, 1, 4, 10, 41)


def test_retrieval_leaves_out_unusable_vectors(spark, monkeypatch):
    nan = float("nan")
    store = spark.createDataFrame([(1, [1.0, 0.0]), (2, None), (3, [nan, 1.0]), (4, [0.0, 0.0]), (5, [1.0]),
                                   (6, [None, 1.0]), (7, [1.0, 1.0]), (8, []), (9, [2.0, 0.0])],
                                  "vec_id long, embedding array<float>")
    questions = spark.createDataFrame([(100, [3.0, 0.0]), (101, None), (102, [0.0, 5.0]), (103, [1.0, 2.0, 3.0])],
                                      "vec_id long, embedding array<float>")
    want = [(100, 1, 1), (100, 2, 9), (102, 1, 7), (102, 2, 1)]
    for block in (10_000, 1):  # the number of blocks changes nothing
        monkeypatch.setattr(retrieval, "QUESTIONS_PER_BLOCK", block)
        rows = top_k_cosine(questions, store, 2).collect()
        assert sorted((r.question_id, r["rank"], r.vec_id) for r in rows) == want


def test_check_scalar_and_load_audit(spark, tmp_path):
    from farebox.operators.quality import check_scalar, load_audit

    spark.createDataFrame([(1,), (2,)], "x int").createOrReplaceTempView("audit_src")
    row = check_scalar(spark, "two_rows", "select count(*) from audit_src", 2).first()
    assert row.passed and row.failures == 0
    path = str(tmp_path / "t")
    spark.createDataFrame([(0,)], "x int").write.parquet(path)
    audit = load_audit(spark.table("audit_src"), lambda d: d.write.mode("append").parquet(path),
                       lambda: spark.read.parquet(path).count())
    assert audit == {"rows_before": 1, "rows_sent": 2, "rows_after": 3}


def test_fetch_resources(spark):
    from farebox.sources.api import fetch_resources

    requests = spark.createDataFrame([("ISBN:1",), ("ISBN:2",)], "isbn string")
    out = fetch_resources(spark, requests, lambda r: (200, '{"%s": {"title": "t"}}' % r), column="isbn")
    assert sorted(r.resource for r in out.collect()) == ["ISBN:1", "ISBN:2"]


def test_document_store_covers_whole_texts(spark, small_dir):
    from farebox.plans.documents import document_embeddings

    store = document_embeddings(spark, small_dir, chunk_words=50)
    rebuilt = (store.groupBy("doc_id")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "text"))),
                                             lambda s: s["text"]), " ").alias("joined")))
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "doc_id", F.array_join(F.split(F.trim("text"), r"\s+"), " ").alias("words"))
    mismatches = docs.join(rebuilt, "doc_id", "full_outer").filter(
        ~F.col("words").eqNullSafe(F.col("joined")))
    assert mismatches.count() == 0
    assert store.filter(F.size("embedding") != 64).count() == 0


def test_ensure_table_and_truncate_insert(spark, tmp_path):
    from farebox.sinks.tables import ensure_table, truncate_insert
    from farebox.sources.schemas import struct

    schema = struct("unique_row_id string, filename string, fare_amount double")
    path = str(tmp_path / "target")
    assert ensure_table(spark, path, schema).count() == 0
    assert spark.read.parquet(path).schema.fieldNames() == schema.fieldNames()
    rows = spark.createDataFrame([(1.5, "f1", "k1")], "fare_amount double, filename string, unique_row_id string")
    truncate_insert(rows, path, schema)
    again = spark.createDataFrame([(2.5, "f2", "k2")], "fare_amount double, filename string, unique_row_id string")
    stored = truncate_insert(again, path, schema)
    assert stored.columns == ["unique_row_id", "filename", "fare_amount"]
    assert [tuple(r) for r in stored.collect()] == [("k2", "f2", 2.5)]
    assert ensure_table(spark, path, schema).count() == 1


def test_small_sinks_and_sources(spark, tmp_path):
    import os
    import uuid

    from farebox.sinks.tables import json_sink, sized_write, sql_view
    from farebox.sources.files import external_table, seed_load
    from farebox.sources.schemas import struct

    df = spark.range(100).select(F.col("id").alias("k"), F.lit(None).cast("string").alias("brand"))
    out = str(tmp_path / "sized")
    sized_write(df, out, 4)
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 4

    js = str(tmp_path / "json")
    json_sink(df.limit(1), js)
    text = "".join(open(os.path.join(js, f)).read() for f in os.listdir(js) if f.endswith(".json"))
    assert '"brand":null' in text

    sql_view(df, "small_sink_view")
    assert spark.sql("select count(*) from small_sink_view").first()[0] == 100

    seed = tmp_path / "payment_lookup.csv"
    # A made-up two-row lookup.
    seed.write_text("payment_type_id,payment_type_name\n0,flex_fare\n1,credit_card\n")
    lookup = seed_load(spark, str(seed), struct("payment_type_id int, payment_type_name string"))
    assert sorted(tuple(r) for r in lookup.collect()) == [(0, "flex_fare"), (1, "credit_card")]

    table = external_table(spark, f"ext_{uuid.uuid4().hex[:8]}", out)
    assert table.count() == 100


def test_best_rows_equal_a_full_sort_also_with_ties():
    draw = np.random.default_rng(1)
    scores, ids = draw.integers(0, 6, (90, 7)) / 5, draw.permutation(90)
    best = retrieval.BestRows(7, 4)
    for start in (0, 2, 40, 41):
        stop = {0: 2, 2: 40, 40: 41, 41: 90}[start]
        best.add(ids[start:stop], scores[start:stop])
    want = [(q, ids[r]) for q in range(7) for r in np.lexsort((ids, -scores[:, q]))[:4]]
    assert list(zip(best.questions, best.ids)) == want
