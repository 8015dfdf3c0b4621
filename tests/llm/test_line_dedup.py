from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from farebox.llm.line_dedup import SortedRuns, drop_repeated_lines
from farebox.llm.spread import join_spread
from tests.llm.rows import documents, prose

LINES = ["Shared line here", "shared LINE here  ", "\t\x0b shared line here", "short", "short", "", "ÄÖÜ line äöü", "äöü line äöü",
         " shared line here", "exactly 10", "only nine", *(prose(n, 4) for n in range(12))]


def texts(count: int, seed: int = 1) -> list[str | None]:
    draw = random.Random(seed)
    return [None, "", "\n\n", "Shared line here\n" * 3, *("\n".join(draw.choices(LINES, k=draw.randrange(1, 9))) for _ in range(count))]


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))


def expected(all_texts, min_chars=10):
    owners, result = {}, {}
    for number, text in enumerate(all_texts):
        lines = (text or "").split("\n")
        for line in lines:
            owners.setdefault(key(line), number)
        kept = [line for line in lines if len(key(line)) < min_chars or owners[key(line)] == number]
        result[number] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def found(rows):
    return {r.id: (r.n_lines, r.n_dropped, r.text) for r in rows.collect()}


@pytest.mark.parametrize("batches", [1, 5])
def test_remaining_lines_equal_a_direct_computation(spark, batches):
    many = texts(60)
    assert found(drop_repeated_lines(documents(spark, many), batches=batches)) == expected(many)


def test_later_calls_know_the_lines_of_earlier_ones(spark, tmp_path):
    folder, many = str(tmp_path / "runs"), texts(80)
    got = {}
    for start in range(0, 80, 20):
        docs = documents(spark, many[start:start + 20], first_id=start)
        got |= found(drop_repeated_lines(docs, folder, batches=1))
        assert found(drop_repeated_lines(docs, folder, batches=1)).items() <= got.items()
    want = expected(many)
    assert got == {n: want[n] for n in got} and len(got) == 80
    runs = SortedRuns(spark, folder).runs()
    assert len(runs) < 8 and max(run[0] for run in runs) > 0


def test_a_batch_is_merged_with_sorted_runs_as_they_are_stored(spark, tmp_path):
    runs = SortedRuns(spark, str(tmp_path / "runs"))
    runs.add(spark.range(100).select(F.col("id").cast("string").cast("binary").alias("digest"), F.col("id").alias("owner")))
    run, = runs.tables()
    plan = run.hint("merge").join(run.select("digest"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["the same line\nown line one", "the same line\nown line two"])
    nameless = docs.filter("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long"))
    rows = drop_repeated_lines(docs.union(docs).union(nameless)).collect()
    assert sorted((r.id is not None, r.id, r.text) for r in rows) == [
        (False, None, "the same line\nown line two"), *[(True, 0, "own line one")] * 2, *[(True, 1, "")] * 2]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_frequent_key_is_joined_in_several_tasks(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"))
    entries = rows.groupBy("key").agg(F.count("*").alias("n"))
    joined = join_spread(rows.hint("shuffle_hash"), entries, ["key"], by="id")
    assert joined.count() == 3000
    assert joined.filter("key = 0").select(F.spark_partition_id()).distinct().count() > 1
