from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.llm.spread import join_spread
from farebox.llm.stream_dedup import COPIES_PER_PART, drop_duplicates, duplicate_groups, sha256
from farebox.session import setting
from tests.llm.rows import documents

TEXTS = ["a", "b", "a", None, "", "a ", "A", "b", "a", "long " * 50_000, "long " * 50_000 + "x"]


def weak_digest(text):
    """Puts different texts under one digest."""
    return F.unhex(F.hex(F.length(text) % 2))


def test_groups_equal_grouping_by_text_also_when_digests_collide(spark):
    want = {}
    for number, text in enumerate(TEXTS):
        same = [n for n, other in enumerate(TEXTS) if (other or "") == (text or "")]
        want[number] = (max(same), len(same))
    for digest in (sha256, weak_digest):
        rows = duplicate_groups(documents(spark, TEXTS), digest=digest).collect()
        assert {r.id: (r.keep.id, r.group_size) for r in rows} == want and len(rows) == len(TEXTS)
        assert all((r.place == r.keep.place) == (r.id == r.keep.id) for r in rows)


def test_one_row_stays_of_repeated_rows_and_null_ids(spark):
    docs = documents(spark, ["a", "b"]).union(documents(spark, ["a", "c"]))
    nameless = docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.lit("c"))
    kept = drop_duplicates(docs.union(nameless))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(0, "a"), (1, "b"), (1, "c")]
    assert drop_duplicates(docs.filter("false")).count() == 0


@pytest.mark.parametrize("digest", [sha256, weak_digest])
def test_state_lasts_between_calls_and_counts_a_file_once(spark, tmp_path, digest):
    days = [["a", "b", "b", "c", ""], ["b", "d", "a", None]]
    seen = [text or "" for day in days for text in day]
    for path, texts, first in (("first", days[0], 0), ("second", days[1], 5)):
        documents(spark, texts, first).write.parquet(str(tmp_path / path))
    for path in ("first", "second", "second"):  # the last call repeats the one before
        rows = duplicate_groups(spark.read.parquet(str(tmp_path / path)), digest=digest,
                                state_folder=str(tmp_path / "state")).collect()
    same = {n: [m for m, text in enumerate(seen) if text == seen[n]] for n in range(5, 9)}
    assert {r.id: (r.keep.id, r.group_size) for r in rows} == {n: (max(s), len(s)) for n, s in same.items()}
    assert len(rows) == 4


def test_copies_of_one_text_are_dealt_to_several_tasks(spark):
    rows = spark.range(20_000).select(F.lit(b"x").alias("digest"), F.col("id").alias("place"))
    entries = spark.createDataFrame([(b"x", 20_000), (b"y", 3)], "digest binary, n long")
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        dealt = join_spread(rows, entries, ["digest"], "place", smallest=COPIES_PER_PART)
        sizes = [r[1] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 15_000


def test_all_state_stores_share_a_bounded_memory(spark, monkeypatch):
    sessions, new = [], type(spark).newSession
    monkeypatch.setattr(type(spark), "newSession", lambda self: sessions.append(new(self)) or sessions[-1])
    assert duplicate_groups(documents(spark, ["a", "b", "a"])).count() == 3
    assert [s.conf.get("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "false") for s in sessions] == ["true"]
