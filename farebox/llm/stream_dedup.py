"""Exact deduplication with a keyed state that is kept on disk.

Documents pass through a stream that keeps, for every digest of a text, the
identifier and the place of the row to retain and the number of rows seen.  The
state has no expiry and lives in RocksDB files next to the stream's checkpoint.
A digest seen once settles its document at once.  Rows of a digest seen more
often are hits: their full bytes are compared with the retained text, and texts
that only share a digest are told apart by their bytes.

The state can last: calls that name the same state folder continue it, read only
the new rows and tell which of them repeat a text of an earlier call.

Defined results: null counts as an empty text, and all empty texts are equal.
Of equal texts the row with the largest identifier stays; if it is repeated,
the one that stands last in the files.  A null identifier counts as smallest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.places import PLACE, with_place, without
from farebox.llm.spread import join_spread
from farebox.session import join_path, new_workspace
from farebox.sources.paths import path_exists

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small stores would each reserve several MB of disk in advance.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # All stores of an executor share this memory, however many partitions there are.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


COPIES_PER_PART = 1000  # rows of one text that go to a task together, or more


def sha256(text: F.Column) -> F.Column:
    return F.unhex(F.sha2(text, 256))


def digest_state(spark: SparkSession, entries: str, checkpoint: str) -> DataFrame:
    """Run new files of ``entries`` through the state and return all of it.

    Running it again on the same checkpoint adds only files not seen before.
    The result has ``digest``, ``n`` and the retained row as ``keep``.
    """
    session = spark.newSession()
    for key, value in STATE_STORE.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    seen = (session.readStream.schema(spark.read.parquet(entries).schema).parquet(entries)
            .groupBy("digest").agg(F.max(F.struct("id", "place")).alias("keep"), F.count("*").alias("n")))
    (seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    state = spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")
    return state.toDF("digest", "keep", "n")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest=sha256, state_folder: str | None = None) -> DataFrame:
    """One row per document: ``id``, ``place``, ``keep`` (id and place of the row
    that stays), ``group_size`` and ``digest``.

    With a ``state_folder``, ``keep`` and ``group_size`` span all calls that named
    it.  Files seen by an earlier call are not counted again, so a call can be
    repeated after a stop.  Texts of earlier calls are read where they stood, so
    their files must still be there, with the same text column.
    """
    rows = with_place(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), "place")
    return _groups(rows, digest, state_folder, text_col)


def _texts_at(rows: DataFrame, text_col: str) -> DataFrame:
    """Add the ``text`` that stands at each row's place, read from the files named there."""
    files = [row.file for row in rows.select("place.file").distinct().collect()]
    if not files:
        return rows.withColumn("text", F.lit(""))
    texts = rows.sparkSession.read.parquet(*files).select(F.expr(PLACE).alias("place"), F.col(text_col).alias("text"))
    return rows.join(texts, "place").fillna("", ["text"])


def _groups(rows: DataFrame, digest=sha256, state_folder: str | None = None, text_col: str = "text") -> DataFrame:
    spark = rows.sparkSession
    folder = new_workspace(spark, "exact-dedup")
    lasting = state_folder or folder
    entries = join_path(lasting, "entries")
    placed = rows.fillna("", ["text"]).withColumn("digest", digest(F.col("text")))
    new = placed.drop("text")
    if path_exists(spark, entries):
        seen = spark.read.parquet(entries).select("place.file").distinct()
        new = new.join(seen, F.col("place.file") == seen.file, "left_anti")
    new.write.mode("append").parquet(entries)
    state = digest_state(spark, entries, join_path(lasting, "state"))

    once = state.filter("n = 1").select("keep.id", "keep.place", "keep", F.col("n").alias("group_size"), "digest")
    if state_folder:
        own = placed.select("place.file").distinct()
        once = once.join(own, F.col("place.file") == own.file, "left_semi")
    # Hits are stored with their texts, so that the comparison reads no other rows.
    # One text may make up a large share of all rows: its copies go to several tasks.
    (join_spread(placed, state.filter("n > 1"), ["digest"], "place", smallest=COPIES_PER_PART)
     .write.parquet(join_path(folder, "hits")))
    hits = spark.read.parquet(join_path(folder, "hits"))
    retained = hits.filter("place = keep.place").select("digest", "n", "text")
    if state_folder:
        earlier = (hits.select("digest", "n", "keep.place").distinct()
                   .join(retained.select("digest"), "digest", "left_anti"))
        retained = retained.unionByName(_texts_at(earlier, text_col).drop("place"))
    compared = join_spread(hits.drop("n"), retained.withColumnRenamed("text", "kept_text"), ["digest"], "place",
                           smallest=COPIES_PER_PART).select(
        "id", "place", "keep", "n", "digest", (F.col("text") == F.col("kept_text")).alias("equal"))
    shared = compared.filter("not equal").select("digest").distinct().checkpoint()
    if shared.isEmpty():
        return once.union(compared.drop("equal"))
    result = once.union(compared.join(shared, "digest", "left_anti").select("id", "place", "keep", "n", "digest"))
    apart = hits.drop("keep", "n").join(shared, "digest", "left_semi")
    texts = apart.select("id", "place", "text")
    if state_folder:
        others = spark.read.parquet(entries).join(shared, "digest", "left_semi").join(apart, "place", "left_anti")
        texts = texts.unionByName(_texts_at(others.select("id", "place"), text_col))
    groups = texts.groupBy("text").agg(F.max(F.struct("id", "place")).alias("keep"), F.count("*").alias("n"))
    return result.union(apart.join(groups, "text").select("id", "place", "keep", "n", "digest"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns as they are."""
    name = "place of the row"
    placed = with_place(docs, name)
    groups = _groups(placed.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(name).alias("place")))
    return without(placed, name, groups.filter("place != keep.place"))
