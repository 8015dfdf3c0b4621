"""Drop lines that an earlier document already holds.

Every line long enough is known by a digest of its stripped, lower-cased text.
The digests seen so far lie in sorted runs, together with the document that owns
each.  Documents come in batches: a batch is sorted too and merged with the runs,
its digests that no run holds become a run of their own, and every other line
belongs to an earlier document.  When a level has several runs, they are merged into one of
the next level, so their number grows with the logarithm of the batches.

Runs can last: with a folder of one's own, lines of today's documents are compared
with those of all earlier calls.  Adding the same documents again changes nothing.

Defined results: a null text counts as empty, which is one empty line; a line that
repeats within its own document stays there; repeated rows of one identifier
count as one document; a null identifier counts as the smallest.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.places import with_place
from farebox.llm.spread import join_spread
from farebox.session import join_path, new_workspace, setting
from farebox.sinks.bucketed import append_bucketed, read_bucketed
from farebox.sources.paths import list_children, path_exists

MIN_CHARS = 10
BATCHES = 4
RUNS_PER_LEVEL = 3
BLANKS = " \t\n\v\f\r"
NO_ID = -(1 << 63)


def line_key(line: F.Column) -> F.Column:
    """The line without blanks at its ends and with small ASCII letters."""
    bare = F.btrim(line, F.lit(BLANKS))
    # The built-in lower() is faster, and the same where all letters are ASCII.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def line_digests(rows: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``place``, ``id``, line number ``at`` and ``digest`` of all lines long enough."""
    return (rows.select("place", "id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .select("place", "id", "at", line_key(F.col("line")).alias("key"))
            .filter(F.char_length("key") >= min_chars)
            .select("place", "id", "at", F.substring(F.unhex(F.sha2("key", 256)), 1, 16).alias("digest")))


class SortedRuns:
    """The digests of all batches so far and their owners, below one folder.

    A run is a folder named for its level and for the first and last batch in it.
    It counts once it is complete, and then stands for all runs of those batches,
    so a batch or a merge that fails halfway leaves the runs as they were.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def runs(self) -> list[tuple[int, int, int, str]]:
        """Level, first batch, last batch and folder name of each run."""
        complete = [(*map(int, name.split("-")[1:4]), name) for name in list_children(self.spark, self.folder)
                    if name.startswith("run-") and path_exists(self.spark, join_path(self.folder, name, "_SUCCESS"))]
        return sorted(run for run in complete
                      if not any(other[0] > run[0] and other[1] <= run[1] <= other[2] for other in complete))

    def tables(self, level: int | None = None) -> list[DataFrame]:
        return [read_bucketed(self.spark, join_path(self.folder, run[3]), schema="digest binary, owner long")
                for run in self.runs() if level in (None, run[0])]

    def _store(self, rows: DataFrame, level: int, first: int, last: int) -> None:
        append_bucketed(rows, join_path(self.folder, f"run-{level}-{first}-{last}-{uuid.uuid4().hex}"), "digest")

    def compact(self) -> None:
        """Merge the runs of every full level into one run of the next."""
        level = 0
        while any(run[0] >= level for run in self.runs()):
            own = [run for run in self.runs() if run[0] == level]
            if len(own) >= RUNS_PER_LEVEL:
                self._store(reduce(DataFrame.union, self.tables(level)), level + 1,
                            min(run[1] for run in own), max(run[2] for run in own))
            level += 1

    def add(self, batch: DataFrame) -> None:
        """Store the digests of a batch (``digest``, ``owner``) that no run holds."""
        self.compact()
        number = max((run[2] for run in self.runs()), default=-1) + 1
        self._store(reduce(lambda rows, run: rows.join(run, "digest", "left_anti"), self.tables(), batch), 0, number, number)


def shared_digests(spark: SparkSession, lines: DataFrame, runs: SortedRuns, folder: str) -> DataFrame:
    """``digest``, ``owner`` and ``n`` (lines in this batch) of digests that other documents hold too.

    ``lines`` is one batch, which is added to the runs.
    """
    # Copies of a common line are counted where they are before any row moves.
    counts = lines.groupBy("digest").agg(F.min("id").alias("owner"), F.max("id").alias("last"), F.count("*").alias("n"))
    append_bucketed(counts, folder, "digest")
    batch = read_bucketed(spark, folder, schema="digest binary, owner long, last long, n long")
    runs.add(batch.select("digest", "owner"))
    first = batch.withColumnRenamed("owner", "first")
    return reduce(DataFrame.union, [first.join(run, "digest") for run in runs.tables()]).filter(
        "first != owner or last != owner").select("digest", "owner", "n")


def repeated_lines(rows: DataFrame, runs: SortedRuns, min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """``place`` and line number ``at`` of each line that an earlier document holds.

    ``rows`` (``place``, ``id``, ``text``) are cut into batches of rising identifiers.
    """
    spark, folder = rows.sparkSession, new_workspace(rows.sparkSession, "lines")
    bounds = rows.agg(F.percentile_approx("id", [k / batches for k in range(1, batches)], 10_000)).first()[0] or []
    number = sum(((F.col("id") > F.lit(bound)).cast("int") for bound in bounds), F.lit(0))
    line_digests(rows, min_chars).withColumn("batch", number).write.partitionBy("batch").parquet(join_path(folder, "all"))
    lines = spark.read.schema("place struct<file: string, row: long>, id long, at int, digest binary, batch int").parquet(
        join_path(folder, "all"))
    # Runs are sorted, so merging them takes neither a shuffle nor a sort.
    with setting(spark, "spark.sql.legacy.bucketedTableScan.outputOrdering", "true"):
        for batch in range(len(bounds) + 1):
            shared_digests(spark, lines.filter(F.col("batch") == batch), runs, join_path(folder, f"sorted-{batch}")).write.parquet(
                join_path(folder, "shared", f"batch={batch}"))
    shared = spark.read.parquet(join_path(folder, "shared"))
    return join_spread(lines, shared, ["batch", "digest"], by="place").filter("id != owner").select("place", "at")


def without_lines(lines: F.Column, dropped: F.Column) -> F.Column:
    """The lines whose numbers are not among the dropped ones, which are sorted."""
    starts = F.concat(F.array(F.lit(1)), F.transform(dropped, lambda at: at + 2))
    ends = F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start, end - start + 1)))


def drop_repeated_lines(docs: DataFrame, folder: str | None = None, min_chars: int = MIN_CHARS,
                        batches: int = BATCHES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of each row.

    ``folder`` holds the runs of earlier calls, to which these documents are added;
    by default there are none.  Of the documents in one call, the one with the
    smallest identifier keeps a line.
    """
    spark = docs.sparkSession
    rows = with_place(docs).select(
        "place", F.col(id_col).alias("own id"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    repeated = repeated_lines(rows, SortedRuns(spark, folder or new_workspace(spark, "line-runs")), min_chars, batches)
    dropped = repeated.groupBy("place").agg(F.sort_array(F.collect_list("at")).alias("dropped"))
    return (rows.join(dropped, "place", "left")
            .select("own id", "text", "dropped", F.split("text", "\n").alias("lines"))
            .select(F.col("own id").alias("id"), F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text"))
                    .otherwise(F.array_join(without_lines(F.col("lines"), F.col("dropped")), "\n")).alias("text")))
