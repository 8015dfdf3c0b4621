"""Text quality scores from document statistics.

Random Fourier features of a few statistics of each text approximate a Gaussian
kernel.  Every partition adds up its part of the normal equations, so a ridge
regression over any number of labelled rows needs one small matrix on the
driver.  An isotonic step, fitted on labelled rows kept apart from the
regression, turns the raw scores into probabilities.

Only the text is an input of a score.  Defined results: a null text is an empty
text and is scored like one; without labelled rows every score is 0.5; labels
that are null or belong to no document are ignored; repeated rows are scored
each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import bounded_batches
from farebox.llm.places import with_place, without
from farebox.session import join_path, new_workspace, ship_package

FEATURES = 256
WIDTH = 2.0  # of the kernel, in standard deviations of the statistics
RIDGE = 1e-3  # per training row
SEED = 7
ROWS_PER_SUM = 50_000  # labelled rows that one task adds up
CALIBRATION_FOLD = 1  # of five

STATISTICS = (
    "words", "word_length", "distinct_words", "top_word", "lines", "distinct_lines",
    "punctuation", "digits", "capitals", "beyond_ascii", "marked_words", "stuttered_words",
)

_KINDS = np.zeros((256, 4))
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum()], 0] = 1
_KINDS[[b for b in range(128) if chr(b).isdigit()], 1] = 1
_KINDS[[b for b in range(128) if chr(b).isupper()], 2] = 1
_KINDS[128:, 3] = 1


def text_statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``; shares lie between 0 and 1."""
    raw = (text or "").encode("utf-8")
    words, lines = raw.split(), raw.split(b"\n")
    count = max(1, len(words))
    counted = Counter(words)
    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KINDS / max(1, len(raw))
    marked = sum(n for word, n in counted.items() if not word[-1:].isalnum() and word[-1] < 128)
    return [np.log1p(len(words)), len(raw) / count, len(counted) / count,
            max(counted.values(), default=0) / count, np.log1p(len(lines) / count),
            len(set(lines)) / len(lines), *kinds, marked / count,
            sum(map(eq, words, words[1:])) / count]


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text of every row by its ``statistics``."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(text_col).alias(text_col), *[c for c in docs.columns if c != text_col])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_batches(batch, 0):
                values = [text_statistics(t) for t in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(values, pa.list_(pa.float64()))],
                                                 names=[*part.schema.names[1:], "statistics"])

    return rows.mapInArrow(measure, rows.drop(text_col).withColumn("statistics", F.array().cast("array<double>")).schema)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


class QualityModel:
    """Kernel scores of statistics, calibrated to probabilities."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        draw = np.random.default_rng(SEED)
        self.mean, self.spread = mean, np.where(spread > 0, spread, 1.0)
        self.directions = draw.normal(0, 1 / WIDTH, (len(mean), FEATURES))
        self.phases = draw.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.knots, self.chances = np.array([0.0]), np.array([0.5])

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(statistics), self.knots, self.chances)

    def calibrate(self, raw: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> None:
        """Isotonic fit to counted rows at increasing raw scores.

        Neighbours whose shares fall are pooled until none do; between the
        pools' mean raw scores, chances are interpolated.
        """
        pools: list[np.ndarray] = []  # rows, positives, sum of raw scores
        for pool in np.stack([counts, positives, raw * counts], axis=1).astype(float):
            while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        rows, good, total = np.array(pools).T
        self.knots, self.chances = total / rows, good / rows


def fit_quality_model(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to ``labels`` (``id``, ``label`` 0 or 1, ``fold``) of documents in ``statistics``."""
    spark = statistics.sparkSession
    path = join_path(new_workspace(spark, "quality"), "labelled")
    statistics.join(labels.filter("label is not null"), "id").select("statistics", "label", "fold").write.parquet(path)
    labelled = spark.read.parquet(path)
    values = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    summary = labelled.agg(F.count("*"), *map(F.avg, values), *map(F.stddev_pop, values)).first()
    size = len(STATISTICS)
    if not summary[0]:
        return QualityModel(np.zeros(size), np.ones(size))
    model = QualityModel(np.array(summary[1:size + 1]), np.array(summary[size + 1:]))
    _fit_weights(model, labelled.filter(F.col("fold") != CALIBRATION_FOLD), 1 + summary[0] // ROWS_PER_SUM)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw_scores(_matrix(batch.column(0)))
            yield pa.RecordBatch.from_pydict({"raw": np.round(np.clip(raw, -1, 2), 3), "label": batch.column(1)})

    held = labelled.filter(F.col("fold") == CALIBRATION_FOLD)
    # Raw scores are rounded to a thousandth, so the driver gets 3,001 rows at most.
    counts = (held.select("statistics", F.col("label").cast("long").alias("label"))
              .mapInArrow(score, "raw double, label long")
              .groupBy("raw").agg(F.sum("label"), F.count("*")).orderBy("raw").collect())
    if counts:
        model.calibrate(*np.array(counts, float).T)
    return model


def _fit_weights(model: QualityModel, training: DataFrame, tasks: int) -> None:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features = model.features(_matrix(batch.column(0)))
            target = batch.column(1).to_numpy(zero_copy_only=False)
            total += features.T @ np.column_stack([features, target])
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    sums = (training.select("statistics", F.col("label").cast("double").alias("label"))
            .repartition(tasks).mapInArrow(add_up, "place long, value double")
            .groupBy("place").agg(F.sum("value")).collect())
    total = np.zeros((FEATURES + 1) * (FEATURES + 2))
    for place, value in sums:
        total[place] = value
    total = total.reshape(FEATURES + 1, -1)
    rows = total[-1, FEATURES]
    if rows:
        model.weights = np.linalg.solve(total[:, :-1] + RIDGE * rows * np.eye(FEATURES + 1), total[:, -1])


def with_scores(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Replace the ``statistics`` of every row by its ``score`` (0 to 1, higher is better)."""
    rows = statistics.select("statistics", *[c for c in statistics.columns if c != "statistics"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(model.scores(_matrix(batch.column(0))))],
                                             names=[*batch.schema.names[1:], "score"])

    return rows.mapInArrow(score, rows.drop("statistics").withColumn("score", F.lit(0.0)).schema)


def fold_of(identifier: F.Column) -> F.Column:
    return F.crc32(identifier.cast("string").cast("binary")) % 5


def training_folds(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Labels with their fold; rows of fold 0 are held out."""
    return labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                         fold_of(F.col(id_col)).alias("fold")).filter("fold != 0")


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality") -> DataFrame:
    """``id``, ``place`` and ``score`` of every row, by a model learned from the
    labels outside fold 0."""
    return _scores(with_place(docs).select(F.col(id_col).alias("id"), "place", F.col(text_col).alias("text")),
                   training_folds(labels, id_col, label_col))


def _scores(rows: DataFrame, labels: DataFrame) -> DataFrame:
    path = join_path(new_workspace(rows.sparkSession, "quality"), "statistics")
    with_statistics(rows).write.parquet(path)
    statistics = rows.sparkSession.read.parquet(path)
    return with_scores(statistics, fit_quality_model(statistics, labels))


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float, id_col: str = "doc_id",
                     text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with their columns as they are."""
    name = "place of the row"
    placed = with_place(docs, name)
    rows = placed.select(F.col(id_col).alias("id"), F.col(name).alias("place"), F.col(text_col).alias("text"))
    return without(placed, name, _scores(rows, training_folds(labels, id_col, label_col)).filter(F.col("score") < least))
