"""A quality classifier over document statistics: kernel ridge regression with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size linear model. Its
normal equations are sums over the examples, so each partition aggregates locally and only small matrices are merged.
Keeping the sums per fold gives a cross-validated penalty and out-of-fold calibration scores without another training pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.arrays import (
    Lists,
    TextBuffer,
    mark_run_starts,
    concat_ranges,
    split_batches_by_bytes,
)
from hirelens.llm.corpus import prepare_documents
from hirelens.sources import materialize

NUM_FOURIER_FREQUENCIES = 192
SEED = 2007

# Overall kernel bandwidth in standard deviations, and lower bounds on each statistic's deviation and relevance.
BANDWIDTH = 1.0
MIN_DEVIATION = 1e-3
MIN_RELEVANCE = 0.01

FOLDS = 5
RIDGE_PENALTIES = (0.003, 0.01, 0.03, 0.1, 0.3, 1.0, 3.0)
EXAMPLES_PER_TASK = 20_000
SUMS_PER_TASK = 4

# For calibration, ridge scores are grouped into bins of this width after being clipped to this range.
CALIBRATION_STEP = 1 / 512
CALIBRATION_RANGE = (-1.0, 2.0)

# Weight of the raw ridge score in the final score. It preserves the ranking where the calibration curve is flat.
TIE_BREAK = 1e-4

# UTF-8 byte classes. A non-ASCII character is counted by its leading byte.
BYTE_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_feeds": b"\n",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "upper_case_share",
    "digit_share",
    "stop_share",
    "exclamation_share",
    "symbol_share",
    "beyond_ascii_share",
    "one_byte_word_share",
    "short_word_share",
    "long_word_share",
    "word_variety",
    "stutter_share",
    "repeated_trigram_share",
)


@dataclass(frozen=True)
class FeatureMap:
    """Random Fourier features of standardised statistics, followed by an intercept term."""

    means: np.ndarray
    directions: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        phases = (
            statistics.flatten().to_numpy().reshape(-1, len(self.means)) - self.means
        ) @ self.directions
        fourier_features = np.hstack([np.cos(phases), np.sin(phases)]) / math.sqrt(
            phases.shape[1]
        )
        return np.column_stack([fourier_features, np.ones(len(fourier_features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` for the ``features``, and the calibration curve defined by ``knots`` and ``probabilities``."""

    features: FeatureMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray


def compute_document_statistics(rows: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of each ``doc_id`` and its ``statistics``, ordered as in :data:`STATISTICS`.

    Statistics depend only on the document's full text, and are all 0 for an empty text. Other edge cases are handled
    as in :func:`~hirelens.llm.corpus.prepare_documents`.
    """

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            stats = _compute_text_statistics(TextBuffer.of(batch["text"]))
            values = (
                np.column_stack([stats[name] for name in STATISTICS])
                .astype(np.float32)
                .ravel()
            )
            offsets = np.arange(0, len(values) + 1, len(STATISTICS), np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "statistics": pa.ListArray.from_arrays(offsets, values),
                }
            )

    return materialize(
        prepare_documents(rows).mapInArrow(
            compute_statistics, "doc_id bigint, statistics array<float>"
        )
    )


def train_quality_model(
    statistics: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> QualityModel:
    """Train on every document in ``statistics`` whose ``doc_id`` has a ``label_col`` of 0 or 1 in ``labels``.

    Other labels and nulls are ignored, and multiple labels for a document are averaged. If all training labels are
    equal, the model predicts that score for every document. With no labels, it predicts 0.5.
    """
    targets = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("target"))
    )
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS))
    examples = materialize(statistics.join(targets, "doc_id").withColumn("fold", fold))
    num_examples = examples.count()
    feature_map = _fit_feature_map(examples)
    if not num_examples:
        return QualityModel(
            feature_map,
            np.zeros(2 * NUM_FOURIER_FREQUENCIES + 1),
            np.zeros(1),
            np.full(1, 0.5),
        )

    fold_grams = _build_normal_equations(
        examples, feature_map, math.ceil(num_examples / EXAMPLES_PER_TASK)
    )
    total_gram = fold_grams.sum(axis=0)

    def compute_cv_error(penalty: float) -> float:
        residual_coefs = (
            np.append(_solve_ridge(total_gram - gram, penalty), -1)
            for gram in fold_grams
        )
        return sum(
            coefs @ gram @ coefs
            for coefs, gram in zip(residual_coefs, fold_grams, strict=True)
        )

    penalty = min(RIDGE_PENALTIES, key=compute_cv_error)
    cv_weights = np.array(
        [_solve_ridge(total_gram - gram, penalty) for gram in fold_grams]
    )
    return QualityModel(
        feature_map,
        _solve_ridge(total_gram, penalty),
        *_fit_calibration(examples, feature_map, cv_weights),
    )


def predict_quality_scores(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return each ``doc_id`` with its ``score``: the calibrated probability, from 0 to 1, that its label is 1."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_rows(batches):
            ridge_scores = model.features(batch["statistics"]) @ model.weights
            calibrated = np.interp(ridge_scores, model.knots, model.probabilities)
            scores = (1 - TIE_BREAK) * calibrated + TIE_BREAK * np.interp(
                ridge_scores, CALIBRATION_RANGE, (0, 1)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores.round(9)})

    return statistics.mapInArrow(score_batches, "doc_id bigint, score double")


def fit_isotonic_curve(
    points: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of a non-decreasing least-squares fit, using the pool adjacent violators algorithm.

    ``points`` holds (sum of x, sum of y, count) tuples and must be sorted by x.
    """
    pools: list[np.ndarray] = []
    for point in points:
        pool = np.array(point, float)
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    x_sums, y_sums, counts = np.array(pools).T
    return x_sums / counts, y_sums / counts


def _compute_text_statistics(texts: TextBuffer) -> dict[str, np.ndarray]:
    """Compute all statistics for each text. Ratios are square-root transformed to spread out small values."""
    text_bytes = Lists(
        np.frombuffer(texts.data, np.uint8), np.append(texts.starts, len(texts.data))
    )
    histograms = np.array(
        [np.bincount(byte_values, minlength=256) for byte_values in text_bytes]
    )
    byte_counts = {
        name: histograms[:, list(members)].sum(axis=1)
        for name, members in BYTE_CLASSES.items()
    }
    words = texts.words()
    lengths = texts.word_lengths().values
    trigrams = words.grams(3)

    def sqrt_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.sqrt(numerator / np.maximum(denominator, 1))

    return {
        "log_words": np.log1p(words.sizes),
        "log_word_length": np.log1p(words.sums(lengths) / np.maximum(words.sizes, 1)),
        "log_line_length": np.log1p(words.sizes / (byte_counts["line_feeds"] + 1)),
        "upper_case_share": sqrt_ratio(
            byte_counts["upper"], byte_counts["upper"] + byte_counts["lower"]
        ),
        "digit_share": sqrt_ratio(byte_counts["digits"], texts.lengths),
        "stop_share": sqrt_ratio(byte_counts["stops"], texts.lengths),
        "exclamation_share": sqrt_ratio(byte_counts["exclamations"], texts.lengths),
        "symbol_share": sqrt_ratio(byte_counts["symbols"], texts.lengths),
        "beyond_ascii_share": sqrt_ratio(byte_counts["beyond_ascii"], texts.lengths),
        "one_byte_word_share": sqrt_ratio(words.sums(lengths == 1), words.sizes),
        "short_word_share": sqrt_ratio(
            words.sums((lengths > 1) & (lengths <= 3)), words.sizes
        ),
        "long_word_share": sqrt_ratio(words.sums(lengths >= 20), words.sizes),
        "word_variety": np.log1p(words.distinct().sizes)
        / np.log1p(np.maximum(words.sizes, 1)),
        "stutter_share": sqrt_ratio(
            words.sums(
                ~mark_run_starts(words.values) & (concat_ranges(0, words.sizes) > 0)
            ),
            words.sizes,
        ),
        "repeated_trigram_share": sqrt_ratio(
            trigrams.sizes - trigrams.distinct().sizes, trigrams.sizes
        ),
    }


def _split_batches_by_rows(
    batches: Iterator[pa.RecordBatch], rows: int = 2048
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into at most ``rows`` rows each, since features take far more memory than the input rows."""
    return (
        batch[start : start + rows]
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def _fit_feature_map(examples: DataFrame) -> FeatureMap:
    """Fit a feature map with narrower bandwidths for statistics that correlate with the target.

    Both linear and quadratic correlation count. With equal bandwidths, a document that is an outlier on an irrelevant
    statistic would be far from every training example.
    """
    values = examples.select(
        "target", F.posexplode("statistics").alias("statistic", "value")
    )
    relevance_expr = " + ".join(
        f"zeroifnull(try_divide(pow(covar_pop({term}, target), 2), var_pop({term}) * var_pop(target)))"
        for term in ("value", "pow(value - mean, 2)")
    )
    means = np.zeros(len(STATISTICS))
    for stat_idx, mean in values.groupBy("statistic").avg("value").collect():
        means[stat_idx] = mean
    values = values.withColumn("mean", F.lit(means.tolist())[F.col("statistic")])
    stddevs, relevances = np.ones((2, len(STATISTICS)))
    for stat_idx, *metrics in (
        values.groupBy("statistic")
        .agg(F.stddev_pop("value"), F.expr(relevance_expr))
        .collect()
    ):
        stddevs[stat_idx], relevances[stat_idx] = np.maximum(
            metrics, (MIN_DEVIATION, MIN_RELEVANCE)
        )

    bandwidths = BANDWIDTH * stddevs * np.sqrt(relevances.sum() / relevances)
    directions = np.random.default_rng(SEED).standard_normal(
        (len(STATISTICS), NUM_FOURIER_FREQUENCIES)
    )
    return FeatureMap(means, directions / bandwidths[:, None])


def _build_normal_equations(
    examples: DataFrame, feature_map: FeatureMap, num_tasks: int
) -> np.ndarray:
    """Compute each fold's Gram matrix by tree aggregation, with the target appended as the last feature."""
    size = 2 * feature_map.directions.shape[1] + 2

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size))
        for batch in _split_batches_by_rows(batches):
            design_matrix = np.column_stack(
                [feature_map(batch["statistics"]), batch["target"].to_numpy()]
            )
            for fold, gram in enumerate(sums):
                fold_rows = design_matrix[batch["fold"].to_numpy() == fold]
                gram += fold_rows.T @ fold_rows
        yield pa.record_batch({"sums": [sums.tobytes()]})

    def merge_sums(partials: pa.Table) -> pa.Table:
        return pa.table(
            {
                "sums": [
                    sum(
                        np.frombuffer(partial.as_buffer())
                        for partial in partials["sums"]
                    ).tobytes()
                ]
            }
        )

    sums = examples.repartition(num_tasks).mapInArrow(sum_partition, "sums binary")
    while (num_tasks := math.ceil(num_tasks / SUMS_PER_TASK)) > 1:
        sums = sums.withColumn("group", F.spark_partition_id() % num_tasks).repartition(
            num_tasks, "group"
        )
        sums = sums.groupBy("group").applyInArrow(merge_sums, "sums binary")
    return np.frombuffer(merge_sums(sums.toArrow())["sums"][0].as_buffer()).reshape(
        FOLDS, size, size
    )


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the normal equations for the ridge weights. The intercept is effectively unregularised."""
    penalties = np.append(np.full(len(gram) - 2, penalty), 1e-9)
    return np.linalg.solve(gram[:-1, :-1] + np.diag(penalties), gram[:-1, -1])


def _fit_calibration(
    examples: DataFrame, feature_map: FeatureMap, cv_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve that maps out-of-fold ridge scores to the targets."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_rows(batches):
            ridge_scores = (
                feature_map(batch["statistics"]) * cv_weights[batch["fold"].to_numpy()]
            ).sum(axis=1)
            yield pa.record_batch(
                {
                    "ridge": ridge_scores.clip(*CALIBRATION_RANGE),
                    "target": batch["target"],
                }
            )

    scored = examples.mapInArrow(score_batches, "ridge double, target double")
    score_bin = F.floor(F.col("ridge") / CALIBRATION_STEP)
    bins = (
        scored.groupBy(score_bin)
        .agg(F.sum("ridge"), F.sum("target"), F.count("*"))
        .collect()
    )
    return fit_isotonic_curve([sums for _, *sums in sorted(bins)])
