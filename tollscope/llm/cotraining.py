"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998).

Two classifiers are trained on separate feature views. The content view uses the word sequence and ignores
layout. The metadata view uses the source, language and line lengths and ignores the characters. In each
round, the classifiers take turns pseudo-labelling the unlabelled documents they are confident about, and the
other trains on those. A defect may show in only one view, so a positive pseudo-label needs both to agree.
Both are linear discriminants, which need only sums over the rows: each update is a single pass over the
checkpointed features, and no rows are sampled or collected to the driver.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tollscope.llm.arrays import hash_strings, run_starts, shingle_hashes
from tollscope.llm.calibration import LabelCounts, LogisticModel
from tollscope.llm.corpus import binary_labels, doc_id, make_text_udf, text_or_empty
from tollscope.runtime import checkpoint

WORD_HASH_BUCKETS = 64
# Added to each text's length, so one capital or full stop does not make a very short text look low quality.
SMOOTHING_BYTES = 100
SOURCE_HASH_BUCKETS = 32
LANGUAGE_HASH_BUCKETS = 8
PUNCTUATION = np.frombuffer(string.punctuation.encode(), np.uint8)
# Histogram bin edges in bytes: lines below the first are short, and lines at or above the last are very long.
LINE_LENGTH_BINS = (40, 160, 640, 1280)
CONTENT_SLICE = slice(0, 8 + len(PUNCTUATION) + WORD_HASH_BUCKETS)
METADATA_SLICE = slice(
    CONTENT_SLICE.stop,
    CONTENT_SLICE.stop
    + 7
    + len(LINE_LENGTH_BINS)
    + SOURCE_HASH_BUCKETS
    + LANGUAGE_HASH_BUCKETS,
)
VIEW_SLICES = (CONTENT_SLICE, METADATA_SLICE)
# Regularization added to each feature's variance; all features range from 0 to about 1.
SHRINKAGE = 1e-3
# One-hot value for source and language. Small, so shrinkage stops a few labels from penalizing a whole source.
ORIGIN_FEATURE_SCALE = 0.03
# Labelled documents are split into this many folds, and one is held out for calibration.
CALIBRATION_FOLDS = 3


def quality_scores(
    documents: DataFrame, labels: DataFrame, rounds: int = 3, confidence: float = 0.99
) -> DataFrame:
    """Return each row's ``doc_id``, quality probability ``score``, ``content_score`` and ``metadata_score``.

    ``labels`` has ``doc_id`` and ``quality`` columns. ``confidence`` is the probability threshold for
    pseudo-labelling. A null or missing ``source`` or ``lang`` is treated as an ordinary category, null and
    empty texts are scored from zero counts, and duplicate rows get the same score. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows. Without labels every score is 0.5.
    """
    metadata_cols = [_column_or_empty(documents, name) for name in ("source", "lang")]
    features_udf = make_text_udf(documents.sparkSession, _extract_features, "binary")
    features_df = documents.select(
        doc_id(), features_udf(text_or_empty(), *metadata_cols).alias("features")
    )
    examples_df = checkpoint(
        features_df.join(binary_labels(labels, "quality"), "doc_id", "left")
    )
    is_holdout = F.col("label").isNotNull() & (
        F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_FOLDS)) == 0
    )
    models = co_train(
        examples_df.filter(~is_holdout).select("features", "label"), rounds, confidence
    )

    @F.arrow_udf("content double, metadata double")
    def predict_margins(encoded: pa.Array) -> pa.Array:
        # Log odds become extreme far from the decision boundary, so compress them before calibration.
        margins = [
            np.arcsinh(log_odds)
            for log_odds in _predict_log_odds(models, _decode_feature_matrix(encoded))
        ]
        return pa.StructArray.from_arrays(margins, ["content", "metadata"])

    scored_df = examples_df.select(
        "doc_id", "label", predict_margins("features").alias("of")
    ).select("*", "of.*")
    label_counts = LabelCounts.of(scored_df.filter(is_holdout), "content", "metadata")
    calibrators = [
        label_counts.fit([margin], LogisticModel(0.0, (1.0,)))
        for margin in label_counts.scores
    ]
    calibrated = [
        calibrator.log_odds(margin)
        for calibrator, margin in zip(calibrators, label_counts.scores)
    ]
    ensemble = label_counts.fit(calibrated, LogisticModel(0.0, (0.5, 0.5)))
    views = list(zip(calibrators, ("content", "metadata")))
    return scored_df.select(
        "doc_id",
        ensemble.probability(
            *(calibrator.log_odds(F.col(view)) for calibrator, view in views)
        ).alias("score"),
        *(
            calibrator.probability(F.col(view)).alias(f"{view}_score")
            for calibrator, view in views
        ),
    )


class LinearDiscriminant(NamedTuple):
    """A linear classifier for one view, with the number of pseudo-labels it was trained on."""

    weights: np.ndarray
    bias: float
    pseudo_labels: int


def co_train(df: DataFrame, rounds: int, confidence: float) -> list[LinearDiscriminant]:
    """Train one classifier per view from rows with ``features`` and a nullable ``label``."""
    threshold = math.log(confidence / (1 - confidence))
    labelled_df = df.filter(F.col("label").isNotNull())
    unlabelled_df = df.filter(F.col("label").isNull())
    labelled_moments = [
        _aggregate_moments(labelled_df, view, _true_label_masks) for view in VIEW_SLICES
    ]
    models = [
        _fit_discriminant(moments, np.zeros_like(moments))
        for moments in labelled_moments
    ]
    # The content view is more informative, so it acts as the teacher first.
    for student in [1, 0] * rounds:
        pseudo_moments = _aggregate_moments(
            unlabelled_df,
            VIEW_SLICES[student],
            partial(_pseudo_label_masks, models, student, threshold),
        )
        models[student] = _fit_discriminant(labelled_moments[student], pseudo_moments)
    return models


def _column_or_empty(documents: DataFrame, column: str) -> Column:
    return (
        F.coalesce(F.col(column).cast("string"), F.lit(""))
        if column in documents.columns
        else F.lit("")
    )


def _extract_features(text: bytes, source: bytes, language: bytes) -> bytes:
    line_lengths = np.array([len(line) for line in text.split(b"\n")])
    views = extract_content_features(text.split()), extract_metadata_features(
        line_lengths, source, language
    )
    return np.concatenate(views).astype(np.float16).tobytes()


def extract_content_features(words: list[bytes]) -> np.ndarray:
    """Return lexical diversity, character frequency and hashed bag-of-words features."""
    joined_text = b" ".join(words)
    byte_freqs = np.bincount(np.frombuffer(joined_text, np.uint8), minlength=256) / (
        len(joined_text) + SMOOTHING_BYTES
    )
    word_hashes = hash_strings(joined_text.lower().split())
    num_words = max(len(word_hashes), 1)
    word_counts = np.diff(run_starts(np.sort(word_hashes)), append=len(word_hashes))
    trigram_hashes = np.sort(shingle_hashes(word_hashes, 3))
    lexical_features = [
        len(word_counts) / num_words,
        np.count_nonzero(word_counts == 1) / num_words,
        word_counts.max(initial=0) / num_words,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / num_words,
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]) / num_words,
        byte_freqs[ord(" ")],
        byte_freqs[ord("0") : ord("9") + 1].sum(),
        byte_freqs[ord("A") : ord("Z") + 1].sum(),
    ]
    bucket_counts = np.bincount(
        (word_hashes % WORD_HASH_BUCKETS).astype(np.intp), minlength=WORD_HASH_BUCKETS
    )
    return np.sqrt(
        np.concatenate(
            [lexical_features, byte_freqs[PUNCTUATION], bucket_counts / num_words]
        )
    )


def extract_metadata_features(
    line_lengths: np.ndarray, source: bytes, language: bytes
) -> np.ndarray:
    """Return document size and layout features, plus the hashed one-hot source and language."""
    num_lines = len(line_lengths)
    num_bytes = max(line_lengths.sum(), 1)
    distinct_lengths = np.unique(line_lengths)
    layout_features = [
        math.log1p(num_bytes) / 10,
        math.log1p(num_lines) / 10,
        math.log1p(num_bytes / num_lines) / 10,
        distinct_lengths[-1] / num_bytes,
        1 - len(distinct_lengths) / num_lines,
        (line_lengths.sum() - distinct_lengths.sum()) / num_bytes,
    ]
    bytes_per_bin = np.bincount(
        np.digitize(line_lengths, LINE_LENGTH_BINS),
        line_lengths,
        len(LINE_LENGTH_BINS) + 1,
    )
    origin_features = np.zeros(SOURCE_HASH_BUCKETS + LANGUAGE_HASH_BUCKETS)
    origin_features[xxh3_64_intdigest(source) % SOURCE_HASH_BUCKETS] = (
        ORIGIN_FEATURE_SCALE
    )
    origin_features[
        SOURCE_HASH_BUCKETS + xxh3_64_intdigest(language) % LANGUAGE_HASH_BUCKETS
    ] = ORIGIN_FEATURE_SCALE
    return np.concatenate(
        [np.sqrt(layout_features), np.sqrt(bytes_per_bin / num_bytes), origin_features]
    )


def _decode_feature_matrix(encoded: pa.Array) -> np.ndarray:
    return (
        np.frombuffer(b"".join(encoded.to_pylist()), np.float16)
        .reshape(-1, METADATA_SLICE.stop)
        .astype(float)
    )


def _predict_log_odds(
    models: list[LinearDiscriminant], features: np.ndarray
) -> list[np.ndarray]:
    views = (features[:, view] for view in VIEW_SLICES)
    return [
        (view * model.weights).sum(axis=1) + model.bias
        for model, view in zip(models, views)
    ]


def _true_label_masks(
    batch: pa.RecordBatch, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return batch["label"].to_numpy() == 0, batch["label"].to_numpy() == 1


def _pseudo_label_masks(
    models: list[LinearDiscriminant],
    student: int,
    sure: float,
    batch: pa.RecordBatch,
    features: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    log_odds = _predict_log_odds(models, features)
    return log_odds[1 - student] < -sure, (log_odds[1 - student] > sure) & (
        log_odds[student] > 0
    )


def _aggregate_moments(
    df: DataFrame, view: slice, get_label_masks: Callable[..., tuple]
) -> np.ndarray:
    """Sum the outer products of (is negative, is positive, view features) over rows in either class."""
    dim = view.stop - view.start + 2

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            features = _decode_feature_matrix(batch["features"])
            is_negative, is_positive = get_label_masks(batch, features)
            examples = np.column_stack([is_negative, is_positive, features[:, view]])[
                is_negative | is_positive
            ]
            moments += examples.T @ examples
        yield pa.record_batch({"moments": [moments.ravel()]})

    entries_df = df.mapInArrow(
        compute_partition_moments, "moments array<double>"
    ).select(F.posexplode("moments"))
    totals = (
        entries_df.groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
        .sort_by("pos")["total"]
    )
    return totals.to_numpy().reshape(dim, dim) if len(totals) else np.zeros((dim, dim))


def _fit_discriminant(
    labelled_moments: np.ndarray, pseudo_moments: np.ndarray
) -> LinearDiscriminant:
    """Fit a linear discriminant, capping the total weight of pseudo-labels at that of the true labels."""
    num_pseudo_labels = int(np.trace(pseudo_moments[:2, :2]))
    moments = labelled_moments + pseudo_moments * min(
        1, np.trace(labelled_moments[:2, :2]) / max(num_pseudo_labels, 1)
    )
    counts = np.diag(moments)[:2]
    sums = moments[:2, 2:]
    products = moments[2:, 2:]
    prior = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        return LinearDiscriminant(np.zeros(len(products)), prior, num_pseudo_labels)
    means = sums / counts[:, None]
    covariance = (products - means.T @ sums) / counts.sum() + SHRINKAGE * np.eye(
        len(products)
    )
    weights = np.linalg.solve(covariance, means[1] - means[0])
    return LinearDiscriminant(
        weights, prior - weights @ means.mean(axis=0), num_pseudo_labels
    )
