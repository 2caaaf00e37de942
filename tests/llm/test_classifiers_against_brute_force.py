"""Check both classifiers' scores against single-machine reference implementations that do not use Spark."""

import math
import re
import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import zstandard
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from tests.support import data_dir, connect_duckdb, rows
from tollscope.llm import queries
from tollscope.llm.toxicity import compressor


def load_labeled_documents(label_col):
    """Return (id, text, source, language, label) for every document, with held-out labels set to None."""
    with connect_duckdb(data_dir("sf0.01")) as conn:
        joined = (
            conn.table("documents")
            .join(conn.table("labels"), "doc_id", "left")
            .order("doc_id")
        )
        records = joined.select(f"doc_id, text, source, lang, {label_col}").fetchall()
    return [
        (*row[:4], None if zlib.crc32(str(row[0]).encode()) % 4 == 2 else row[4])
        for row in records
    ]


def quantize_scores(scores):
    return np.round(np.clip(scores, -8, 8) * 16) / 16


def fit_logistic_regression(columns, labels, prior):
    """Fit logistic regression with a unit L2 penalty centered on ``prior`` and return its log-odds function."""
    design, weights = np.column_stack([np.ones(len(labels)), *columns]), np.zeros(
        len(prior)
    )
    for _ in range(300):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ np.diag(probs * (1 - probs)) @ design + np.eye(len(prior))
        weights -= 0.2 * np.linalg.solve(
            hessian, design.T @ (probs - labels) + weights - prior
        )
    return lambda *features: weights[0] + weights[1:] @ np.array(features)


def content_features(text):
    normalized = b" ".join(text.encode().split())
    words = normalized.lower().split()
    word_counts = Counter(words)
    trigrams = list(zip(words, words[1:], words[2:]))
    bucket_counts = Counter(xxh3_64_intdigest(word) % 64 for word in words)
    word_stats = [
        len(word_counts),
        list(word_counts.values()).count(1),
        max(word_counts.values()),
        *(bucket_counts[n] for n in range(64)),
    ]
    word_stats += [
        sum(a == b for a, b in pairwise(words)),
        len(trigrams) - len(set(trigrams)),
    ]
    char_classes = [" ", string.digits, string.ascii_uppercase, *string.punctuation]
    byte_stats = [
        sum(map(normalized.count, char_class.encode())) for char_class in char_classes
    ]
    return np.sqrt(
        [
            *(n / len(words) for n in word_stats),
            *(n / (len(normalized) + 100) for n in byte_stats),
        ]
    )


def metadata_features(text, source, language):
    lengths = [len(line.encode()) for line in text.split("\n")]
    num_lines, num_bytes = len(lengths), sum(lengths)
    ratios = [
        max(lengths) / num_bytes,
        1 - len(set(lengths)) / num_lines,
        (num_bytes - sum(set(lengths))) / num_bytes,
    ]
    for low, high in pairwise([0, 40, 160, 640, 1280, math.inf]):
        ratios.append(
            sum(length for length in lengths if low <= length < high) / num_bytes
        )
    active_buckets = (
        xxh3_64_intdigest(source.encode()) % 32,
        32 + xxh3_64_intdigest(language.encode()) % 8,
    )
    layout_features = np.sqrt(
        [*np.log1p([num_bytes, num_lines, num_bytes / num_lines]) / 10, *ratios]
    )
    return [
        *layout_features,
        *(0.03 * (bucket in active_buckets) for bucket in range(40)),
    ]


def discriminant_log_odds(features, train_labels, pseudo_labels):
    """Fit a weighted linear discriminant and return each row's log-odds. Labels are 0, 1 or NaN (unlabeled)."""
    labels = np.where(train_labels >= 0, train_labels, pseudo_labels)
    weights = np.where(
        train_labels >= 0,
        1,
        min(1, np.sum(train_labels >= 0) / max(np.sum(pseudo_labels >= 0), 1)),
    )
    classes = [
        (features[labels == label], weights[labels == label]) for label in (0, 1)
    ]
    neg_mean, pos_mean = (
        np.average(samples, axis=0, weights=w) for samples, w in classes
    )
    class_sizes = [w.sum() for _, w in classes]
    pooled_cov = sum(
        w.sum() * np.cov(samples.T, aweights=w, ddof=0) for samples, w in classes
    ) / sum(class_sizes)
    coefficients = np.linalg.inv(pooled_cov + 0.001 * np.eye(len(neg_mean))) @ (
        pos_mean - neg_mean
    )
    return (features - (neg_mean + pos_mean) / 2) @ coefficients + math.log(
        (class_sizes[1] + 1) / (class_sizes[0] + 1)
    )


def test_quality_scores_match_reference(spark):
    ids, texts, sources, languages, labels = zip(*load_labeled_documents("quality"))
    views = list(map(content_features, texts)), list(
        map(metadata_features, texts, sources, languages)
    )
    views, labels = [
        np.array(view, np.float16).astype(float) for view in views
    ], np.array(labels, float)
    hashes = np.array(
        [xxh64_intdigest(doc_id.to_bytes(8, "little"), 42) for doc_id in ids], np.uint64
    )
    is_calibration = (labels >= 0) & (hashes.view(np.int64) % 3 == 0)
    train_labels = np.where(is_calibration, np.nan, labels)
    log_odds = [discriminant_log_odds(view, train_labels, np.nan) for view in views]
    for teacher, student in [(0, 1), (1, 0)] * 3:
        is_negative = log_odds[teacher] < -math.log(99)
        is_positive = (log_odds[teacher] > math.log(99)) & (log_odds[student] > 0)
        pseudo_labels = np.select(
            [labels >= 0, is_negative, is_positive], [np.nan, 0, 1], np.nan
        )
        log_odds[student] = discriminant_log_odds(
            views[student], train_labels, pseudo_labels
        )
    margins = np.arcsinh(log_odds)
    calibration_labels = labels[is_calibration]
    quantized = quantize_scores(margins[:, is_calibration])
    calibrators = [
        fit_logistic_regression([margin], calibration_labels, [0, 1])
        for margin in quantized
    ]
    ensemble = fit_logistic_regression(
        [calibrate(margin) for calibrate, margin in zip(calibrators, quantized)],
        calibration_labels,
        [0, 0.5, 0.5],
    )
    calibrated = [calibrate(margin) for calibrate, margin in zip(calibrators, margins)]
    expected = np.column_stack(
        [ids, *1 / (1 + np.exp(-np.array([ensemble(*calibrated), *calibrated])))]
    )
    scored_df = queries.quality_classifier(spark, data_dir("sf0.01"))
    actual = rows(scored_df, "doc_id", "score", "content_score", "metadata_score")
    assert np.array(actual) == pytest.approx(expected, abs=1e-5)


def select_discriminative_stems(target_counts, other_counts):
    """Select stems that are overrepresented in the target class, given the window counts of both classes."""
    stem_counts = (Counter(), Counter())
    totals = (target_counts.total(), other_counts.total())
    for counter, window_counts in zip(stem_counts, (target_counts, other_counts)):
        for window, count in window_counts.items():
            prefixes = (
                window.decode()[:end].encode()
                for end in range(len(window.decode()) + 1)
            )
            counter.update({stem: count for stem in prefixes if 6 <= len(stem) <= 18})

    def log_likelihood_ratio(stem):
        counts = stem_counts[0][stem], stem_counts[1][stem]
        rate = sum(counts) / sum(totals)
        return sum(
            n * math.log(n / total / rate) for n, total in zip(counts, totals) if n
        )

    candidates = [
        stem
        for stem in stem_counts[0]
        if stem_counts[0][stem] / totals[0] > 6 * stem_counts[1][stem] / totals[1]
    ]
    selected = []
    for llr, stem in sorted(
        zip(map(log_likelihood_ratio, candidates), candidates), reverse=True
    ):
        if llr > 10 and not any(
            stem.startswith(existing) or existing.startswith(stem)
            for existing in selected
        ):
            selected.append(stem)
    return selected


def rank_near_misses(window_counts, stems):
    miss_counts = Counter()
    all_stems = b"\n".join(stems)
    for window, count in window_counts.items():
        substrings = (
            window[start:end]
            for start in range(len(window))
            for end in range(start + 6, len(window) + 1)
        )
        miss_counts[
            max(
                (substring for substring in substrings if substring in all_stems),
                key=len,
                default=stems[0],
            )
        ] += count
    return sorted(
        miss_counts.keys() - stems,
        key=lambda substring: (-miss_counts[substring], substring),
    )


def train_compressor(excerpts):
    samples = [
        excerpt.center(len(excerpt) + 64, b"\1") for excerpt in [b"<<", *excerpts] * 8
    ]
    return compressor(
        zstandard.train_dictionary(
            65_536, samples, k=32, d=8, split_point=1.0
        ).as_bytes()
    )


def test_toxicity_scores_match_reference(spark):
    ids, texts, _, _, labels = zip(*load_labeled_documents("toxic"))
    windows = [
        [f"<<{word:3} ".encode() for word in re.findall(r"[^\W_]+", text.lower())]
        for text in texts
    ]
    with_neighbours = (
        zip(doc_windows, [None, *doc_windows], [*doc_windows[1:], None])
        for doc_windows in windows
    )
    contexts = {
        (label, *context)
        for doc_contexts, label in zip(with_neighbours, labels)
        for context in doc_contexts
    }
    nontoxic_counts, toxic_counts = (
        Counter(context[1] for context in contexts if context[0] == label)
        for label in (0, 1)
    )
    stems = select_discriminative_stems(toxic_counts, nontoxic_counts)
    compress_toxic = train_compressor(stems)
    compress_nontoxic = train_compressor(
        rank_near_misses(nontoxic_counts, stems)
        + select_discriminative_stems(nontoxic_counts, toxic_counts)
    )
    padded_windows = (
        [window + bytes(32) for window in doc_windows] for doc_windows in windows
    )
    savings = [
        [
            len(compress_nontoxic(window)) - len(compress_toxic(window))
            for window in doc_windows
        ]
        for doc_windows in padded_windows
    ]
    num_windows, labels, trials = (
        np.array(list(map(len, windows))),
        np.array(labels, float),
        [],
    )
    for threshold in range(1, 7):
        counts = np.array(
            [np.sum(np.array(doc_savings) >= threshold) for doc_savings in savings]
        )
        is_labeled = labels >= 0
        features = np.array(
            [np.arcsinh(100 * counts / (num_windows + 72)), np.minimum(counts, 3)]
        )
        model = fit_logistic_regression(
            quantize_scores(features[:, is_labeled]), labels[is_labeled], [-3, 2, 0]
        )
        loss = np.logaddexp(
            0,
            (1 - 2 * labels[is_labeled])
            * model(*quantize_scores(features[:, is_labeled])),
        ).sum()
        scores = 1 / (1 + np.exp(-model(*features)))
        trials.append(
            (loss, threshold, np.column_stack([ids, num_windows, counts, scores]))
        )
    scored_df = queries.compression_toxicity(spark, data_dir("sf0.01"))
    actual = rows(scored_df, "doc_id", "n_windows", "toxic_windows", "score")
    assert np.array(actual) == pytest.approx(min(trials)[2], abs=1e-5)
