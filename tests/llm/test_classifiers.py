import random
import re
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.support import (
    documents_table,
    labels_table,
    edge_case_rows,
    random_prose,
    with_conflicting_columns,
)
from tests.support import data_dir, rows
from tollscope.llm import queries
from tollscope.llm.calibration import LabelCounts, LogisticModel
from tollscope.llm.corpus import binary_labels, read_table
from tollscope.llm.cotraining import (
    CONTENT_SLICE,
    METADATA_SLICE,
    co_train,
    quality_scores,
)
from tollscope.llm.toxicity import THRESHOLDS, CompressionDictionaries, toxicity_scores
from tollscope.runtime import create_small_dataframe


def get_holdout_predictions(spark, result_df, label_col, prediction_col):
    labeled_rows = result_df.join(
        read_table(spark, data_dir("sf0.01"), "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in labeled_rows
    )
    return [
        (row[label_col], int(row[prediction_col]))
        for row in labeled_rows
        if row.held_out
    ]


def compute_f1(predictions, pos_label):
    return (
        2
        * predictions.count((pos_label, pos_label))
        / sum(pair.count(pos_label) for pair in predictions)
    )


def test_calibration_recovers_known_coefficients_and_returns_prior_on_empty_input():
    scores = np.linspace(-3, 3, 25)
    prior = LogisticModel(0.0, (1.0,))
    model = LabelCounts(
        [scores], np.full(25, 1e5), 1e5 / (1 + np.exp(1 - 2 * scores))
    ).fit([scores], prior)
    assert (model.intercept, *model.slopes) == pytest.approx((-1, 2), abs=0.01)
    assert (
        LabelCounts([scores[:0]], scores[:0], scores[:0]).fit([scores[:0]], prior)
        == prior
    )


def test_binary_labels_drops_invalid_rows_and_merges_duplicates(spark):
    labels_df = labels_table(
        spark, [(1, 0), (1, 1), (2, None), (None, 1), (3, 7), (4, 0), (4, 0)], "toxic"
    )
    assert rows(binary_labels(labels_df, "toxic")) == [(1, 1), (4, 0)]


def test_co_training_learns_unlabeled_defect_from_pseudo_labels(spark):
    def make_example(label, *feature_indices):
        values = np.zeros(METADATA_SLICE.stop, np.float16)
        values[list(feature_indices)] = 1
        return values.tobytes(), label

    known_defect = CONTENT_SLICE.start
    new_defect = CONTENT_SLICE.start + 1
    bad_layout = METADATA_SLICE.start
    examples = 10 * [
        make_example(1),
        make_example(0, known_defect, bad_layout),
        make_example(None),
        make_example(None, new_defect, bad_layout),
    ]
    train_df = create_small_dataframe(
        spark, examples, {"features": "binary", "label": "int"}
    )
    (baseline, _), (co_trained, _) = (
        co_train(train_df, rounds, 0.99) for rounds in (0, 1)
    )
    assert (
        baseline.bias + baseline.weights[new_defect]
        > 0
        > co_trained.bias + co_trained.weights[new_defect]
    )
    assert (baseline.pseudo_labels, co_trained.pseudo_labels) == (0, 20)


def test_content_and_metadata_views_are_independent(spark):
    # The low-quality text is synthetic.
    documents = [
        (n, random_prose(n, 80) if n % 2 else " | ".join(random_prose(n, 80).split()))
        for n in range(60)
    ]
    text = documents[1][1]
    reformatted_text, masked_text = " ".join(text.split()), re.sub("[a-z ]", "#", text)
    docs_df = documents_table(
        spark, [*documents, (100, reformatted_text), (101, masked_text)]
    )
    labels_df = labels_table(spark, [(n, n % 2) for n in range(60)], "quality")
    scored = {
        row.doc_id: row
        for row in quality_scores(docs_df, labels_df, rounds=0).collect()
    }
    assert (
        scored[100].content_score
        == scored[1].content_score
        != scored[101].content_score
    )
    assert (
        scored[101].metadata_score
        == scored[1].metadata_score
        != scored[100].metadata_score
    )


def test_quality_classifier_meets_holdout_f1_threshold(spark):
    predictions = get_holdout_predictions(
        spark, queries.quality_classifier(spark, data_dir("sf0.01")), "quality", "kept"
    )
    assert compute_f1(predictions, 0) >= 0.9
    assert (1, 0) not in predictions


def test_toxicity_classifier_meets_holdout_f1_threshold(spark):
    result_df = queries.compression_toxicity(spark, data_dir("sf0.01"))
    assert (
        compute_f1(get_holdout_predictions(spark, result_df, "toxic", "predicted"), 1)
        >= 0.8
    )


def test_only_windows_with_toxic_stem_compress_better_with_toxic_dictionary():
    near_misses = [b"<<grum", b"<<wretch"]
    dictionaries = CompressionDictionaries.trained_on(
        [b"<<grumbl", b"<<wretch "], [*near_misses, b"<<kindly "], 4096
    )

    def count_windows(text):
        total, toxic_counts = dictionaries.compare_windows(text)
        return total, toxic_counts[THRESHOLDS.index(1)]

    assert zstandard.ZstdCompressionDict(dictionaries.toxic).dict_id() != 0
    assert count_windows(random_prose(1, 900).encode()) == (900, 0)
    assert count_windows(
        b"one two grumbles four wretch six seven eight ask kindly"
    ) == (10, 2)
    assert count_windows(b"a grumpy and wretched mumbler") == (5, 0)
    assert count_windows(b"") == (0, 0)


def test_dictionary_respects_size_limit_and_logs_truncation(caplog):
    excerpts = [b"<<" + random.Random(seed).randbytes(8) for seed in range(100)]
    assert len(CompressionDictionaries.trained_on(excerpts, [], 1024).toxic) <= 1024
    assert "The toxic dictionary has room for only 24 of 100 excerpts" in caplog.text


def test_detects_short_insults_and_insults_with_short_common_prefix(spark):
    # The insults are synthetic.
    vocabularies = [["zq"], ["xyk"], ["wqjaddle", "wqjob", "wqjurt"]]

    def make_text(doc_id):
        rng = random.Random(doc_id)
        words = random_prose(doc_id, 80).split()
        for index in rng.sample(range(80), 6 * (doc_id % 2)):
            words[index] = rng.choice(vocabularies[doc_id % 3])
        return " ".join(words)

    docs_df = documents_table(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(180)]
    )
    labels_df = labels_table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(120)], "toxic"
    )
    scored = rows(toxicity_scores(docs_df, labels_df), "doc_id", "score")
    assert [doc_id for doc_id, score in scored if round(score) != doc_id % 2] == []


@pytest.mark.parametrize(
    ("score", "label", "flag"),
    [(quality_scores, "quality", 0), (toxicity_scores, "toxic", 1)],
)
def test_edge_case_rows_are_scored_and_identical_texts_score_equally(
    spark, score, label, flag
):
    def make_bad_text(seed):
        """Generate synthetic text that is both low-quality and toxic."""
        rng = random.Random(seed)
        return " ".join(
            rng.choice([word, word, word, "$$$ grumblewretch"])
            for word in random_prose(seed, 80).split()
        )

    documents = [
        (n, make_bad_text(n) if n % 3 == 0 else random_prose(n, 80)) for n in range(150)
    ] + edge_case_rows()
    labels = [(n, flag if n % 3 == 0 else 1 - flag) for n in range(100)] + [
        (None, 1),
        (9000, None),
        (3, flag),
    ]
    docs_df = with_conflicting_columns(documents_table(spark, documents)).withColumn(
        "source", F.lit(None).cast("string")
    )
    scored = rows(score(docs_df, labels_table(spark, labels, label)), "doc_id", "score")
    score_by_id = dict(scored)
    assert len(scored) == len(documents) and all(0 <= value <= 1 for _, value in scored)
    assert (
        score_by_id[9000] == score_by_id[9001]
        and len({value for doc_id, value in scored if doc_id == 9050}) == 1
    )
    assert all((round(score_by_id[n]) == flag) == (n % 3 == 0) for n in range(100, 150))


@pytest.mark.parametrize(
    ("score", "label", "prior"),
    [(quality_scores, "quality", 0.5), (toxicity_scores, "toxic", 0.047)],
)
def test_empty_documents_return_no_rows_and_empty_labels_return_prior(
    spark, score, label, prior
):
    empty_labels_df = labels_table(spark, [], label)
    assert rows(score(documents_table(spark, []), empty_labels_df)) == []
    assert score(
        documents_table(spark, [(1, "some words")]), empty_labels_df
    ).first().score == pytest.approx(prior, abs=0.001)
