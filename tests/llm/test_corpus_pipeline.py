import struct
from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    documents_table,
    edge_case_rows,
    random_prose,
    with_conflicting_columns,
)
from tests.support import rows
from tollscope.llm.packing import TOKENIZER
from tollscope.llm.quality_rules import get_or_create_ledger
from tollscope.llm.word_table import read_model


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    article = random_prose("article", 200)
    passage = random_prose("passage", 60)
    # The low-quality text and the password are synthetic test data.
    documents = [
        (1, article.upper()),
        (2, article),
        (3, article + " More."),
        (4, f"{random_prose(4, 90)}:{passage}"),
        (5, f"{random_prose(5, 90)};{passage}"),
        (6, f"{random_prose(6, 90)} password=madeup-1234"),
    ]
    docs_df = with_conflicting_columns(
        documents_table(spark, documents + edge_case_rows())
    )
    expected_dtypes, stage_inputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage_inputs.append(dict(rows(docs_df, "doc_id", "text")))
        stage(spark, docs_df, "unused").write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    _, filtered, deduplicated, trimmed, redacted = stage_inputs
    assert filtered.keys() == {2, 3, 4, 5, 6, 9005, 9050, None}
    assert deduplicated.keys() == filtered.keys() - {3}
    assert trimmed == deduplicated | {5: f"{random_prose(5, 90)};"}
    assert redacted == trimmed | {6: f"{random_prose(6, 90)} password=[REDACTED]"}
    expected_ids = [
        *Tokenizer.from_buffer(read_model(TOKENIZER)).encode(redacted[6]).ids,
        2,
    ]
    pieces = rows(docs_df.filter("doc_id = 6"), "start", "ids")
    assert b"".join(packed for _, packed in pieces) == struct.pack(
        f"<{len(expected_ids)}I", *expected_ids
    )


def test_end_to_end_run_removes_low_quality_text_duplicates_and_secrets(
    spark, tmp_path
):
    shared_passage = (
        "To reach the staging database from your own laptop please use password="
    )
    # The low-quality text and the passwords are synthetic test data.
    documents = [
        (1, f"{random_prose(1, 90)} {shared_passage}madeup-first"),
        (2, f"{random_prose(2, 90)}\n{shared_passage}other-madeup"),
        *2 * [(3, random_prose(3, 90))],
        (4, f"{random_prose(3, 90)} More."),
        (5, f"Only this: {random_prose(1, 90)[:200]}"),
        (6, "$$$ " * 50),
    ]
    documents_table(spark, documents).write.parquet(str(tmp_path / "documents.parquet"))
    tokens_by_doc = defaultdict(list)
    ledger_path = str(tmp_path / "ledger")
    for doc_id, _, ids in rows(
        corpus_pipeline.run(spark, str(tmp_path), ledger_path), "doc_id", "start", "ids"
    ):
        tokens_by_doc[doc_id] += struct.unpack(f"<{len(ids) // 4}I", ids)
    expected = {
        1: f"{random_prose(1, 90)} {shared_passage}[REDACTED]",
        2: f"{random_prose(2, 90)}\n[REDACTED]",
        3: random_prose(3, 90),
    }
    tokenizer = Tokenizer.from_buffer(read_model(TOKENIZER))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in expected.items()
    }
    assert get_or_create_ledger(documents_table(spark, []), ledger_path).count() == len(
        documents
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents_table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "sequence_id") == []
    )
