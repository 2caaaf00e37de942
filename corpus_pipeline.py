"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Every result is written as Parquet to the shared
scratch directory and read back, so downstream stages never recompute it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollscope.llm.corpus import read_table
from tollscope.llm.guarded_cut import remove_repeated_passages_guarding_secrets
from tollscope.llm.near_dedup import drop_near_duplicates
from tollscope.llm.packing import pack_documents
from tollscope.llm.quality_rules import MIN_WORDS, filter_by_ledger, update_ledger
from tollscope.llm.queries import with_piece_digests
from tollscope.llm.secret_scan import redact_secrets
from tollscope.runtime import new_scratch_path


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Update the ledger for all quality rules and drop documents that fail a rule in the current policy.

    Null and empty texts are dropped. Long texts are evaluated in full, and duplicate rows are kept or dropped
    together. All columns are preserved regardless of name, and empty input yields empty output.
    """
    return filter_by_ledger(docs, update_ledger(docs, ledger_path))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Rows with a null id or no words never match other rows, and long texts are compared in full. Duplicate rows
    are reduced to one. All columns are preserved regardless of name, and empty input yields empty output.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes that also occur under a smaller id, and drop texts trimmed below ten words.

    Secrets that the removal would hide from the next stage are redacted here. Null and empty texts are unchanged,
    and long texts are searched in full. Rows sharing an id are not deduplicated against each other, and null ids
    sort last. All columns are preserved regardless of name, and empty input yields empty output.
    """
    return remove_repeated_passages_guarding_secrets(docs, least_words=MIN_WORDS)


def redact_found_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each detected secret with a placeholder.

    All rows are kept, including duplicates. Null, empty and secret-free texts are unchanged, and long texts are
    scanned in full. All columns are preserved regardless of name, and empty input yields empty output.
    """
    return redact_secrets(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per document piece, with its token ids.

    A null or empty text becomes a single EOS token, long texts span multiple sequences, and duplicate rows are
    each packed. Extra columns are ignored, and empty input yields empty output.
    """
    return with_piece_digests(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_by_quality_rules),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_found_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    If ``ledger_path`` is set, the quality ledger is stored there so later runs only evaluate new or changed texts.
    """
    scratch_dir = new_scratch_path(spark)
    stage_options = {"quality_rules": {"ledger_path": ledger_path}}
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir, **stage_options.get(name, {}))
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
