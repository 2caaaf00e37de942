"""Quality rules with results stored in a ledger: each rule is evaluated once, and policies combine the bits.

Reading the texts is the expensive step. Once the ledger is written, applying a new policy or measuring
a rule's impact only requires scanning one bitmask per document.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.llm.arrays import hash_strings, shingle_hashes
from tollscope.llm.corpus import doc_id, make_text_udf, text_or_empty
from tollscope.llm.skew import salted_lookup_join
from tollscope.operators.bloom import bloom_join
from tollscope.runtime import checkpoint, new_scratch_path
from tollscope.sources.storage import StoragePath

SYMBOLS = b"#*$%&|<>"
BULLETS = (b"- ", b"* ", "•".encode())
ELLIPSES = (b"...", "…".encode())
MIN_WORDS = 10
REPEAT_WINDOW = 5
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextMetrics(NamedTuple):
    """Text statistics used by the rules. Words are split on ASCII whitespace; blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    dup_line_words: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_stutters: int
    n_capitals: int
    n_digits: int
    n_exclamations: int
    n_garbled: int


# A rule's bit index is its position here, so append new rules at the end to keep stored ledgers readable.
RULES = {
    "too_few_words": f"n_words < {MIN_WORDS}",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_words > 20 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "shouting": "100 * n_capitals > 30 * word_chars",
    "many_exclamations": "100 * n_exclamations > 30 * n_words",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "garbled": "100 * n_garbled > word_chars",
    "short": "n_words < 50",
    "very_long": "n_words > 100000",
}

# Published policy versions are immutable; add a new version instead of editing one.
POLICIES = {
    "v1": ("too_few_words", "repeated_phrases"),
    "v2": tuple(RULES)[:12],
    "v2_strict": tuple(RULES)[:14],
}
BASE_POLICY = "v1"
CURRENT_POLICY = "v2"
LEDGER_SUCCESS_GLOB = "attempt=*/_SUCCESS"
LEDGER_KEY = ["doc_id", "text_hash"]


def rule_ledger(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return each row's ``doc_id``, :class:`TextMetrics`, and a ``failed`` bitmask of the rules it violates.

    A null or empty text has all-zero metrics and so fails ``too_few_words``. A value exactly at a rule's
    threshold passes. Long texts are not truncated, and duplicate rows are evaluated independently. Other
    columns are dropped unless passed in ``extra_columns``, and empty input returns no rows.
    """
    metrics_df = documents.select(
        doc_id(), *extra_columns, _text_metrics(documents).alias("measures")
    )
    return (
        metrics_df.select("*", "measures.*")
        .drop("measures")
        .withColumn("failed", _failure_bitmask())
    )


def get_or_create_ledger(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Return the latest ledger under ``path``, reading the texts only if no complete ledger exists yet.

    Use one path per table; the default is a new scratch path. Each row has a ``text_hash`` to distinguish
    texts with the same id. If the table may have changed since the last write, use :func:`update_ledger`.
    """
    latest = _read_latest_ledger(_ledger_dir(documents, path))
    return update_ledger(documents, path) if latest is None else latest


def update_ledger(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write an up-to-date ledger under ``path``, computing metrics only for new and changed texts.

    Rows deleted from the table are dropped from the ledger, and duplicate rows get one entry each. Previous
    ledgers are left in place, so an interrupted update has no effect.
    """
    ledger_dir = _ledger_dir(documents, path)
    previous = _read_latest_ledger(ledger_dir)
    ledger = (
        rule_ledger(documents, _text_hash())
        if previous is None
        else _build_incremental_ledger(previous, documents)
    )
    ledger.write.parquet(str(ledger_dir.next_numbered("attempt")))
    return _read_latest_ledger(ledger_dir)


def passes_policy(policy: str = CURRENT_POLICY) -> Column:
    """Return a predicate that is true for ledger rows that violate none of the policy's rules."""
    return F.col("failed").bitwiseAND(rule_mask(POLICIES[policy])) == 0


def rule_mask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def filter_by_rules(documents: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass a policy, preserving all columns."""
    metrics_df = documents.select(
        F.struct("*").alias("row"), _text_metrics(documents).alias("measures")
    )
    ledger = metrics_df.select("row", "measures.*").withColumn(
        "failed", _failure_bitmask()
    )
    return ledger.filter(passes_policy(policy)).select("row.*")


def filter_by_ledger(
    documents: DataFrame, ledger: DataFrame, policy: str = CURRENT_POLICY
) -> DataFrame:
    """Filter like :func:`filter_by_rules`, but use a stored ``ledger`` instead of recomputing metrics.

    Only rows that the ledger rejects are dropped, so call :func:`update_ledger` first if the table has changed.
    """
    keyed_df = documents.select(F.struct("*").alias("row"), doc_id(), _text_hash())
    rejected_keys = ledger.filter(~passes_policy(policy)).select(LEDGER_KEY).distinct()
    return bloom_join(keyed_df, rejected_keys, LEDGER_KEY, "left_anti").select("row.*")


def rule_ablations(ledger: DataFrame) -> DataFrame:
    """For each policy and rule, count the documents that fail the rule and those kept with and without it.

    ``only_cause`` counts documents that fail the rule but pass the rest of the policy. The ledger is
    pre-aggregated to one count per distinct bitmask. An empty ledger returns no rows.
    """
    ablations = [
        F.struct(
            F.lit(policy).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(rule in rules).alias("enforced"),
            F.lit(rule_mask([rule])).alias("bit"),
            F.lit(rule_mask(set(rules) - {rule})).alias("others"),
        )
        for policy, rules in POLICIES.items()
        for rule in RULES
    ]
    fails_rule = F.col("failed").bitwiseAND(F.col("bit")) != 0
    passes_others = F.col("failed").bitwiseAND(F.col("others")) == 0

    def count_documents_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    mask_counts = (
        ledger.groupBy("failed").count().select("*", F.inline(F.array(*ablations)))
    )
    return mask_counts.groupBy("policy", "rule", "enforced").agg(
        count_documents_if(fails_rule).alias("failing"),
        count_documents_if(fails_rule & passes_others).alias("only_cause"),
        count_documents_if(~fails_rule & passes_others).alias("kept_with"),
        count_documents_if(passes_others).alias("kept_without"),
    )


def measure(text: bytes) -> TextMetrics:
    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct_lines = set(lines)
    n_dup_lines = len(lines) - len(distinct_lines)
    return TextMetrics(
        n_words=len(words),
        word_chars=len(text)
        - count_bytes(string.whitespace.encode() + _CONTINUATION_BYTES),
        n_symbols=count_bytes(SYMBOLS),
        n_dup_lines=n_dup_lines,
        n_repeat_words=_count_words_in_repeated_windows(words),
        n_lines=len(lines),
        dup_line_words=n_dup_lines
        and len(words) - sum(len(line.split()) for line in distinct_lines),
        n_bullet_lines=sum(line.lstrip().startswith(BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(ELLIPSES) for line in lines),
        n_stutters=sum(map(operator.eq, words, words[1:])),
        n_capitals=count_bytes(string.ascii_uppercase.encode()),
        n_digits=count_bytes(string.digits.encode()),
        n_exclamations=text.count(b"!"),
        n_garbled=text.count("\N{REPLACEMENT CHARACTER}".encode()) + text.count(b"\0"),
    )


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    window_hashes = shingle_hashes(hash_strings(words), REPEAT_WINDOW)
    sorted_hashes = np.sort(window_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(window_hashes, duplicate_hashes))
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _ledger_dir(documents: DataFrame, path: str | None) -> StoragePath:
    spark = documents.sparkSession
    return StoragePath(spark, path or new_scratch_path(spark)) / f"rules={len(RULES)}"


def _read_latest_ledger(ledger_dir: StoragePath) -> DataFrame | None:
    marker = ledger_dir.last(LEDGER_SUCCESS_GLOB)
    return (
        None
        if marker is None
        else ledger_dir.spark.read.parquet(str(marker).removesuffix("/_SUCCESS"))
    )


def _build_incremental_ledger(previous: DataFrame, documents: DataFrame) -> DataFrame:
    """Build the ledger for ``documents``, reusing entries from the ``previous`` ledger for unchanged texts."""
    texts = documents.select(doc_id(), _text_hash(), "text")
    join_key = F.struct(*LEDGER_KEY).alias("key")
    current_keys = checkpoint(
        texts.select(join_key, F.monotonically_increasing_id().alias("row"))
    )
    previous_entries = previous.select(
        join_key, *TextMetrics._fields, "failed"
    ).distinct()
    entries = salted_lookup_join(
        current_keys, previous_entries, "key", spread_by="row", how="left"
    )
    entries = checkpoint(entries.select("key.*", *TextMetrics._fields, "failed"))
    unmatched_keys = (
        entries.filter(F.col("failed").isNull()).select(LEDGER_KEY).distinct()
    )
    new_entries = rule_ledger(
        bloom_join(texts, unmatched_keys, LEDGER_KEY, "left_semi"), F.col("text_hash")
    )
    return entries.filter(F.col("failed").isNotNull()).unionByName(new_entries)


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")


def _text_metrics(documents: DataFrame) -> Column:
    schema = ", ".join(f"{name} long" for name in TextMetrics._fields)
    return make_text_udf(documents.sparkSession, measure, schema)(text_or_empty())


def _failure_bitmask() -> Column:
    bits = (
        F.shiftleft(F.expr(predicate).cast("long"), bit)
        for bit, predicate in enumerate(RULES.values())
    )
    return reduce(lambda acc, x: acc.bitwiseOR(x), bits)
