"""Substring deduplication that keeps secrets from evading a later scan.

Removing a passage can drop a keyword but leave its password, truncate a key until it no longer matches, or
join two fragments so that a false match consumes the start of a real one. Secrets are therefore detected
first and their offsets are tracked through deduplication. Modified texts that had secrets are then rescanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.llm.corpus import doc_id
from tollscope.llm.secret_scan import (
    RULES,
    SecretRule,
    find_secrets,
    redact_text,
    secret_value_spans,
    secret_spans,
)
from tollscope.llm.substring_dedup import (
    BOOKMARKS_COLUMN,
    repeated_passages,
    unpack_rows_with_text,
    pack_non_text_columns,
)


def remove_repeated_passages_guarding_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, least_words: int = 0
) -> DataFrame:
    """Remove repeated passages without leaving secrets that ``rules`` would miss. Columns are preserved.

    If the rules no longer detect every remaining secret fragment in a text, it is redacted immediately. Other
    texts are only deduplicated. Modified texts left with fewer than ``least_words`` words are dropped.
    Otherwise this behaves like :func:`repeated_passages`: null and empty texts are unchanged, long texts are
    searched in full, rows sharing an ID are not deduplicated against each other, and empty input stays empty.
    """
    scanned_df = find_secrets(
        documents.select(doc_id(), "text", pack_non_text_columns()), rules
    )
    offsets = F.transform(
        secret_value_spans(F.col("secrets")),
        lambda span: F.array(span["start"], span["end"]),
    )
    deduped_df = repeated_passages(
        scanned_df,
        F.col("row"),
        F.flatten(offsets).alias(BOOKMARKS_COLUMN),
        whole_characters=True,
    )
    is_modified = F.size("removed") > 0
    text = F.col("kept").cast("string")
    has_min_words = text.rlike(rf"^(?:\s*+\S++){{{least_words}}}")
    remaining_spans = F.when(
        is_modified, _nonempty_spans(F.col(BOOKMARKS_COLUMN))
    ).alias("remains")
    texts_df = deduped_df.filter(~is_modified | has_min_words).select(
        "row", text.alias("text"), remaining_spans
    )
    detected_spans = F.when(
        F.size("remains") > 0, secret_value_spans(secret_spans(rules))
    )
    has_undetected_secret = F.size(F.array_except("remains", "found")) > 0
    safe_text = F.when(
        has_undetected_secret, redact_text(F.col("text"), F.concat("remains", "found"))
    ).otherwise(F.col("text"))
    return unpack_rows_with_text(
        texts_df.withColumn("found", detected_spans), safe_text
    )


def _nonempty_spans(offsets: Column) -> Column:
    """Convert alternating start and end offsets to span structs, dropping empty spans."""

    def to_span(start: Column, index: Column) -> Column:
        end = F.get(offsets, index + 1)
        return F.when(
            (index % 2 == 0) & (start < end),
            F.struct(start.alias("start"), end.alias("end")),
        )

    return F.array_compact(F.transform(offsets, to_span))
