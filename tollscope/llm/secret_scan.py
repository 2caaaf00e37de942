"""Find and redact credentials with a trigram index, using only built-in Spark functions.

Each rule's regex implies a Boolean condition on trigrams. The postings for those trigrams identify each
rule's candidate documents, and the regex runs only on those candidates. A rule that implies no trigrams
runs on every text.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.llm.corpus import doc_id, text_or_empty, with_text
from tollscope.llm.trigram_query import ALWAYS_TRUE, TrigramCondition, trigram_condition
from tollscope.operators.bloom import bloom_join


class SecretRule(NamedTuple):
    """Reports each leftmost, non-overlapping match whose capture ``group`` has at least ``least_length`` characters.

    The pattern must behave the same in Java and Python and never match the empty string. The group, which
    captures the secret value, must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", ASSIGNMENT_PATTERN, group=2, least_length=8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w\s+/=]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("github", r"gh[opsru]_[A-Za-z0-9]{36,}|github_pat_\w{22,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +([\w.+/=-]{16,})", 1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]{4,})(?=@)", 1),
)
RULES = BASE_RULES + FORMAT_RULES
PLACEHOLDER = "[REDACTED]"
SECRET_SPANS_TYPE = (
    "array<struct<start:long,rule:int,end:long,kind:string,value_start:long>>"
)
VALUE_SPANS_TYPE = "array<struct<start:long,end:long>>"


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Build distinct (``trigram``, ``doc_id``) postings for every three consecutive bytes of the lowercased texts.

    Persist the index to try new rules without rebuilding it. Otherwise, only the queried postings are shuffled.
    """
    texts = documents.select(
        doc_id(), F.lower(text_or_empty()).cast("binary").alias("folded")
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.length("folded") - 2, F.lit(1)))
    )
    trigram = F.substring("folded", F.col("start"), 3).cast("string").alias("trigram")
    return texts.withColumn("start", starts).select(trigram, "doc_id").distinct()


def find_candidate_rules(
    index: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return ``doc_id`` and per-rule ``indicated`` flags for documents that satisfy any rule's trigram condition."""
    conditions = [trigram_condition(rule.pattern) for rule in rules]
    query_trigrams = sorted(
        set().union(*(condition.trigrams() for condition in conditions))
    )
    postings = index.filter(F.col("trigram").isin(query_trigrams))
    doc_trigrams = postings.groupBy("doc_id").agg(
        F.collect_set("trigram").alias("trigrams")
    )
    predicates = [
        F.lit(False) if condition == ALWAYS_TRUE else _condition_to_column(condition)
        for condition in conditions
    ]
    return doc_trigrams.select(
        "doc_id", F.array(*predicates).alias("indicated")
    ).filter(F.array_max("indicated"))


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column of spans with ``kind`` and code point offsets ``start``, ``value_start`` and ``end``.

    Spans are sorted by start, then by rule order; spans of different kinds may overlap.
    Null and empty texts have no spans, and long texts are scanned in full. Rows with a duplicate or null id
    are each evaluated on their own text. Other columns are preserved, but an existing ``secrets`` column is
    replaced. Empty input returns no rows.
    """
    scanned = _scan_documents(documents, rules, index)
    return scanned.select(
        F.col("row").withField("secrets", F.col("secrets")).alias("row")
    ).select("row.*")


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret value, or group of overlapping values, with ``placeholder``, keeping all rows and columns."""
    redacted_text = redact_text(
        F.col("row.text"), secret_value_spans(F.col("secrets")), placeholder
    )
    redacted_df = _scan_documents(documents, rules, None).select(
        F.col("row").withField("text", redacted_text).alias("row")
    )
    return with_text(redacted_df.select("row.*"), F.col("text"))


def secret_spans(
    rules: Sequence[SecretRule] = RULES, candidate_flags: Column | None = None
) -> Column:
    """Return the secret spans in the ``text`` column.

    If ``candidate_flags`` is given, a rule that implies trigrams runs only on rows where its flag is set.
    """
    spans = []
    for rule_index, rule in enumerate(rules):
        needs_full_scan = (
            candidate_flags is None or trigram_condition(rule.pattern) == ALWAYS_TRUE
        )
        is_candidate = (
            F.rlike("text", F.lit(rule.pattern))
            if needs_full_scan
            else candidate_flags[rule_index]
        )
        spans.append(
            F.when(is_candidate, _match_spans(rule_index, rule)).otherwise(
                F.array().cast(SECRET_SPANS_TYPE)
            )
        )
    return F.sort_array(F.concat(*spans))


def secret_value_spans(secrets: Column) -> Column:
    """Return the ``start`` and ``end`` of the value to redact within each span."""
    return F.transform(
        secrets, lambda span: F.struct(span["value_start"], span["end"])
    ).cast(VALUE_SPANS_TYPE)


def redact_text(
    text: Column, value_spans: Column, placeholder: str = PLACEHOLDER
) -> Column:
    """Replace each of the ``value_spans`` in ``text`` with ``placeholder``, merging overlapping spans."""
    return F.when(
        F.size(value_spans) > 0,
        _replace_spans(text, F.sort_array(value_spans), placeholder),
    ).otherwise(text)


def _scan_documents(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Scan for secrets without shuffling non-candidate texts. Rows with a null id are candidates for every rule."""
    candidates = find_candidate_rules(
        build_trigram_index(documents) if index is None else index, rules
    )
    candidates = candidates.filter(F.col("doc_id").isNotNull()).withColumnRenamed(
        "doc_id", "key"
    )
    join_key = F.coalesce(doc_id(), F.xxhash64(text_or_empty())).alias("key")
    joined = bloom_join(
        documents.select(F.struct("*").alias("row"), join_key),
        candidates,
        ["key"],
        "left",
    )
    candidate_flags = F.when(
        F.col("row.doc_id").isNull(), F.lit([True] * len(rules))
    ).otherwise(F.col("indicated"))
    texts = joined.select(
        "row", "row.text", candidate_flags.alias("indicated")
    ).withColumn("text", text_or_empty())
    return texts.select("row", secret_spans(rules, F.col("indicated")).alias("secrets"))


def _condition_to_column(condition: TrigramCondition | str) -> Column:
    if isinstance(condition, str):
        return F.array_contains("trigrams", condition)
    return reduce(
        operator.and_ if condition.needs_all else operator.or_,
        map(_condition_to_column, condition.parts),
    )


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by recursive doubling; appending one element at a time would be quadratic."""
    levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(F.get(acc, i - stride), x), x)
        )

    return F.aggregate(levels, values, scan_step)


def _match_spans(rule_index: int, rule: SecretRule) -> Column:
    """Return a rule's spans. Spark does not expose match offsets, so they are summed from gap and match lengths."""
    pattern = F.lit(rule.pattern)
    gaps = F.split("text", rule.pattern)
    matches = F.regexp_extract_all("text", pattern, 0)
    offset_deltas = F.zip_with(
        gaps, matches, lambda gap, match: (F.length(gap) + F.length(match)).cast("long")
    )
    ends = _bind_once(offset_deltas, lambda deltas: _prefix_scan(deltas, operator.add))
    values = F.regexp_extract_all("text", pattern, rule.group)
    captures = F.arrays_zip(matches, values).cast(
        "array<struct<match:string,value:string>>"
    )

    def build_span(end: Column, capture: Column) -> Column:
        match_length = F.length(capture["match"])
        value_length = F.length(capture["value"])
        fields = (
            end - match_length,
            F.lit(rule_index),
            end,
            F.lit(rule.kind),
            end - value_length,
        )
        return F.when(value_length >= rule.least_length, F.struct(*fields))

    return F.array_compact(F.zip_with(ends, captures, build_span)).cast(
        SECRET_SPANS_TYPE
    )


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace sorted spans with ``placeholder``. Slices UTF-32, whose fixed width allows constant-time indexing."""

    def decode_slice(utf32: Column, start: Column, end: Column) -> Column:
        code_points = F.substring(
            utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), code_points), "UTF-32")

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            segment = F.concat(
                decode_slice(utf32, previous_end, span["start"]), F.lit(placeholder)
            )
            return F.when(span["start"] >= previous_end, segment)

        tail = decode_slice(utf32, F.element_at(max_ends, -1), F.length(utf32) / 4)
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), tail)

    ends = _prefix_scan(spans["end"], F.greatest)
    return _bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: _bind_once(
            ends, lambda max_ends: build_redacted_text(utf32, max_ends)
        ),
    )
