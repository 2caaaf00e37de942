"""All credentials in this file are fake test values."""

import random

from tests.llm.support import documents_table, edge_case_rows, with_conflicting_columns
from tests.support import rows
from tollscope.llm.guarded_cut import remove_repeated_passages_guarding_secrets

SECRET_PREFIX = "To reach the staging database from your own laptop please use "
SECRET_SUFFIX = " and then change it as soon as you have logged in for the first time"
HEADER = "-----BEGIN RSA PRIVATE KEY-----"
FOOTER = "-----END RSA PRIVATE KEY-----"


def test_redacts_secrets_when_removal_overlaps_keyword_value_header_or_context(spark):
    cases = [
        (
            f"{SECRET_PREFIX}password=madeup-first",
            f"é{SECRET_PREFIX}password=other-madeup!",
            "é[REDACTED]!",
        ),
        (
            f"token=first-tail{SECRET_SUFFIX}",
            f"😀 token=other-tail{SECRET_SUFFIX}!",
            "😀 token=[REDACTED]!",
        ),
        (
            f"{SECRET_PREFIX}{HEADER}\nfirst\n{FOOTER}",
            f"({SECRET_PREFIX}{HEADER}\nother\n{FOOTER})",
            "([REDACTED])",
        ),
        (
            f"@host{SECRET_SUFFIX}",
            f"db://user:madeup@host{SECRET_SUFFIX}",
            "db://user:[REDACTED]",
        ),
        (
            f"<{SECRET_SUFFIX}>",
            f"token=<{SECRET_SUFFIX}>password: madeup-value",
            "token=[REDACTED]: [REDACTED]",
        ),
        (
            SECRET_PREFIX,
            f"{SECRET_PREFIX}| secret=far-from-the-cut",
            "| secret=far-from-the-cut",
        ),
        (
            f"{SECRET_PREFIX}secret=madeup-twice;",
            f"[{SECRET_PREFIX}secret=madeup-twice;]",
            "[]",
        ),
    ]
    earlier_texts, later_texts, expected = zip(*cases)
    df = with_conflicting_columns(
        documents_table(
            spark, [*enumerate(earlier_texts), *enumerate(later_texts, 100)]
        )
    )
    deduped_df = remove_repeated_passages_guarding_secrets(df)
    assert deduped_df.dtypes == df.dtypes
    assert rows(deduped_df, "doc_id", "text")[len(cases) :] == list(
        enumerate(expected, 100)
    )


def test_drops_only_documents_that_deduplication_reduces_below_min_words(spark):
    documents = [
        (1, SECRET_PREFIX),
        (2, SECRET_PREFIX),
        (3, f"one two {SECRET_PREFIX}"),
        (4, f"1\n2 3|{SECRET_PREFIX}"),
        (5, "short"),
    ]
    documents += edge_case_rows()
    deduped_df = remove_repeated_passages_guarding_secrets(
        documents_table(spark, documents), least_words=3
    )
    assert rows(deduped_df) == rows(
        documents_table(spark, [(1, SECRET_PREFIX), (4, "1\n2 3|"), *documents[4:]])
    )
