import re
from collections import Counter

from tests.llm.support import (
    documents_table,
    edge_case_rows,
    random_prose,
    with_conflicting_columns,
)
from tests.support import data_dir, get_executed_plan, rows
from tollscope.llm import quality_rules, queries
from tollscope.llm.__main__ import main
from tollscope.llm.corpus import read_table
from tollscope.llm.quality_rules import (
    RULES,
    filter_by_ledger,
    filter_by_rules,
    passes_policy,
    rule_ablations,
    rule_ledger,
    rule_mask,
    get_or_create_ledger,
    update_ledger,
)
from tollscope.runtime import create_small_dataframe

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(number, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        number,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def words(count, template="{}"):
    return [
        template.format("wo" + "".join(chr(97 + int(digit)) for digit in str(n)))
        for n in range(count)
    ]


def test_metrics_match_brute_force_on_edge_cases(spark):
    documents = [
        (1, "a a a a a a"),
        (2, "x\n \nx\n \nx \nx\r\n<é>"),
        (3, random_prose(1, 50) * 2),
        *edge_case_rows(),
    ]
    ledger_df = rule_ledger(with_conflicting_columns(documents_table(spark, documents)))
    assert Counter(rows(ledger_df, *BASE_COLUMNS)) == Counter(
        brute_force(*row) for row in documents
    )


def test_each_rule_fails_only_beyond_its_threshold(spark):
    # Synthetic low-quality text for this test.
    cases = [
        (words(50), []),
        (words(10), ["short"]),
        (words(9), ["too_few_words", "short"]),
        (words(45) + words(5), []),
        (words(44) + words(6), ["repeated_phrases"]),
        (words(45) + words(5, "{}#"), []),
        (words(44) + words(6, "{}#"), ["many_symbols"]),
        (words(34, "{}\n") + words(34, "{}\n")[:17:-1], ["repeated_lines"]),
        (words(50, "{}" + "x" * 13), ["odd_word_length"]),
        (words(30, "{0} {0}"), ["stuttering"]),
        (words(50, "{}AB"), ["shouting"]),
        (words(50, "{}!"), ["many_exclamations"]),
        (words(50, "{}12345"), ["mostly_digits"]),
        (words(50, "- {}\n"), ["mostly_bullets"]),
        (words(50, "{}…\n"), ["trailing_off"]),
        (words(50, "{}\ufffd"), ["garbled"]),
        (words(100_001), ["very_long"]),
    ]
    assert {rule for _, failed_rules in cases for rule in failed_rules} == set(RULES)
    ledger_df = rule_ledger(
        documents_table(
            spark, [(n, " ".join(text)) for n, (text, _) in enumerate(cases)]
        )
    )
    assert rows(ledger_df, "doc_id", "failed") == [
        (n, rule_mask(failed_rules)) for n, (_, failed_rules) in enumerate(cases)
    ]


def test_policies_and_ablations_require_only_the_failure_bitmask(spark):
    failed_rules = [
        [],
        [],
        ["short"],
        ["shouting"],
        ["shouting"],
        ["shouting", "repeated_phrases"],
    ]
    ledger_df = create_small_dataframe(
        spark, [(rule_mask(rules),) for rules in failed_rules], {"failed": "bigint"}
    )
    assert [
        ledger_df.filter(passes_policy(policy)).count()
        for policy in ("v1", "v2", "v2_strict")
    ] == [5, 3, 2]
    ablations = {row[:2]: row[2:] for row in rows(rule_ablations(ledger_df))}
    assert ablations["v2", "shouting"] == (True, 3, 2, 3, 5)
    assert ablations["v2", "repeated_phrases"] == (True, 1, 0, 3, 3)
    assert ablations["v2", "short"] == (False, 1, 1, 2, 3)
    assert rows(rule_ablations(rule_ledger(documents_table(spark, [])))) == []


def test_filter_computes_metrics_once_and_preserves_other_columns(spark):
    df = with_conflicting_columns(documents_table(spark, edge_case_rows()))
    filtered_df = filter_by_rules(df)
    assert filtered_df.columns == df.columns
    assert Counter(rows(filtered_df, "doc_id", "failed")) == {
        (9005, "theirs"): 1,
        (9050, "theirs"): 2,
        (None, "theirs"): 1,
    }
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_ablations_and_policies_reuse_persisted_ledger_without_recomputing_metrics(
    spark, tmp_path
):
    documents = [
        (1, random_prose(1, 60)),
        (1, "too short"),
        (2, random_prose(2, 20)),
        *edge_case_rows(),
    ]
    with_conflicting_columns(documents_table(spark, documents)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    df = read_table(spark, str(tmp_path), "documents")
    ledger_path = tmp_path / "ledger"
    (ledger_path / f"rules={len(RULES)}" / "attempt=000001").mkdir(parents=True)
    ledger_df = get_or_create_ledger(df, str(ledger_path))
    ablations_df = queries.quality_rule_ablations(
        spark, str(tmp_path), str(ledger_path)
    )
    assert all("attempt=000002" in file for file in ablations_df.inputFiles())
    assert rows(ablations_df) == rows(rule_ablations(rule_ledger(df)))
    for policy in ("v2", "v2_strict"):
        filtered_df = filter_by_ledger(df, ledger_df, policy)
        assert rows(filtered_df) == rows(filter_by_rules(df, policy))
        assert "Python" not in get_executed_plan(filtered_df)


def test_incremental_update_evaluates_only_new_and_changed_texts_and_flags_new_failures(
    spark, tmp_path, monkeypatch
):
    unchanged = [(1, random_prose(1, 60)), (2, "too short"), *edge_case_rows()]
    update_ledger(
        documents_table(
            spark, [*unchanged, (3, random_prose(3, 60)), (4, random_prose(4, 60))]
        ),
        str(tmp_path),
    )
    upserts = [
        (3, "now too short"),
        (5, "junk"),
        (5, "junk"),
        (6, random_prose(6, 60)),
        (None, "junk"),
    ]
    df = with_conflicting_columns(
        documents_table(spark, [*unchanged, unchanged[0], *upserts])
    )
    evaluated_rows = Counter()

    def spy_rule_ledger(documents, *passthrough_cols):
        evaluated_rows.update(rows(documents, "doc_id", "text"))
        return rule_ledger(documents, *passthrough_cols)

    monkeypatch.setattr(quality_rules, "rule_ledger", spy_rule_ledger)
    ledger_df = update_ledger(df, str(tmp_path))
    assert rows(get_or_create_ledger(df, str(tmp_path))) == rows(
        ledger_df
    ) and evaluated_rows == Counter(upserts)
    assert rows(ledger_df.drop("text_hash")) == rows(rule_ledger(df))
    assert rows(filter_by_ledger(df, ledger_df)) == rows(filter_by_rules(df))
    assert rows(update_ledger(documents_table(spark, []), str(tmp_path))) == []


def test_query_matches_brute_force_and_quality_labels(spark):
    input_dir = data_dir("sf0.01")
    result_df = queries.quality_rules(spark, input_dir)
    expected = [
        brute_force(*row)
        for row in rows(read_table(spark, input_dir, "documents"), "doc_id", "text")
    ]
    assert rows(result_df, *BASE_COLUMNS, "base_failed") == [
        (*row, row[1] < 10 or 5 * row[5] > row[1]) for row in expected
    ]
    labeled_df = result_df.join(read_table(spark, input_dir, "labels"), "doc_id")
    assert all(
        kept == (quality and not failed)
        for quality, failed, kept in rows(labeled_df, "quality", "base_failed", "kept")
    )


def test_cli_writes_ablations_for_input_directory(spark, tmp_path):
    documents_table(spark, [(1, random_prose(1, 60)), (2, "too short")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["quality_rule_ablations", str(tmp_path), str(tmp_path / "out")])
    assert ("v1", "too_few_words", True, 1, 1, 1, 2) in rows(
        spark.read.parquet(str(tmp_path / "out"))
    )
