import random
import subprocess
import sys
from itertools import product

import pytest

from tests.llm.support import (
    documents_table,
    edge_case_rows,
    random_prose,
    with_conflicting_columns,
)
from tests.support import data_dir, rows
from tollscope.llm import queries
from tollscope.llm.corpus import read_table, distribute_package
from tollscope.llm.license_scan import (
    PLACEHOLDER_PATTERN,
    TemplateIndex,
    find_licenses,
    word_bigrams,
)
from tollscope.llm.license_templates import MIT_TEXT, TEMPLATES

CATALOGUE = TemplateIndex(TEMPLATES, 85)
FULL_TEXTS = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))
GNU_HEADER = """This library is free software; you can redistribute it and/or modify it under the terms of the
GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at
your option) any later version."""


def match_license_names(text):
    return [name for name, *_ in CATALOGUE.matches(text.encode())]


def test_matches_every_template_embedded_in_other_text():
    for name, text in TEMPLATES:
        rendered = PLACEHOLDER_PATTERN.sub("the Made-Up Society for Tests", text)
        document = f"{random_prose(1, 30)} {rendered.upper().replace(' ', ' # ')} {random_prose(2, 30)}"
        assert [match[:2] for match in CATALOGUE.matches(document.encode())] == [
            (name, 1.0)
        ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.",
            ["MPL-1.1"],
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 7.",
            [],
        ),
        (GNU_HEADER.format("Library General", "2"), ["LGPL-2.0"]),
        (GNU_HEADER.format("Lesser General", "2.1"), ["LGPL-2.1"]),
        (GNU_HEADER.format("General", "1"), ["GPL-1.0"]),
        ("Licensed under the GNU General Public License v3.0", ["GPL-3.0"]),
        ("Licensed under the GNU General Public License.", ["GPL"]),
        ("Licensed under CC BY-NC-SA 3.0", ["CC-BY-NC-SA-3.0"]),
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1"]),
        ("SPDX-License-Identifier: (MIT OR Apache-2.0)", ["Apache-2.0", "MIT"]),
    ],
)
def test_license_names_and_versions_require_exact_match(text, expected):
    assert match_license_names(text) == expected


@pytest.mark.parametrize(
    "name",
    "BSD-2-Clause BSD-3-Clause GPL-1.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 GFDL-1.2 Artistic-1.0-Perl MPL-2.0".split(),
)
def test_edited_license_suppresses_matches_for_licenses_it_contains_or_mentions(name):
    # Deliberately corrupted for this test.
    words = PLACEHOLDER_PATTERN.sub(
        "The Regents of the University of Nowhere", FULL_TEXTS[name]
    ).split()
    words[-20:100:-70] = ["garbled"] * len(words[-20:100:-70])
    assert match_license_names(" ".join(words)) == [name]
    assert match_license_names(
        f"Released under the MIT License. {' '.join(words)}"
    ) == [name, "MIT"]


def test_rejects_template_markup_with_too_few_words():
    with pytest.raises(ValueError, match="under two words"):
        TemplateIndex([("made-up", "Copyright <<holder>> and nobody else")], 85)


def test_overlapping_template_ranking_matches_brute_force():
    rng = random.Random(3)
    words = ["".join(pair) for pair in product("bcdfgk", "aeiou")]
    templates = {
        "short": words[:10],
        "long": words[:16],
        "variant": words[:8] + words[16:24],
    }
    index = TemplateIndex(
        [(name, " ".join(tokens)) for name, tokens in templates.items()], 70
    )
    matched_names = set()
    for _ in range(300):
        # One of the templates, randomly corrupted for this test.
        corrupted = list(rng.choice(list(templates.values())))
        for replacement in rng.sample(words[24:], rng.randrange(4)):
            corrupted[rng.randrange(len(corrupted))] = replacement
        bigrams, candidates = word_bigrams(" ".join(corrupted)), []
        passages = [
            set(bigrams[start:end])
            for end in range(len(bigrams) + 1)
            for start in range(end)
        ]
        for name, tokens in templates.items():
            target = set(word_bigrams(" ".join(tokens)))
            dice, net_overlap = max(
                (
                    2 * len(passage & target) / (len(passage) + len(target)),
                    len(passage & target) - len(passage ^ target),
                )
                for passage in passages
            )
            candidates += [(-net_overlap, -dice, name)] if dice >= 0.7 else []
        expected = [name for *_, name in sorted(candidates)[:1]]
        assert [
            name for name, *_ in index.matches(" ".join(corrupted).encode())
        ] == expected
        matched_names.update(expected)
    assert matched_names == templates.keys()


def test_pruned_search_matches_brute_force():
    rng = random.Random(7)
    template = [f"term{n}" for n in range(16)]
    index = TemplateIndex([("made-up", " ".join(template))], 70)
    target = set(word_bigrams(" ".join(template)))
    for _ in range(300):
        # A copy of the template, randomly corrupted for this test.
        words = list(template)
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = [
                f"other{rng.randrange(999)}" for _ in range(rng.randrange(3))
            ]
        bigrams = word_bigrams(" ".join(words))
        passages = [
            set(bigrams[start:end])
            for end in range(len(bigrams) + 1)
            for start in range(end)
        ]
        best_dice = max(
            2 * len(passage & target) / (len(passage) + len(target))
            for passage in passages
        )
        actual = [dice for _, dice, _, _ in index.matches(" ".join(words).encode())]
        assert actual == ([best_dice] if best_dice >= 0.7 else [])


def test_matches_include_offsets_and_edge_case_rows_have_no_matches(spark):
    documents = [
        (1, "😀 Released under the MIT\nLicence. All rights reserved."),
        (2, random_prose("long", 30_000) + MIT_TEXT.replace("any person", "anybody")),
        (3, "He has a licence to fish, and all rights to the lake."),
    ]
    results = find_licenses(
        with_conflicting_columns(documents_table(spark, documents + edge_case_rows()))
    ).collect()
    first, second = sorted(row for row in results if row.license)
    assert first.licenses == ["All-Rights-Reserved", "MIT"]
    assert first.matches == [("MIT", 1.0, 2, 32), ("All-Rights-Reserved", 1.0, 34, 53)]
    assert (second.license, second.dice) == ("MIT", pytest.approx(0.98, abs=0.01))
    assert [row[1:] for row in results if not row.license] == [(None, None, [], [])] * (
        1 + len(edge_case_rows())
    )
    assert rows(find_licenses(documents_table(spark, []))) == []


def test_executor_archive_includes_all_templates(spark):
    distribute_package(spark)
    [archive] = [
        path for path in sys.path if "/tollscope-" in path and path.endswith(".zip")
    ]
    program = f"""import sys; sys.path.insert(0, {archive!r})
from tollscope.llm.license_templates import TEMPLATES; print(len(TEMPLATES))"""
    assert int(subprocess.check_output([sys.executable, "-I", "-c", program])) == len(
        TEMPLATES
    )


def test_query_finds_exactly_the_declared_licenses(spark):
    notices = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache",
        "GPL-3.0": "GNU",
        "CC-BY-NC-4.0": "CC BY-NC",
    }
    notices["All-Rights-Reserved"] = "All rights reserved"
    input_dir = data_dir("sf0.01")
    assert rows(queries.license_scan(spark, input_dir), "doc_id", "licenses") == [
        (
            doc_id,
            tuple(sorted(name for name, notice in notices.items() if notice in text)),
        )
        for doc_id, text in rows(
            read_table(spark, input_dir, "documents"), "doc_id", "text"
        )
    ]
