"""Licence detection using the Dice coefficient of word bigrams between documents and templates.

A licence is usually a small part of a document, so templates are compared with passages. Sets of sizes
``s`` and ``t`` can reach a coefficient of ``d`` only if each is at least ``d / (2 - d)`` times the other.
This bound is used first to prune templates that share too few bigrams with the whole text, and then to limit
the passage length.

Templates support two kinds of markup. A *placeholder*, ``<<holder>>``, matches a few variable words, which
are excluded from the score. A *key term*, ``[[version 2]]``, must match exactly, since a single word can
distinguish two licences. Key terms and the text on each side of a placeholder need at least two words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.llm.arrays import lengths_to_offsets
from tollscope.llm.corpus import doc_id, make_text_udf, text_or_empty
from tollscope.llm.license_templates import TEMPLATES

Bigram = tuple[str, str]

WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
PLACEHOLDER_PATTERN = re.compile(r"<<\w+>>")
KEY_TERM_PATTERN = re.compile(r"\[\[(.+?)\]\]", re.DOTALL)
MAX_PLACEHOLDER_WORDS = 16
# Maps spellings that vary between copies of a licence to the canonical form used for comparison.
SPELLING_NORMALIZATIONS = {
    "licenc": "licens",
    "authoris": "authoriz",
    "organis": "organiz",
    " v ": " version ",
    ".0 ": " ",
}
MATCHES_SCHEMA = "array<struct<license:string,dice:double,start:long,end:long>>"


def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice_percent: int = 85,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` and its ``dice``, all ``licenses``, and ``matches``.

    ``templates`` holds (licence name, text) pairs. A match is a passage, from ``start`` to ``end`` in code
    points, whose coefficient reaches ``min_dice_percent``; case, punctuation and line breaks are ignored.

    The most specific match ranks first and suppresses those it contains, such as a shorter licence with the
    same clauses, or one that it only mentions. Specificity is the number of shared bigrams minus the number
    that differ; ties are broken by higher coefficient, then by name and position.

    If nothing matches, as with null and empty texts, ``license`` and ``dice`` are null and the arrays are
    empty. Long texts are scanned in full, and duplicate rows are scanned independently. Other columns are
    ignored, and empty input returns no rows.
    """
    match_udf = make_text_udf(
        documents.sparkSession,
        TemplateIndex(templates, min_dice_percent).matches,
        MATCHES_SCHEMA,
    )
    best_match = F.get("matches", 0)
    return documents.select(
        doc_id(), match_udf(text_or_empty()).alias("matches")
    ).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def word_bigrams(text: str) -> list[Bigram]:
    normalized = f" {' '.join(WORD_PATTERN.findall(text)).lower()} "
    for variant, canonical in SPELLING_NORMALIZATIONS.items():
        normalized = normalized.replace(variant, canonical)
    return list(pairwise(normalized.split()))


class LicenseTemplate(NamedTuple):
    """A parsed template: its bigrams, its key term bigrams, and the two bigrams around each placeholder."""

    license: str
    length: int
    bigrams: frozenset[Bigram]
    terms: frozenset[Bigram]
    fields: list[tuple[Bigram, Bigram]]

    @classmethod
    def parse(cls, name: str, text: str) -> LicenseTemplate:
        segments = [
            word_bigrams(segment) for segment in PLACEHOLDER_PATTERN.split(text)
        ]
        key_terms = [word_bigrams(term) for term in KEY_TERM_PATTERN.findall(text)]
        if not all(segments + key_terms):
            raise ValueError(
                f"A template of {name} has a term, or a side of a field, of under two words"
            )
        placeholders = [(before[-1], after[0]) for before, after in pairwise(segments)]
        return cls(
            name,
            sum(map(len, segments)),
            frozenset(chain(*segments)),
            frozenset(chain(*key_terms)),
            placeholders,
        )


class PassageMatch(NamedTuple):
    """A match, with positions of the bigrams compared (``places``) and identifying the licence (``telling``)."""

    evidence: int
    dice: float
    license: str
    places: np.ndarray
    telling: np.ndarray


class TemplateIndex:
    """Parsed templates, with an inverted index from each bigram to the templates that contain it."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_dice_percent: int):
        self.percent = min_dice_percent
        self.templates = [LicenseTemplate.parse(name, text) for name, text in templates]
        self.holders = defaultdict(list)
        for index, template in enumerate(self.templates):
            for bigram in template.bigrams:
                self.holders[bigram].append(index)

    def matches(self, text_bytes: bytes) -> list[tuple[str, float, int, int]]:
        text = text_bytes.decode(errors="replace")
        bigrams = word_bigrams(text)
        known_bigrams = self.holders.keys() & bigrams
        hit_counts = Counter(chain.from_iterable(map(self.holders.get, known_bigrams)))
        prefiltered = (
            self.templates[i]
            for i in hit_counts
            if self._in_reach(self.templates[i], hit_counts[i])
        )
        candidates = [
            template for template in prefiltered if template.terms <= known_bigrams
        ]
        if not candidates:
            return []
        encoded_text, passages = _EncodedText(bigrams), []
        for template in candidates:
            passages += _suppress_overlapping_matches(
                sorted(
                    self._passages(encoded_text, template),
                    key=lambda match: -match.dice,
                )
            )
        passages.sort(
            key=lambda match: (
                -match.evidence,
                -match.dice,
                match.license,
                match.places[0],
            )
        )
        word_spans = [word.span() for word in WORD_PATTERN.finditer(text)]
        return [
            (name, dice, word_spans[positions[0]][0], word_spans[positions[-1] + 1][1])
            for _, dice, name, positions, _ in _suppress_overlapping_matches(passages)
        ]

    def _in_reach(
        self, template: LicenseTemplate, hit_count: int | np.ndarray
    ) -> bool | np.ndarray:
        return (200 - self.percent) * hit_count >= self.percent * len(template.bigrams)

    def _passages(
        self, text: _EncodedText, template: LicenseTemplate
    ) -> Iterator[PassageMatch]:
        """Yield the best match, if any, from each position where a run of the template's bigrams starts."""
        positions = text.outside(template.fields)
        is_hit = text.among(template.bigrams)[positions]
        is_key_term = text.among(template.terms)[positions]
        previous = _previous_occurrences(text.codes[positions])
        cumulative_hits = lengths_to_offsets(is_hit)
        max_length = template.length * (200 - self.percent) // self.percent
        starts = np.flatnonzero(is_hit & np.diff(is_hit, prepend=False))
        hit_counts = (
            cumulative_hits.take(starts + max_length, mode="clip")
            - cumulative_hits[starts]
        )
        for start in starts[self._in_reach(template, hit_counts)]:
            window = slice(start, start + max_length)
            is_new = previous[window] < start
            shared_counts = np.cumsum(is_new & is_hit[window])
            total_sizes = np.cumsum(is_new) + len(template.bigrams)
            shared_counts[
                np.cumsum(is_new & is_key_term[window]) < len(template.terms)
            ] = 0
            best_end = np.argmax(shared_counts / total_sizes)
            if 200 * shared_counts[best_end] >= self.percent * total_sizes[best_end]:
                match_positions = positions[window][: best_end + 1]
                key_positions = (
                    match_positions[is_key_term[window][: best_end + 1]]
                    if template.terms
                    else match_positions
                )
                specificity = 3 * shared_counts[best_end] - total_sizes[best_end]
                dice = float(2 * shared_counts[best_end] / total_sizes[best_end])
                yield PassageMatch(
                    specificity, dice, template.license, match_positions, key_positions
                )


class _EncodedText:
    """A text's bigrams, dictionary-encoded as integers."""

    def __init__(self, bigrams: list[Bigram]):
        self._numbers: dict[Bigram, int] = {}
        self.codes = np.array(
            [self._numbers.setdefault(bigram, len(self._numbers)) for bigram in bigrams]
        )

    def among(self, bigrams: frozenset[Bigram] | set[Bigram]) -> np.ndarray:
        return np.isin(
            self.codes, [self._numbers.get(bigram, -1) for bigram in bigrams]
        )

    def outside(self, placeholders: list[tuple[Bigram, Bigram]]) -> np.ndarray:
        """Return the positions of the bigrams that are not part of a placeholder's value."""
        keep_mask = np.ones(len(self.codes), bool)
        for before, after in placeholders:
            is_closing = self.among({after})
            for start in np.flatnonzero(self.among({before})) + 1:
                if len(
                    ends := np.flatnonzero(
                        is_closing[start : start + MAX_PLACEHOLDER_WORDS + 2]
                    )
                ):
                    keep_mask[start : start + ends[0]] = False
        return np.flatnonzero(keep_mask)


def _suppress_overlapping_matches(
    ranked_matches: list[PassageMatch],
) -> Iterator[PassageMatch]:
    covered_positions: set[int] = set()
    for match in ranked_matches:
        if covered_positions.isdisjoint(match.telling.tolist()):
            covered_positions.update(match.places.tolist())
            yield match


def _previous_occurrences(codes: np.ndarray) -> np.ndarray:
    """Return the index of the previous occurrence of each code, or -1 if there is none."""
    order = codes.argsort(kind="stable")
    previous = np.full(len(codes), -1)
    is_repeat = codes[order[1:]] == codes[order[:-1]]
    previous[order[1:][is_repeat]] = order[:-1][is_repeat]
    return previous
