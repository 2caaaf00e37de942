"""Derive the trigrams that a text must contain to match a regular expression.

See Cox, "Regular Expression Matching with a Trigram Index", 2012. The condition may produce false
positives, but never false negatives. Trigrams are lowercase and ASCII only.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _parser as syntax
from typing import NamedTuple

# Subpatterns that expand to more strings than these limits are treated as wildcards.
MAX_EXPANSIONS = 32
MAX_CHAR_CLASS_SIZE = 6


class TrigramCondition(NamedTuple):
    """An AND or OR of trigrams and nested conditions. An empty AND is always true."""

    needs_all: bool
    parts: frozenset[TrigramCondition | str]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


ALWAYS_TRUE = TrigramCondition(True, frozenset())


def trigram_condition(pattern: str) -> TrigramCondition:
    """Return the condition implied by ``pattern``, or :data:`ALWAYS_TRUE` if there is none or Python can't parse it."""
    try:
        return _condition_from_sequence(syntax.parse(pattern))
    except re.error:
        return ALWAYS_TRUE


def _all_of(operands: Iterable[TrigramCondition | str]) -> TrigramCondition:
    return TrigramCondition(True, frozenset(operands) - {ALWAYS_TRUE})


def _any_of(operands: Iterable[TrigramCondition]) -> TrigramCondition:
    alternatives = frozenset(operands)
    return (
        ALWAYS_TRUE
        if ALWAYS_TRUE in alternatives
        else TrigramCondition(False, alternatives)
    )


def _condition_from_expansions(expansions: set[str]) -> TrigramCondition:
    minimal = [
        text
        for text in expansions
        if not any(other in text for other in expansions - {text})
    ]
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in minimal
    )


def _condition_from_sequence(nodes) -> TrigramCondition:
    """Expand the longest possible runs of nodes into literal strings, and recurse into the nodes between them."""
    conditions, current_run = [], {""}
    for node in nodes:
        expansions = _spellings(node)
        if extended_run := _concat_expansions(current_run, expansions):
            current_run = extended_run
        else:
            conditions += [
                _condition_from_expansions(current_run),
                ALWAYS_TRUE if expansions else _condition_from_node(node),
            ]
            current_run = expansions or {""}
    return _all_of([*conditions, _condition_from_expansions(current_run)])


def _condition_from_node(node) -> TrigramCondition:
    match node:
        case syntax.SUBPATTERN, (_, _, _, inner):
            return _condition_from_sequence(inner)
        case syntax.BRANCH, (_, alternatives):
            return _any_of(map(_condition_from_sequence, alternatives))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            _,
            inner,
        ):
            return _condition_from_sequence(list(inner) * min(min_count, 3))
    return ALWAYS_TRUE


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if not prefixes or not suffixes or len(prefixes) * len(suffixes) > MAX_EXPANSIONS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _expand_sequence(nodes) -> set[str] | None:
    expansions = {""}
    for node in nodes:
        expansions = _concat_expansions(expansions, _spellings(node))
    return expansions


def _union_expansions(
    alternatives: Iterable[set[str] | None], max_size: int = MAX_EXPANSIONS
) -> set[str] | None:
    expansion_sets = list(alternatives)
    return (
        merged
        if all(expansion_sets)
        and len(merged := set().union(*expansion_sets)) <= max_size
        else None
    )


def _spellings(node) -> set[str] | None:
    """Return every string that ``node`` matches, or ``None`` if they can't be enumerated within the limits."""
    match node:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (first, last) if last < 128:
            return {chr(code).lower() for code in range(first, last + 1)}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
        case syntax.IN, members:
            return _union_expansions(map(_spellings, members), MAX_CHAR_CLASS_SIZE)
        case syntax.SUBPATTERN, (_, _, _, inner):
            return _expand_sequence(inner)
        case syntax.BRANCH, (_, alternatives):
            return _union_expansions(map(_expand_sequence, alternatives))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, max_count, inner) if (
            max_count <= 3
        ):
            return _union_expansions(
                _expand_sequence(list(inner) * count)
                for count in range(min_count, max_count + 1)
            )
    return None
