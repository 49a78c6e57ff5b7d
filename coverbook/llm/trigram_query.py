"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular expression matching with a trigram index" (2012), using the parse
tree from Python's ``re``. Trigrams are lower-case ASCII. Constructs that are unsupported, or that
Java and Python interpret differently, are treated as matching any text to avoid false negatives.
"""

import re
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of literal strings that a subpattern may expand to.
MAX_EXPANSIONS = 12


@dataclass(frozen=True)
class AllOf:
    """A conjunction: every subquery must match. With no subqueries, it matches any text."""

    parts: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    """A disjunction: at least one subquery must match."""

    parts: tuple["Query", ...]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(())


def derive_query(pattern: str) -> Query:
    """Return a query that all matching texts satisfy; ``MATCH_ALL`` if no trigram is required."""
    try:
        with warnings.catch_warnings(action="error", category=FutureWarning):
            tree = syntax.parse(pattern, re.ASCII)
        _check_flags(tree.state.flags)
        return _sequence_query(tree)
    except (re.error, FutureWarning, ValueError):
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    """Return the trigrams referenced by ``query``."""
    if isinstance(query, str):
        return {query}
    return set().union(*map(trigrams_of, query.parts))


def _all_of(subqueries: Iterable[Query]) -> Query:
    required = tuple(
        dict.fromkeys(subquery for subquery in subqueries if subquery != MATCH_ALL)
    )
    return required[0] if len(required) == 1 else AllOf(required)


def _any_of(subqueries: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(subqueries))
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return alternatives[0] if len(alternatives) == 1 else AnyOf(alternatives)


def _literals_query(literals: set[str]) -> Query:
    minimal = [
        lit for lit in sorted(literals) if not any(s in lit for s in literals - {lit})
    ]
    return _any_of(
        _all_of(lit[i : i + 3] for i in range(len(lit) - 2)) for lit in minimal
    )


def _sequence_query(nodes: Iterable) -> Query:
    clauses, prefixes = [], {""}
    for node in _flatten_groups(nodes):
        expansions = _expand_node(node)
        if extended := _concat_expansions(prefixes, expansions):
            prefixes = extended
        else:
            clauses += [
                _literals_query(prefixes),
                MATCH_ALL if expansions else _unexpanded_node_query(node),
            ]
            prefixes = expansions or {""}
    return _all_of([*clauses, _literals_query(prefixes)])


def _unexpanded_node_query(node: tuple) -> Query:
    """Build the query for a node that matches too many strings to expand."""
    match node:
        case syntax.BRANCH, (_, branches):
            return _any_of(map(_sequence_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_reps,
            _,
            body,
        ):
            body_query = _sequence_query(body)
            return body_query if min_reps else MATCH_ALL
    return MATCH_ALL


def _expand_node(node: tuple) -> set[str] | None:
    """Return all strings a node matches, lower-cased, or ``None`` if too many or unknown."""
    match node:
        case syntax.LITERAL, code_point:
            return _expand_code_points([code_point])
        case syntax.IN, members:
            return _expand_character_class(members)
        case syntax.AT, _:
            return {""}
        case syntax.ASSERT | syntax.ASSERT_NOT, (_, body):
            _sequence_query(body)
            return {""}
        case syntax.BRANCH, (_, branches):
            return _union_expansions(map(_expand_sequence, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_reps, max_reps, body) if (
            max_reps <= MAX_EXPANSIONS
        ):
            return _union_expansions(
                _expand_sequence(list(body) * n) for n in range(min_reps, max_reps + 1)
            )
    return None


def _expand_sequence(nodes: Iterable) -> set[str] | None:
    expansions = {""}
    for node in _flatten_groups(nodes):
        expansions = _concat_expansions(expansions, _expand_node(node))
    return expansions


def _expand_character_class(members: list[tuple]) -> set[str] | None:
    if (syntax.LITERAL, ord("[")) in members:
        raise ValueError("Java reads this as a nested class")
    return _union_expansions(
        (
            _expand_code_points(range(value[0], value[1] + 1))
            if opcode is syntax.RANGE
            else _expand_node((opcode, value))
        )
        for opcode, value in members
    )


def _expand_code_points(code_points: list[int] | range) -> set[str] | None:
    all_printable = all(0x20 <= code < 0x7F for code in code_points)
    return {chr(code).lower() for code in code_points} if all_printable else None


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if not prefixes or not suffixes or len(prefixes) * len(suffixes) > MAX_EXPANSIONS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    if None in alternatives:
        return None
    union = set().union(*alternatives)
    return union if len(union) <= MAX_EXPANSIONS else None


def _flatten_groups(nodes: Iterable) -> Iterator[tuple]:
    for opcode, value in nodes:
        if opcode is syntax.SUBPATTERN:
            _, flags, _, body = value
            _check_flags(flags)
            yield from _flatten_groups(body)
        else:
            yield opcode, value


def _check_flags(flags: int) -> None:
    if flags & (re.UNICODE | re.VERBOSE):
        raise ValueError("Java gives these flags another meaning")
