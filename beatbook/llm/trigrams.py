"""Boolean trigram queries for regular expressions, and an inverted index to evaluate them.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three
bytes of UTF-8 with A-Z lowercased. A query may produce false positives relative to its pattern, but
never false negatives.
"""

import re
from collections.abc import Iterable
from functools import reduce
from re import _constants as opcodes
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatbook.llm.batches import flatten_strings, find_runs
from beatbook.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum size of a subpattern's exact string set. Larger sets fall back to a trigram query,
# which may be a full scan.
_MAX_EXACT_STRINGS = 12

# Under Unicode case folding, these ASCII letters also match non-ASCII letters.
_UNICODE_FOLDING_LETTERS = "iks"


class Query(NamedTuple):
    """A boolean query over trigrams and subqueries: AND if ``needs_all`` is set, otherwise OR."""

    needs_all: bool
    terms: frozenset["bytes | Query"]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query and its subqueries."""
        return set().union(
            *({t} if isinstance(t, bytes) else t.trigrams() for t in self.terms)
        )


FULL_SCAN = Query(True, frozenset())

# Analysis result for a subpattern: the exact set of strings it can match, or a trigram query.
_MatchInfo = set[bytes] | Query


def build_trigram_query(pattern: re.Pattern[str]) -> Query:
    """Build a query that every match must satisfy, or :data:`FULL_SCAN` if unconstrained."""
    return _as_query(
        _analyse_sequence(parser.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


class TrigramIndex:
    """An inverted index from the given trigrams to sorted posting lists of text indices."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]) -> None:
        self._everything = np.arange(len(texts))
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[int.from_bytes(trigram) for trigram in trigrams]] = True

        data, offsets = flatten_strings(pc.ascii_lower(texts))
        data = data.astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        positions = np.flatnonzero(is_indexed[codes])
        text_ids = offsets.searchsorted(positions, "right") - 1
        in_bounds = positions + 3 <= offsets[text_ids + 1]
        entries = np.unique(
            codes[positions[in_bounds]].astype(np.int64) << 32 | text_ids[in_bounds]
        )
        codes, text_ids = np.divmod(entries, 1 << 32)
        self._postings = {
            int(codes[a]).to_bytes(3): text_ids[a:b] for a, b in find_runs(codes)
        }

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return indices of texts that satisfy the query, merging shorter posting lists first."""
        if isinstance(query, bytes):
            return self._postings.get(query, self._everything[:0])
        postings = sorted(map(self.candidates, query.terms), key=len)
        combine = np.intersect1d if query.needs_all else np.union1d
        return reduce(combine, postings or [self._everything])


def _analyse_sequence(nodes: Iterable[tuple], flags: int) -> _MatchInfo:
    """Concatenate adjacent exact string sets up to the size limit, then AND the segments."""
    conjuncts, exact_strings = [], {b""}
    for opcode, argument in nodes:
        match_info = _analyse_node(opcode, argument, flags)
        if isinstance(match_info, Query):
            conjuncts += [exact_strings, match_info]
            exact_strings = {b""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_node(opcode: int, argument, flags: int) -> _MatchInfo:
    match opcode:
        case opcodes.LITERAL:
            return _analyse_character(chr(argument), flags)
        case opcodes.RANGE if argument[1] - argument[0] < _MAX_EXACT_STRINGS:
            return _analyse_alternation(
                _analyse_character(chr(c), flags)
                for c in range(argument[0], argument[1] + 1)
            )
        case opcodes.IN:
            return _analyse_alternation(
                _analyse_node(*member, flags) for member in argument
            )
        case opcodes.BRANCH:
            return _analyse_alternation(
                _analyse_sequence(branch, flags) for branch in argument[1]
            )
        case opcodes.SUBPATTERN:
            _, added_flags, removed_flags, nodes = argument
            return _analyse_sequence(nodes, (flags | added_flags) & ~removed_flags)
        case opcodes.MAX_REPEAT | opcodes.MIN_REPEAT | opcodes.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, nodes = argument
            match_info = _analyse_sequence(nodes, flags)
            if max_repeats == 1:
                return (
                    match_info
                    if min_repeats
                    else _analyse_alternation([match_info, {b""}])
                )
            return _as_query(match_info) if min_repeats else FULL_SCAN
        case opcodes.AT | opcodes.ASSERT | opcodes.ASSERT_NOT:
            return {b""}
    return FULL_SCAN


def _analyse_character(character: str, flags: int) -> _MatchInfo:
    if flags & re.IGNORECASE and flags & re.UNICODE:
        if not character.isascii() or character.lower() in _UNICODE_FOLDING_LETTERS:
            return FULL_SCAN
    return {character.encode(errors="surrogatepass").lower()}


def _analyse_alternation(branches: Iterable[_MatchInfo]) -> _MatchInfo:
    branches = list(branches)
    if not any(isinstance(branch, Query) for branch in branches):
        if len(exact_strings := set().union(*branches)) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, branches))


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = (query.terms if query.needs_all else {query} for query in queries)
    return Query(True, frozenset().union(*terms))


def _any_of(queries: Iterable[Query]) -> Query:
    queries = frozenset(queries)
    if FULL_SCAN in queries:
        return FULL_SCAN
    return next(iter(queries)) if len(queries) == 1 else Query(False, queries)
