"""A trigram inverted index and Boolean queries that prefilter documents for regex search (Cox, 2012)."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    lower,
    sequence,
    shiftright,
    substring,
    when,
)

# Expansion limits: the number of exact strings enumerated for a pattern, and the size of a character class or range.
_MOST_STRINGS, _MOST_CHARACTERS = 64, 8
# Syntax that differs between Java, which runs the patterns, and Python, which parses them here.
_UNSUPPORTED_SYNTAX = re.compile(r"&&|\\[v0]|\[[^\]]*\[|\(\?[a-zA-Z]*[ux]")


@dataclass(frozen=True)
class Query:
    """A Boolean query: the AND of ``terms`` if ``needs_all``, otherwise their OR. A term is a trigram or a subquery."""

    needs_all: bool
    terms: frozenset["Query | str"]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by this query and its subqueries."""
        return set().union(
            *({term} if isinstance(term, str) else term.trigrams for term in self.terms)
        )


MATCH_ALL = Query(True, frozenset())
# The exact set of lower-cased strings a subpattern can match, if small; otherwise a query that every match satisfies.
_MatchInfo = frozenset[str] | Query


def all_of(queries: Iterable[Query]) -> Query:
    """Combine queries with AND, flattening nested conjunctions."""
    return Query(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def any_of(queries: Iterable[Query]) -> Query:
    """Combine queries with OR, dropping branches that are subsumed by a less restrictive one."""
    branches = {all_of([query]) for query in queries}
    minimal = frozenset(
        branch
        for branch in branches
        if not any(other.terms < branch.terms for other in branches)
    )
    return next(iter(minimal)) if len(minimal) == 1 else Query(False, minimal)


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _as_query(match_info: _MatchInfo) -> Query:
    if isinstance(match_info, Query):
        return match_info
    return any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in match_info
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Expand adjacent nodes into the cross product of their strings, up to the limit, and AND the resulting runs."""
    required, strings = [], frozenset([""])
    for match_info in (_analyze_node(*node) for node in nodes):
        if isinstance(match_info, Query):
            required, strings = [*required, strings, match_info], frozenset([""])
        elif len(strings) * len(match_info) > _MOST_STRINGS:
            required, strings = [*required, strings], match_info
        else:
            strings = frozenset(
                prefix + suffix for prefix in strings for suffix in match_info
            )
    return all_of(map(_as_query, [*required, strings])) if required else strings


def _analyze_node(op: object, argument) -> _MatchInfo:
    match op:
        case ops.LITERAL if argument < 128:
            return frozenset(chr(argument).lower())
        case ops.RANGE if argument[1] - argument[0] < _MOST_CHARACTERS:
            return _analyze_alternation(
                [
                    _analyze_node(ops.LITERAL, code)
                    for code in range(argument[0], argument[1] + 1)
                ]
            )
        case ops.IN if len(argument) <= _MOST_CHARACTERS:
            return _analyze_alternation([_analyze_node(*member) for member in argument])
        case ops.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case ops.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case ops.MAX_REPEAT | ops.MIN_REPEAT | ops.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if min_repeats:
                return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
            return (
                _analyze_alternation([frozenset([""]), _analyze_sequence(body)])
                if max_repeats == 1
                else MATCH_ALL
            )
        case ops.AT | ops.ASSERT | ops.ASSERT_NOT:
            return frozenset([""])
    return MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if any(isinstance(branch, Query) for branch in branches):
        return any_of(map(_as_query, branches))
    return frozenset().union(*branches)


def posting_slot(doc_id: Column) -> tuple[Column, Column]:
    """Return a document's block of 64 ids and its bit position within that block. A null id is treated as 0."""
    numeric_id = coalesce(doc_id.cast("long"), lit(0))
    return shiftright(numeric_id, 6), numeric_id.bitwiseAND(63).cast("int")


def build_trigram_index(
    docs: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Build posting lists, with one ``docs`` bitmap per ``trigram`` (three bytes of lower-cased text) and ``block``.

    By default all trigrams are indexed, for reuse across scans. For a single scan, pass only the ``trigrams`` it needs.
    """
    block, bit = posting_slot(col("doc_id"))
    doc_mask = call_function("shiftleft", lit(1).cast("long"), bit)
    lowercased = docs.select(
        block.alias("block"),
        doc_mask.alias("docs"),
        lower("text").cast("binary").alias("bytes"),
    )
    positions = lowercased.withColumn(
        "at", explode(sequence(lit(1), greatest(length("bytes") - 2, lit(1))))
    )
    postings = positions.select(
        substring("bytes", col("at"), 3).alias("trigram"), "block", "docs"
    )
    trigram_filter = (
        length("trigram") == 3
        if trigrams is None
        else col("trigram").cast("string").isin(sorted(trigrams))
    )
    return (
        postings.filter(trigram_filter)
        .groupBy("trigram", "block")
        .agg(bit_or("docs").alias("docs"))
    )


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` that contains a candidate document, with a ``candidates_n`` bitmap for each query ``n``."""

    def build_bitmap(term: Query | str) -> Column:
        if isinstance(term, str):
            return bit_or(
                when(col("trigram") == lit(term).cast("binary"), col("docs")).otherwise(
                    0
                )
            )
        operands = [build_bitmap(subterm) for subterm in term.terms]
        return reduce(
            lambda left, right: (
                left.bitwiseAND(right) if term.needs_all else left.bitwiseOR(right)
            ),
            operands,
        )

    trigrams = sorted(set().union(*(query.trigrams for query in queries)))
    bitmaps = {
        f"candidates_{i}": build_bitmap(query) for i, query in enumerate(queries)
    }
    postings = index.filter(col("trigram").cast("string").isin(trigrams))
    blocks = postings.groupBy("block").agg(
        *(bitmap.alias(name) for name, bitmap in bitmaps.items())
    )
    return blocks.filter(" OR ".join(f"{name} != 0" for name in bitmaps))
