"""A trigram inverted index, with Boolean queries derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is an OR of alternatives, each a set
of lowercase trigrams that must all occur in a text. The empty alternative matches every text.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from re import _constants as syntax
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subferry.llm.spans import let

Query = frozenset[frozenset[str]]
MATCH_ALL: Query = frozenset([frozenset()])

# Above this many strings or alternatives a query is relaxed, which adds false positives but no false negatives.
_MAX_ALTERNATIVES = 32
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def _or_queries(alternatives: Iterable[frozenset[str]]) -> Query:
    distinct = set(alternatives)
    return frozenset(
        alternative
        for alternative in distinct
        if not any(other < alternative for other in distinct)
    )


def _and_queries(left: Query, right: Query) -> Query:
    if len(left) * len(right) > _MAX_ALTERNATIVES:
        return min(left, right, key=len)
    return _or_queries(left_alt | right_alt for left_alt in left for right_alt in right)


def _query_from_strings(strings: set[str]) -> Query:
    return _or_queries(
        frozenset(string[start : start + 3] for start in range(len(string) - 2))
        for string in strings
    )


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_ALTERNATIVES:
        return None
    return {head + tail for head in heads for tail in tails}


def _expand_sequence(nodes: Iterable) -> set[str] | None:
    return reduce(_cross_concat, map(_expand_node, nodes), {""})


def _expand_node(node: tuple) -> set[str] | None:
    """Return all strings a regex node can match, lowercased, or ``None`` if not a small set of ASCII strings."""
    match node:
        case (syntax.LITERAL, code_point) if code_point < 128:
            return {chr(code_point).lower()}
        case (syntax.SUBPATTERN, (*_, inner)):
            return _expand_sequence(inner)
        case (syntax.IN, members):
            expansions = list(map(_expand_node, members))
        case (syntax.BRANCH, (_, branches)):
            expansions = list(map(_expand_sequence, branches))
        case (opcode, (0, 1, inner)) if opcode in _REPEAT_OPCODES:
            expansions = [{""}, _expand_sequence(inner)]
        case _:
            return None
    return None if None in expansions else set().union(*expansions)


def _query_from_node(node: tuple) -> Query:
    match node:
        case (syntax.SUBPATTERN, (*_, inner)):
            return _query_from_sequence(inner)
        case (syntax.BRANCH, (_, branches)):
            return _or_queries(
                alternative
                for branch in branches
                for alternative in _query_from_sequence(branch)
            )
        case (opcode, (min_repeats, _, inner)) if (
            opcode in _REPEAT_OPCODES and min_repeats > 0
        ):
            return _query_from_sequence(inner)
    return MATCH_ALL


def _query_from_sequence(nodes: Iterable) -> Query:
    query, pending = MATCH_ALL, {""}
    for node in nodes:
        extended = _cross_concat(pending, _expand_node(node))
        if extended is None:
            query = _and_queries(
                _and_queries(query, _query_from_strings(pending)),
                _query_from_node(node),
            )
        pending = extended or {""}
    return _and_queries(query, _query_from_strings(pending))


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text with a ``pattern`` match, or ``MATCH_ALL`` if no trigram is required."""
    return _query_from_sequence(regex_parser.parse(pattern))


def min_match_length(pattern: str) -> int:
    """Return the minimum number of characters that ``pattern`` can match."""
    return regex_parser.parse(pattern).getwidth()[0]


def posting_position(numeric_id: Column) -> dict[str, Column]:
    """Map a numeric document id to its posting list position: a 64-document ``block`` and a ``bit`` mask within it."""
    one = F.lit(1).cast("long")
    return {
        "block": F.shiftright(numeric_id, 6),
        "bit": F.call_function("shiftleft", one, F.pmod(numeric_id, 64).cast("int")),
    }


def build_trigram_postings(texts: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Build a ``documents`` bitmap per given ``trigram`` and block from rows of ``text``, ``block`` and ``bit``."""
    trigram_array = F.lit(sorted(trigrams)).cast("array<string>")
    matched_trigrams = let(
        F.lower("text"),
        lambda lowered: F.filter(
            trigram_array, lambda trigram: lowered.contains(trigram)
        ),
    )
    postings = texts.select(
        "block", "bit", F.explode(matched_trigrams).alias("trigram")
    )
    return postings.groupBy("trigram", "block").agg(F.bit_or("bit").alias("documents"))


def find_candidate_documents(
    postings: DataFrame, queries: Sequence[Query]
) -> DataFrame:
    """Return ``candidates``, one bitmap of matching documents per query, for each ``block`` with at least one match."""

    def trigram_bitmap(trigram: str) -> Column:
        return F.bit_or(
            F.when(F.col("trigram") == trigram, F.col("documents")).otherwise(0)
        )

    def intersect_postings(trigrams: list[str]) -> Column:
        return reduce(
            lambda acc, bitmap: acc.bitwiseAND(bitmap), map(trigram_bitmap, trigrams)
        )

    def evaluate_query(query: Query) -> Column:
        return reduce(
            lambda acc, bitmap: acc.bitwiseOR(bitmap),
            map(intersect_postings, sorted(map(sorted, query))),
        )

    blocks = postings.groupBy("block").agg(
        F.array(*map(evaluate_query, queries)).alias("candidates")
    )
    return blocks.filter(F.exists("candidates", lambda bitmap: bitmap != 0))
