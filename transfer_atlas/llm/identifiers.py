"""Detect email addresses, IP addresses, card numbers and phone numbers without Python UDFs."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from transfer_atlas.llm.expressions import let, running


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_valid_ip(address: Column) -> Column:
    return forall(split(address, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_card(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(length(digits).between(12, 19), checksum % 10 == 0)


@dataclass(frozen=True)
class IdentifierKind:
    """An identifier type: its regex, a normaliser for matches and a validator for the result."""

    name: str
    pattern: str
    canonical: Callable[[Column], Column]
    valid: Callable[[Column], Column]


# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and prevent stack overflows on long runs of letters or digits.
IDENTIFIER_KINDS = (
    IdentifierKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lower,
        isnotnull,
    ),
    IdentifierKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value,
        _is_valid_ip,
    ),
    IdentifierKind(
        "card", r"[0-9](?:[\x20-]?[0-9])++", _extract_digits, _is_valid_card
    ),
    IdentifierKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _extract_digits,
        lambda d: length(d).between(9, 15),
    ),
)


def _find_mentions(text: Column, rank: int, kind: IdentifierKind) -> Column:
    def build_mention(match: Column, end: Column) -> Column:
        return struct(
            (end - length(match)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
            lit(kind.name).alias("kind"),
            kind.canonical(match).alias("value"),
        )

    return F.filter(
        located(text, kind.pattern, build_mention), lambda m: kind.valid(m["value"])
    )


def located(
    text: Column, pattern: str, map_match: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``map_match(match, end)`` to each non-overlapping regex match, from left to right.

    ``end`` is the match's exclusive end offset, in code points.
    """

    def map_with_offsets(matches: Column) -> Column:
        gaps = when(size(matches) > 0, F.slice(split(text, pattern), 1, size(matches)))
        segment_lengths = zip_with(
            coalesce(gaps, matches),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        return zip_with(matches, running(segment_lengths, operator.add), map_match)

    return let(regexp_extract_all(text, lit(pattern), 0), map_with_offsets)


def identifier_spans(text: Column) -> Column:
    """Find identifiers in a non-null text, sorted by ``start``, then ``IDENTIFIER_KINDS`` order.

    Each span has ``start`` and exclusive ``end`` as zero-based code point offsets, its ``kind``,
    that kind's ``rank``, and a canonical ``value`` that is independent of formatting. Kinds are
    searched independently, and a match that fails validation is dropped without a retry.
    """

    def find_spans(bound_text: Column) -> Column:
        spans = concat(
            *(
                _find_mentions(bound_text, rank, kind)
                for rank, kind in enumerate(IDENTIFIER_KINDS)
            )
        )
        return when(bound_text.rlike("[0-9@]"), sort_array(spans)).otherwise(array())

    return let(text, find_spans)
