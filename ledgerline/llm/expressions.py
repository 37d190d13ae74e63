"""Text and array column expressions that scale linearly, even for very long documents."""

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    coalesce,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    zip_with,
)

_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using Spark's much faster `lower` for pure ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def build_character_class(characters: Iterable[str]) -> str:
    """Build the body of a regex character class that lists `characters` individually.

    Java matches individual characters with a single table lookup. It tests ranges through a chain
    of calls instead, which can make matching many times slower.
    """
    return "".join(
        rf"\x{{{ord(character):X}}}" for character in sorted(set(characters))
    )


def extract_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, or an empty array for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def split_on_whitespace(text: Column, keep_spacing: bool = False) -> Column:
    """Split text on ASCII whitespace, optionally keeping each word's trailing whitespace."""
    return extract_matches(text, r"\S+\s*" if keep_spacing else r"\S+")


def drop_positions(elements: Column, positions: Column) -> Column:
    """Remove the elements at the zero-based `positions`. The input array must be non-empty."""

    def select_remaining(array: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(array) - 1), positions)
        return transform(remaining, lambda position: array[position])

    return let(elements, select_remaining)


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are computed in small blocks and concatenated.
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            F.array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_BLOCK))
        return transform(starts, lambda start: F.slice(values, start, _BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: a + b)
        )
        offsets = F.slice(scan(sums, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(scan(block, offset), 2, _BLOCK),
            )
        )

    return let(let(numbers, split_into_blocks), scan_blocks)
