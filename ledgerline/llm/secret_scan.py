"""Pattern- and entropy-based secret detection using only Column expressions.

Known credential formats are matched by regex. Other keys are detected by sliding a window over
every long run of a character class and updating its Shannon entropy incrementally from the counts
of the incoming and outgoing characters. An allow-list suppresses false positives. The scan needs
no shuffle.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ledgerline.llm.expressions import let, extract_matches, running_totals

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")

# Patterns for credential assignments, AWS access key ids and long hexadecimal strings.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_LONG_HEX = "[0-9a-f]{24,}"
_MIN_ASSIGNED_LENGTH = 6


@dataclass(frozen=True)
class CharacterClass:
    """Entropy threshold for runs of characters from `alphabet`.

    A run is flagged if any substring of length `window` reaches `min_bits` bits per character.
    """

    alphabet: str
    window: int
    min_bits: float


# Hexadecimal, upper-case and base64 keys. Each threshold is reached by 90% of random windows.
CHARACTER_CLASSES = (
    CharacterClass(hexdigits, window=20, min_bits=3.05),
    CharacterClass(ascii_uppercase + digits, window=20, min_bits=3.6),
    CharacterClass(ascii_letters + digits + "+/_-", window=24, min_bits=4.05),
)

# Patterns for runs that are not secrets, regardless of their entropy.
ALLOW_LIST = (
    "^[^0-9]*+[0-9]{0,4}$",  # words, identifiers and paths with an optional numeric suffix
    "^[^A-Za-z]*$",  # numbers and dates
    "^(?:(?:[A-Za-z]*+[0-9]{0,8})(?:[-_/]|$))++$",  # words and numbers between separators
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    "^sha(1|256|384|512)-",  # package integrity hashes
    "(?i)example|placeholder|changeme|abcdefgh|01234567",  # placeholders and sequential characters
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add `secrets`, an array of (`kind`, `start`, `end`) that is empty for null or empty text.

    Positions are zero-based code point offsets, and `end` is exclusive. Spans are sorted by start,
    then in `KINDS` order, and may overlap. `allow_list` contains regular expressions and suppresses
    only `entropy` spans.
    """
    text = coalesce("text", lit(""))

    def make_assignment_span(match: Column, start: Column) -> Column:
        value = regexp_extract(match, _ASSIGNMENT, 2)
        return when(
            length(value) >= _MIN_ASSIGNED_LENGTH,
            _make_span_array("assign", match, start),
        )

    spans = [
        _flat_map_matches(text, _ASSIGNMENT, make_assignment_span),
        _flat_map_matches(
            text,
            _ACCESS_KEY,
            lambda match, start: _make_span_array("access", match, start),
        ),
        _flat_map_matches(
            text, _LONG_HEX, lambda match, start: _make_span_array("hex", match, start)
        ),
    ]
    if classes:
        spans.append(_find_high_entropy_spans(text, classes, allow_list))
    ordered = sort_array(concat(*spans))
    return docs.withColumn("secrets", transform(ordered, _with_kind_name))


def peak_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum entropy, in bits per character, over all sliding windows of `run`.

    For character counts c in a window of size n, the entropy is log2(n) - sum(c log2 c) / n. Each
    step changes two counts, so only two terms of the sum need updating.
    """
    window_size = char_class.window
    alphabet = char_class.alphabet

    def entropy_term(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def update_count(window: Column, symbol: Column, delta: int) -> Column:
        counts = window["counts"]
        count = element_at(window["counts"], symbol)
        before = F.slice(counts, 1, symbol - 1)
        after = F.slice(counts, symbol + 1, len(alphabet))
        return struct(
            concat(before, array(count + delta), after).alias("counts"),
            (window["terms"] + entropy_term(count + delta) - entropy_term(count)).alias(
                "terms"
            ),
        )

    def make_state(window: Column, peak: Column) -> Column:
        return struct(window.alias("window"), peak.alias("peak"))

    def scan_windows(symbols: Column) -> Column:
        def advance_window(acc: Column, i: Column) -> Column:
            def update_peak(window: Column) -> Column:
                entropy = when(
                    i >= window_size - 1,
                    math.log2(window_size) - window["terms"] / window_size,
                )
                return make_state(window, greatest(acc["peak"], entropy))

            prev_window = acc["window"]
            trimmed_window = when(i < window_size, prev_window).otherwise(
                update_count(prev_window, symbols[i - window_size], -1)
            )
            return let(
                let(trimmed_window, lambda window: update_count(window, symbols[i], 1)),
                update_peak,
            )

        zeros = array_repeat(lit(0), len(alphabet))
        initial_state = make_state(
            struct(zeros.alias("counts"), lit(0.0).alias("terms")), lit(0.0)
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, advance_window
        )["peak"]

    return let(
        transform(split(run, ""), lambda char: position(char, lit(alphabet))),
        scan_windows,
    )


def _find_high_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """Scan the text once for candidates, then search only those for each character class."""

    def scan_class(
        candidate: Column, offset: Column, char_class: CharacterClass
    ) -> Column:
        def make_entropy_span(run: Column, start: Column) -> Column:
            is_high_entropy = peak_entropy(run, char_class) >= char_class.min_bits
            return when(
                is_high_entropy, _make_span_array("entropy", run, offset + start)
            )

        return _flat_map_matches(
            candidate,
            _build_run_pattern(char_class.alphabet, char_class.window),
            make_entropy_span,
        )

    def scan_candidate(candidate: Column, start: Column) -> Column:
        spans = concat(
            *(scan_class(candidate, start, char_class) for char_class in classes)
        )
        distinct_spans = let(sort_array(spans), _deduplicate_sorted)
        if not allow_list:
            return distinct_spans
        return when(
            ~candidate.rlike("|".join(f"(?:{entry})" for entry in allow_list)),
            distinct_spans,
        )

    combined_alphabet = "".join(char_class.alphabet for char_class in classes)
    min_window = min(char_class.window for char_class in classes)
    return _flat_map_matches(
        text, _build_run_pattern(combined_alphabet, min_window), scan_candidate
    )


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _flat_map_matches(
    text: Column, pattern: str, make_spans: Callable[[Column, Column], Column]
) -> Column:
    """Apply `make_spans` to each match and its start offset, and flatten the non-null results."""

    def map_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running_totals(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(
            matches, ends, lambda match, end: make_spans(match, end - length(match))
        )
        return when(size(matches) > 0, flatten(array_compact(spans))).otherwise(array())

    return let(extract_matches(text, pattern), map_matches)


def _make_span_array(kind: str, match: Column, start: Column) -> Column:
    """Return a single-span array, with struct fields in sort key order: start, rank, end."""
    rank = lit(KINDS.index(kind))
    end = start + length(match)
    return array(struct(start.alias("start"), rank.alias("rank"), end.alias("end")))


def _deduplicate_sorted(ordered: Column) -> Column:
    return F.filter(ordered, lambda span, i: ~span.eqNullSafe(get(ordered, i - 1)))


def _with_kind_name(span: Column) -> Column:
    kind = lit(list(KINDS))[span["rank"]]
    return struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )
