"""Find credentials in texts, in built-in functions only and without a shuffle.

*Signatures* know a secret by its form. Keys of any other form are known by their randomness: every
long run of one character class is a candidate, and a window slides along it. The window's symbol
counts, and with them its Shannon entropy, are updated for the one symbol that enters and the one
that leaves. Candidates on an allow-list, such as UUIDs and paths, are suppressed.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    char,
    coalesce,
    concat,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from stockfeed.llm.corpus import sanitized_text
from stockfeed.operators.evaluation import let

# A window's *weight* is the sum of n log2 n over its counts. In whole units it cannot drift.
_UNITS_PER_BIT = 1 << 40
# The counts are the code points of an ASCII string, which is far cheaper to update than a list.
_MAX_WINDOW_SIZE = 127


class Signature(NamedTuple):
    """A match of ``pattern`` is a secret if its ``group`` has ``shortest`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A ``window`` of these ``symbols`` is random if its entropy reaches ``least_bits``."""

    kind: str
    symbols: str
    window: int
    least_bits: float

    def __post_init__(self) -> None:
        if not self.symbols or not 1 <= self.window <= _MAX_WINDOW_SIZE:
            raise ValueError(
                f"a class needs symbols, and a window of 1 to {_MAX_WINDOW_SIZE}"
            )


# Values assigned to telling names, cloud access key ids, and long hexadecimal strings.
SIGNATURES = (
    Signature(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    Signature("access", "AKIA[A-Z0-9]{16,}"),
    Signature("hex", "[0-9a-f]{24,}"),
)

# About 19 in 20 random windows reach these thresholds, and a longer key has many windows.
CHARACTER_CLASSES = (
    CharacterClass("hex_entropy", string.hexdigits, 24, 3.1),
    CharacterClass("base32_entropy", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass(
        "base64_entropy", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Strings that look random but are no secrets: UUIDs, placeholders, alphabets, and names or paths
# whose every part is words or a number.
ALLOW_LIST = (
    r"(?i)\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z",
    r"EXAMPLE|SAMPLE|DUMMY|PLACEHOLDER|CHANGEME",
    r"(?i)abcdefghij|0123456789",
    r"\A[/_-]*+(?:(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++|[a-z]|[0-9]++)(?:[/_-]++|\z))++\z",
)


def find_secrets(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and any ``entropy`` of each one found.

    Offsets count code points from 0, the end excluded. Secrets are ordered by start, then by kind
    as listed, and those of different kinds may overlap. A signature's span is its whole match;
    matches are leftmost and do not overlap, and one that is too short still uses up its text.

    A candidate gives one span, from its first random window to its last, with the highest entropy
    in bits per symbol. It gives none if a pattern of ``allow_list`` is found in it. That list never
    suppresses a signature. A null or empty text has no secrets, and each row is scanned whatever
    its id.
    """

    def secrets(text: Column) -> Column:
        kinds = [
            _find_signature_spans(text, signature, n)
            for n, signature in enumerate(signatures)
        ]
        if classes:
            kinds.append(
                _find_high_entropy_spans(text, classes, allow_list, len(signatures))
            )
        in_order = sort_array(concat(*kinds))
        return transform(in_order, lambda span: span["secret"])

    if not signatures and not classes:
        raise ValueError("a scan needs a signature or a character class")
    return docs.withColumn("secrets", let(sanitized_text(), secrets))


def _find_signature_spans(text: Column, signature: Signature, order: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        group = regexp_extract(match["value"], signature.pattern, signature.group)
        return (
            length(group if signature.group else match["value"]) >= signature.shortest
        )

    def span(match: Column) -> Column:
        return _build_span(
            signature.kind, order, match["start"], match["end"], lit(None)
        )

    return transform(
        F.filter(_find_matches(text, signature.pattern), is_long_enough), span
    )


def _find_high_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    first_order: int,
) -> Column:
    def is_suspect(candidate: Column) -> Column:
        allowed = "|".join(f"(?:{pattern})" for pattern in allow_list)
        return ~candidate["value"].rlike(allowed) if allow_list else lit(True)

    def spans(order: int, group: CharacterClass) -> Column:
        candidates = F.filter(
            _find_matches(text, _build_run_pattern(group.symbols, group.window)),
            is_suspect,
        )
        found = transform(
            candidates, lambda candidate: _high_entropy_span(candidate, group, order)
        )
        return array_compact(found)

    # Most texts have no candidate of any class, which one search shows.
    any_run = _build_run_pattern(
        "".join(c.symbols for c in classes), min(c.window for c in classes)
    )
    by_class = concat(
        *(spans(*numbered) for numbered in enumerate(classes, first_order))
    )
    return when(text.rlike(any_run), by_class).otherwise(array())


def _high_entropy_span(candidate: Column, group: CharacterClass, order: int) -> Column:
    """The span of a candidate's random windows, or null if it has none."""

    def span(scan: Column) -> Column:
        entropy = math.log2(group.window) - scan["lightest"] / (
            group.window * _UNITS_PER_BIT
        )
        start, end = (
            candidate["start"] + scan[name] for name in ("first_end", "last_end")
        )
        return when(
            end.isNotNull(),
            _build_span(group.kind, order, start - group.window, end, entropy),
        )

    characters = split(candidate["value"], "")
    symbols = transform(
        characters, lambda character: instr(lit(group.symbols), character)
    )
    return let(
        let(symbols, lambda numbered: _scan_entropy_windows(numbered, group)), span
    )


def _scan_entropy_windows(symbols: Column, group: CharacterClass) -> Column:
    """Move a window over symbols that are numbered from 1. It starts out full of a blank one.

    Gives the ``first_end`` and ``last_end`` of the random windows, and the ``lightest`` weight.
    """
    width = group.window
    blank = len(group.symbols) + 1
    weights = [
        0,
        *(round(n * math.log2(n) * _UNITS_PER_BIT) for n in range(1, width + 1)),
    ]
    # What a count adds to the weight by rising to 1, to 2, and so on.
    gains = lit([after - before for before, after in pairwise(weights)]).cast(
        "array<bigint>"
    )
    heaviest_random = round(
        (math.log2(width) - group.least_bits) * width * _UNITS_PER_BIT
    )

    def recounted(window: Column, symbol: Column, change: int) -> Column:
        count = F.ascii(substring(window["counts"], symbol, 1))
        return struct(
            overlay(window["counts"], char(count + change), symbol, 1).alias("counts"),
            (window["weight"] + change * gains[count + min(change, 0)]).alias("weight"),
        )

    def state(*values: Column) -> Column:
        names = ("window", "seen", "first_end", "last_end", "lightest")
        return struct(
            *(value.alias(name) for value, name in zip(values, names, strict=True))
        )

    def step(before: Column, entering: Column) -> Column:
        def judged(window: Column) -> Column:
            seen = before["seen"] + 1
            is_random = (seen >= width) & (window["weight"] <= heaviest_random)
            return state(
                window,
                seen,
                least(before["first_end"], when(is_random, seen)),
                greatest(before["last_end"], when(is_random, seen)),
                least(before["lightest"], when(is_random, window["weight"])),
            )

        leaving = coalesce(get(symbols, before["seen"] - width), lit(blank))
        shortened = recounted(before["window"], leaving, -1)
        return let(
            let(shortened, lambda window: recounted(window, entering, 1)), judged
        )

    blanks = struct(
        lit(chr(width).rjust(blank, "\0")).alias("counts"),
        lit(weights[width]).cast("long").alias("weight"),
    )
    nothing = [lit(None).cast(kind) for kind in ("int", "int", "long")]
    return aggregate(symbols, state(blanks, lit(0), *nothing), step)


def _build_span(
    kind: str, order: int, start: Column, end: Column, entropy: Column
) -> Column:
    """A ``secret``, led by what it is sorted by."""
    secret = struct(
        lit(kind).alias("kind"),
        start.alias("start"),
        end.alias("end"),
        entropy.cast("double").alias("entropy"),
    )
    return struct(
        start.alias("start"), lit(order).alias("order"), secret.alias("secret")
    )


def _build_run_pattern(symbols: str, shortest: int) -> str:
    return f"[{re.escape(''.join(sorted(set(symbols))))}]{{{shortest},}}"


def _find_matches(text: Column, pattern: str) -> Column:
    """The ``value``, ``start`` and ``end`` of each match, from the lengths of all that precedes."""

    def placed(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(value.alias("value"), start.alias("start"), end.alias("end"))

    def located(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        matches = zip_with(values, let(strides, _prefix_sums), placed)
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def _prefix_sums(numbers: Column) -> Column:
    """Add over doubling distances. Appending one total at a time would take quadratic time."""

    def widened(totals: Column, power: Column) -> Column:
        far = F.pow(lit(2), power).cast("int")
        return transform(
            totals, lambda x, at: x + coalesce(get(totals, at - far), lit(0))
        )

    return aggregate(sequence(lit(0), ceil(log2(size(numbers)))), numbers, widened)
