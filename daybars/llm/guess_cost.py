"""Estimate password strength from its minimum-cost segmentation into patterns (based on Wheeler, 2016).

Every substring that is a dictionary word, date, repeat, sequence or keyboard walk is scored by the
number of such patterns an attacker would try first. Anything else is scored as brute force.
Dynamic programming over the positions finds the segmentation with the lowest total cost. Costs are
in bits (log2 of the number of guesses), and runtime is linear in the length of the value.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from datetime import date
from functools import cache
from itertools import chain
from math import comb, inf, log2
from typing import NamedTuple

# Well-known passwords and documentation placeholders, in roughly descending order of frequency.
COMMON_PASSWORDS = """
    password 123456 qwerty admin secret test changeme example letmein welcome default root guest login
    pass passwd token key api user your my the here none null true false empty dummy sample placeholder
    redacted hidden required string value insert replace enter todo demo iloveyou love monkey dragon
    master sunshine princess football baseball shadow superman hello summer winter spring autumn
""".split()

# US keyboard rows as (unshifted keys, shifted keys, indent in key widths).
KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 2.0),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.5),
)
KEY_POSITIONS = {
    key: complex(indent + column, row)
    for row, (unshifted, shifted, indent) in enumerate(KEYBOARD_ROWS)
    for column, key in chain(enumerate(unshifted), enumerate(shifted))
}
ADJACENT_KEY_OFFSETS = (1, -1, 0.5 + 1j, -0.5 + 1j, 0.5 - 1j, -0.5 - 1j)

# Map leetspeak digits and symbols back to letters.
LEET_SUBSTITUTIONS = str.maketrans("4@31!0$57", "aaeiiosst")
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation + " ",
)
OTHER_ALPHABET_SIZE = 100

DATE_PATTERNS = tuple(
    re.compile(f"(?=({layout}))", re.ASCII)
    for year in (r"(?P<year>(?:19|20)\d\d)", r"(?P<year>\d\d)")
    for layout in (
        rf"{year}(?P<mark>[-/._]?)(?P<month>\d\d)(?P=mark)(?P<day>\d\d)",
        rf"(?P<day>\d\d)(?P<mark>[-/._]?)(?P<month>\d\d)(?P=mark){year}",
        rf"(?P<month>\d\d)(?P<mark>[-/._]?)(?P<day>\d\d)(?P=mark){year}",
    )
)
YEAR_PATTERN = re.compile(r"(?=(?:19|20)\d\d)", re.ASCII)
LIKELY_YEARS = 100

# Keyboard walks and sequences longer than this are split into multiple segments.
MAX_PATTERN_LENGTH = 24
# Periods up to this length are tried exhaustively; longer ones are detected from recurring substrings.
MAX_SHORT_PERIOD = 16
REPEAT_PATTERN = re.compile(rf"(.{{1,{MAX_SHORT_PERIOD}}}?)\1+", re.DOTALL)
# Per-segment penalty, since the attacker must also guess the pattern type.
SEGMENT_BITS = 2.0


class Segment(NamedTuple):
    """A span of a value with its pattern type and guess cost."""

    kind: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    """Estimate guess costs using ``COMMON_PASSWORDS`` and ``words`` as the attacker's dictionary.

    ``words`` is either an iterable in descending order of frequency or a mapping from word to cost in bits.
    """

    def __init__(self, words: Iterable[str] | Mapping[str, float] = ()) -> None:
        self.costs = dict(words) if isinstance(words, Mapping) else _bits_by_rank(words)
        for word, bits in _bits_by_rank(COMMON_PASSWORDS).items():
            self.costs[word] = min(bits, self.costs.get(word, bits))
        self._beginnings = {
            word[:length] for word in self.costs for length in range(2, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        """Return the cost in bits of the optimal segmentation, or 0 for an empty value."""
        return sum(segment.bits + SEGMENT_BITS for segment in self.split(value))

    def split(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of the value."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(value):
            segments_by_end[segment.end].append(segment)
        bits_per_char = brute_force_bits(value)
        min_costs, last_segments = [0.0], []
        # Track the best segmentation ending in brute force, which can be extended without a segment penalty.
        brute_cost, brute_start = inf, 0
        for end in range(1, len(value) + 1):
            brute_cost, brute_start = min(
                (brute_cost, brute_start), (min_costs[-1] + SEGMENT_BITS, end - 1)
            )
            brute_cost += bits_per_char
            brute_force = Segment(
                "brute_force", brute_start, end, (end - brute_start) * bits_per_char
            )
            best = min(
                [brute_force, *segments_by_end[end]],
                key=lambda segment: min_costs[segment.start] + segment.bits,
            )
            min_costs.append(min_costs[best.start] + best.bits + SEGMENT_BITS)
            last_segments.append(best)
        segments, end = [], len(value)
        while end:
            segments.append(last_segments[end - 1])
            end = segments[-1].start
        return segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Return all dictionary word, repeat, date, keyboard walk and sequence matches in the value."""
        return chain(
            self._words(value),
            self._repeats(value),
            _match_dates(value),
            _match_keyboard_walks(value),
            _match_sequences(value),
        )

    def _words(self, value: str) -> Iterator[Segment]:
        size = len(value)
        for (variant_bits, is_reversed), variant in generate_variants(value).items():
            for start in range(size - 1):
                end = start + 2
                while end <= size and (word := variant[start:end]) in self._beginnings:
                    if word in self.costs:
                        span = (
                            (size - end, size - start) if is_reversed else (start, end)
                        )
                        yield Segment(
                            "word",
                            *span,
                            self.costs[word]
                            + variant_bits
                            + _case_bits(value[slice(*span)]),
                        )
                    end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        cached_bits = cache(self.bits)
        short_repeats = (
            (*match.span(), len(match[1])) for match in REPEAT_PATTERN.finditer(value)
        )
        for start, end, period in chain(short_repeats, _find_long_repeats(value)):
            unit_bits = cached_bits(value[start : start + period]) - SEGMENT_BITS
            yield Segment(
                "repeat", start, end, unit_bits + log2((end - start) / period)
            )


def generate_variants(value: str) -> dict[tuple[int, bool], str]:
    """Return variants of the value for dictionary matching, keyed by (extra bits, is reversed)."""
    # The dotted capital I is the only character whose length changes when lowercased.
    lower = value.replace("İ", "I").lower()
    variants = {(0, False): lower, (1, True): lower[::-1]}
    leet_decoded = lower.translate(LEET_SUBSTITUTIONS)
    return variants if leet_decoded == lower else variants | {(2, False): leet_decoded}


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character over all alphabets used in the value."""
    chars = set(value)
    size = sum(
        len(alphabet) for alphabet in ALPHABETS if not chars.isdisjoint(alphabet)
    )
    return log2(size + OTHER_ALPHABET_SIZE * bool(chars.difference(*ALPHABETS)) or 1)


def _bits_by_rank(words: Iterable[str]) -> dict[str, float]:
    return {word: log2(rank) for rank, word in enumerate(dict.fromkeys(words), 1)}


def _find_long_repeats(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, period)`` for repeats, trying the distance between recurring substrings as the period."""
    last_seen, scanned_to = {}, defaultdict(int)
    for position in range(len(value) - MAX_SHORT_PERIOD):
        substring = value[position : position + MAX_SHORT_PERIOD]
        start, last_seen[substring] = last_seen.get(substring, position), position
        if (period := position - start) > MAX_SHORT_PERIOD and scanned_to[
            period
        ] <= position:
            mismatches = (
                end
                for end in range(position, len(value))
                if value[end] != value[end - period]
            )
            scanned_to[period] = next(mismatches, len(value))
            if (repeat_count := (scanned_to[period] - start) // period) > 1:
                yield start, start + repeat_count * period, period


def _case_bits(word: str) -> float:
    num_uppercase = sum(map(str.isupper, word))
    return (
        1.0
        if word.isupper() or word.istitle()
        else log2(comb(len(word), num_uppercase))
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for year in YEAR_PATTERN.finditer(value):
        yield Segment("date", year.start(), year.start() + 4, log2(LIKELY_YEARS))
    for match in chain.from_iterable(
        pattern.finditer(value) for pattern in DATE_PATTERNS
    ):
        try:
            date(
                2000 + int(match["year"]) % 100, int(match["month"]), int(match["day"])
            )
        except ValueError:
            continue
        yield Segment(
            "date", *match.span(1), log2(365 * LIKELY_YEARS) + 2 * len(match["mark"])
        )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys, scored by starting key, length, number of turns and use of shift."""
    positions = [KEY_POSITIONS.get(key, complex(inf)) for key in value]
    for start in range(len(value)):
        direction, turns = None, 0
        for last in range(start + 1, min(start + MAX_PATTERN_LENGTH, len(value))):
            step = positions[last] - positions[last - 1]
            if step not in ADJACENT_KEY_OFFSETS:
                break
            direction, turns, walk = (
                step,
                turns + (step != direction),
                value[start : last + 1],
            )
            if len(walk) >= 3:
                num_paths = (
                    len(walk)
                    * comb(len(walk) - 2, turns - 1)
                    * len(ADJACENT_KEY_OFFSETS) ** turns
                )
                yield Segment(
                    "keyboard",
                    start,
                    last + 1,
                    log2(len(KEY_POSITIONS) / 2 * num_paths) + _case_bits(walk),
                )


def _match_sequences(value: str) -> Iterator[Segment]:
    """Yield sequences such as ``abcd`` and ``9876``, scored by first character, direction and length."""
    for start in range(len(value) - 2):
        step = ord(value[start + 1]) - ord(value[start])
        for last in range(start + 2, min(start + MAX_PATTERN_LENGTH, len(value))):
            if abs(step) != 1 or ord(value[last]) - ord(value[last - 1]) != step:
                break
            yield Segment(
                "sequence",
                start,
                last + 1,
                brute_force_bits(value[start]) + log2(2 * (last + 1 - start)),
            )
