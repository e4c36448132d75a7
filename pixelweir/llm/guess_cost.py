"""Estimate password strength as the number of guesses a pattern-aware attacker needs (based on Wheeler, 2016).

The value is segmented into dictionary words, dates, repeats, keyboard walks and brute-force spans. Guess counts
multiply across segments, so their logarithms add, and dynamic programming finds the minimum-cost segmentation in
time linear in the length of the value.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, groupby, pairwise
from typing import NamedTuple

# Well-known passwords, placeholders and words often found in them, in roughly descending order of frequency.
COMMON_WORDS = """
password admin secret test example changeme default letmein welcome login pass root user guest token key api none null
true false empty your my the here todo sample dummy redacted hidden placeholder value string required optional unknown
invalid wrong correct change me new old iloveyou love monkey dragon master sunshine princess football baseball shadow
superman batman trustno hello freedom whatever hunter ranger soccer hockey killer pepper ginger cookie summer winter
spring autumn flower orange purple silver golden black white green blue red tiger horse battery staple computer
internet server database access private public office money happy lucky magic star angel dog cat baby family friend
michael jordan jennifer thomas robert daniel jessica charlie andrew michelle george anna maria david john
passwort geheim hallo bonjour soleil motdepasse hola clave secreto
""".split()

# US keyboard rows, unshifted and shifted, and each row's horizontal offset in key widths.
_KEY_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_ROWS = ("~!@#$%^&*()_+", "QWERTYUIOP{}|", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_ROW_INDENTS = (0, 1.5, 2, 2.5)
_KEY_POSITIONS = {
    key: (row, _ROW_INDENTS[row] + column)
    for rows in (_KEY_ROWS, _SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
# Treat the alphabet as a single-row keyboard so that sequences like "abcdef" also match as walks.
_ALPHABET_POSITIONS = {
    letter: (0, idx % 26) for idx, letter in enumerate(string.ascii_letters)
}
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LEET_SUBSTITUTIONS = str.maketrans("4@3!10$57", "aaeiiosst")

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_N_YEARS, _N_DAYS, _N_DATE_FORMATS = 200, 366, 12
_DATE_PATTERNS = (
    (re.compile(rf"(?=({_YEAR}))"), _N_YEARS),
    (
        re.compile(rf"(?=({_YEAR}([-./]?){_MONTH}\2{_DAY}))"),
        _N_YEARS * _N_DAYS * _N_DATE_FORMATS,
    ),
    (
        re.compile(rf"(?=({_DAY}([-./]?){_MONTH}\2(?:{_YEAR}|\d\d)))"),
        _N_YEARS * _N_DAYS * _N_DATE_FORMATS,
    ),
    (
        re.compile(rf"(?=({_MONTH}([-./]?){_DAY}\2(?:{_YEAR}|\d\d)))"),
        _N_YEARS * _N_DAYS * _N_DATE_FORMATS,
    ),
)
_REPEAT_PATTERN = re.compile(r"(.{1,32}?)\1++", re.DOTALL)
_NEIGHBOURS_PER_KEY = 4
# The attacker must also guess which of the five pattern types each segment uses.
MATCH_PENALTY = math.log10(5)


class PatternMatch(NamedTuple):
    kind: str
    start: int
    end: int
    log10_guesses: float


class GuessEstimator:
    """Estimate guess counts, assuming ``ranked_words`` are tried in order with case and leetspeak variations."""

    def __init__(self, ranked_words: Sequence[str] = COMMON_WORDS):
        unique_words = dict.fromkeys(
            word.translate(_LOWER_CASE) for word in ranked_words
        )
        self._ranks = {word: rank for rank, word in enumerate(unique_words, 1)}
        self._prefixes = {
            word[:end] for word in self._ranks for end in range(1, len(word) + 1)
        }

    def cheapest(self, value: str) -> tuple[float, list[PatternMatch]]:
        """Return the minimum log10 guess count for ``value`` and the sequence of matches that achieves it."""
        matches_by_end = defaultdict(list)
        for match in self.patterns(value):
            matches_by_end[match.end].append(match)
        brute_force_sums = [0.0, *accumulate(map(brute_force_cost, value))]
        costs, backpointers, span_start = [0.0], [None], 0
        for end in range(1, len(value) + 1):
            if (
                costs[end - 1] - brute_force_sums[end - 1]
                < costs[span_start] - brute_force_sums[span_start]
            ):
                span_start = end - 1
            candidates = [
                *matches_by_end.get(end, ()),
                PatternMatch(
                    "brute_force",
                    span_start,
                    end,
                    brute_force_sums[end] - brute_force_sums[span_start],
                ),
            ]
            best_match = min(
                candidates, key=lambda match: costs[match.start] + match.log10_guesses
            )
            costs.append(
                costs[best_match.start] + best_match.log10_guesses + MATCH_PENALTY
            )
            backpointers.append(best_match)
        matches, end = [], len(value)
        while end:
            matches.append(backpointers[end])
            end = backpointers[end].start
        return costs[-1], matches[::-1]

    def patterns(self, value: str) -> Iterator[PatternMatch]:
        """Return all word, date, repeat and keyboard walk matches in ``value``. Matches may overlap."""
        walks = (
            _match_keyboard_walks(value, layout)
            for layout in (_KEY_POSITIONS, _ALPHABET_POSITIONS)
        )
        return chain(
            self._words(value), _match_dates(value), self._repeats(value), *walks
        )

    def _words(self, value: str) -> Iterator[PatternMatch]:
        lowercased = value.translate(_LOWER_CASE)
        for normalized in dict.fromkeys(
            [lowercased, lowercased.translate(_LEET_SUBSTITUTIONS)]
        ):
            for start in range(len(normalized)):
                end = start + 1
                while (
                    end <= len(normalized)
                    and (word := normalized[start:end]) in self._prefixes
                ):
                    if word in self._ranks:
                        n_substitutions = sum(map(str.__ne__, value[start:end], word))
                        n_variations = (
                            2 * math.comb(len(word), n_substitutions)
                            if n_substitutions
                            else 1
                        )
                        yield PatternMatch(
                            "word",
                            start,
                            end,
                            math.log10(self._ranks[word] * n_variations),
                        )
                    end += 1

    def _repeats(self, value: str) -> Iterator[PatternMatch]:
        for match in _REPEAT_PATTERN.finditer(value):
            unit_cost = self.cheapest(match[1])[0] - MATCH_PENALTY
            yield PatternMatch(
                "repeat",
                *match.span(),
                unit_cost + math.log10(len(match[0]) // len(match[1])),
            )


def brute_force_cost(character: str) -> float:
    """Return log10 of the character class size: digits, single-case letters or symbols."""
    return math.log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _match_dates(value: str) -> Iterator[PatternMatch]:
    for pattern, guesses in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield PatternMatch("date", *match.span(1), math.log10(guesses))


def _match_keyboard_walks(
    value: str, layout: dict[str, tuple[float, float]]
) -> Iterator[PatternMatch]:
    """Match runs of three or more adjacent keys. The cost covers the starting key, length and each new direction."""

    def get_direction(from_key: str, to_key: str) -> tuple[float, float] | None:
        if from_key not in layout or to_key not in layout:
            return None
        dy = layout[to_key][0] - layout[from_key][0]
        dx = layout[to_key][1] - layout[from_key][1]
        return (dy, dx) if max(abs(dy), abs(dx)) == 1 else None

    start = 0
    for is_walk, run in groupby(
        (get_direction(*pair) for pair in pairwise(value)), key=bool
    ):
        directions = list(run)
        if is_walk:
            turn_counts = accumulate(
                previous != current for previous, current in pairwise(directions)
            )
            for length, n_turns in enumerate(turn_counts, 3):
                cost = math.log10(len(layout) * length) + (n_turns + 1) * math.log10(
                    _NEIGHBOURS_PER_KEY
                )
                yield PatternMatch("walk", start, start + length, cost)
        start += len(directions)
