"""Estimate the guesses needed to crack a password when the cheapest patterns are tried first.

A value is segmented into dictionary words, dates, repeats, keyboard walks and brute-force spans so
as to minimize the product of their guess counts (based on Wheeler, "zxcvbn", 2016). Costs are the
log10 of guess counts.

| Pattern | Guesses, before a factor of 5 for choosing the pattern |
|---|---|
| Word | Its rank, doubled for each leetspeak substitution, times its number of case variants |
| Date | The number of candidate years or days, times 4 with separators |
| Repeat | The total number of occurrences of the unit, which is the immediately preceding text |
| Walk | The number of starting keys, times its length, times 4 for each turn or Shift change |

A character that matches no pattern takes 10 guesses. Repeat units and walks may have any length.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from hirelake.llm.periodic_runs import find_runs

# Common passwords and placeholder words, most likely first.
COMMON_WORDS = (
    "password",
    "admin",
    "secret",
    "test",
    "changeme",
    "welcome",
    "letmein",
    "login",
    "root",
    "pass",
    "user",
    "guest",
    "default",
    "master",
    "example",
    "sample",
    "dummy",
    "placeholder",
    "redacted",
    "hidden",
    "none",
    "null",
    "true",
    "false",
    "string",
    "value",
    "required",
    "optional",
    "incorrect",
    "invalid",
    "expired",
    "missing",
    "your",
    "my",
    "the",
    "here",
    "goes",
    "insert",
    "enter",
    "replace",
    "change",
    "new",
    "old",
    "api",
    "access",
    "auth",
    "key",
    "token",
    "iloveyou",
    "love",
    "hello",
    "dragon",
    "monkey",
    "football",
    "baseball",
    "sunshine",
    "princess",
    "shadow",
    "superman",
    "spring",
    "summer",
    "autumn",
    "winter",
)
# Leetspeak characters and the letters they replace.
_LEET_SUBSTITUTIONS = {
    "@": "a",
    "4": "a",
    "3": "e",
    "1": "i",
    "!": "i",
    "0": "o",
    "$": "s",
    "5": "s",
    "7": "t",
}
# US keyboard rows as (unshifted keys, shifted keys, horizontal offset in key widths).
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 2.0),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.5),
)
_KEY_POSITIONS = {
    key: (row, row_offset + column, shifted)
    for row, (*layers, row_offset) in enumerate(_KEYBOARD_ROWS)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
}
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_BRUTE_FORCE_COST = 1.0
# Added to every pattern match, because the attacker must also guess the pattern type.
_PATTERN_COST = math.log10(5)
_FIRST_KEY_COST = math.log10(len(_KEY_POSITIONS) / 2)
_TURN_COST = math.log10(4)
_YEARS = range(1900, 2050)
_DATE = re.compile(r"(\d{1,4})([-/._])(\d{1,2})\2(\d{1,4})|\d{6}|\d{8}", re.ASCII)


class Segment(NamedTuple):
    """A matched span of a value. A repeat copies the ``unit`` characters preceding ``start``."""

    start: int
    end: int
    pattern: str
    cost: float
    unit: int = 0


class GuessModel:
    """Estimates guess costs for an attacker who tries ``words`` after ``COMMON_WORDS``.

    ``words`` is either an iterable in rank order or a mapping from word to 1-based rank.
    """

    def __init__(self, words: Iterable[str] | Mapping[str, int] = ()):
        if not isinstance(words, Mapping):
            unique_words = dict.fromkeys(map(str.lower, words))
            words = {word: rank for rank, word in enumerate(unique_words, start=1)}
        self.ranks = {
            word: len(COMMON_WORDS) + rank for word, rank in words.items() if word
        }
        self.ranks |= {word: rank for rank, word in enumerate(COMMON_WORDS, start=1)}
        self.lengths = sorted(set(map(len, self.ranks)))

    def cost(self, value: str) -> float:
        """Return the log10 guess count of the minimum-cost segmentation."""
        return sum(segment.cost for segment in self.segment(value))

    def segment(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of the whole value, in roughly linear time."""
        matches_by_end = defaultdict(list)
        for match in (*self._words(value), *_match_dates(value)):
            matches_by_end[match.end].append(match)

        # Both generators read ``min_costs`` as it grows and yield their best matches for each end.
        min_costs, backpointers = [0.0], [None]
        lazy_matches = zip(
            _match_repeats(value, min_costs), _match_keyboard_walks(value, min_costs)
        )
        for end, (repeats, walks) in enumerate(lazy_matches, start=1):
            best = Segment(end - 1, end, "brute_force", _BRUTE_FORCE_COST)
            for candidate in (*matches_by_end.pop(end, ()), *repeats, *walks):
                cost = candidate.cost + _PATTERN_COST
                if (
                    min_costs[candidate.start] + cost
                    < min_costs[best.start] + best.cost
                ):
                    best = candidate._replace(cost=cost)
            backpointers.append(best)
            min_costs.append(min_costs[best.start] + best.cost)

        reversed_segments, current = [], backpointers[-1]
        while current:
            if reversed_segments and _should_merge(current, reversed_segments[-1]):
                following = reversed_segments.pop()
                remaining_unit = max(following.unit - (current.end - current.start), 0)
                current = following._replace(
                    start=current.start,
                    cost=current.cost + following.cost,
                    unit=remaining_unit,
                )
            reversed_segments.append(current)
            current = backpointers[current.start]
        return reversed_segments[::-1]

    def _words(self, value: str) -> Iterator[Segment]:
        lowered, _ = forms = normalized_forms(value)
        for form in dict.fromkeys(forms):
            for length in self.lengths:
                for start in range(len(value) - length + 1):
                    end = start + length
                    if not (rank := self.ranks.get(form[start:end])):
                        continue
                    num_substitutions = sum(
                        map(str.__ne__, form[start:end], lowered[start:end])
                    )
                    guesses = (
                        rank
                        * 2**num_substitutions
                        * _count_case_variants(value[start:end])
                    )
                    yield Segment(start, end, "word", math.log10(guesses))
                    if value[end : end + 1] in ("_", "-"):
                        yield Segment(start, end + 1, "word", math.log10(guesses))


def normalized_forms(value: str) -> tuple[str, str]:
    """Return the two forms used for dictionary lookup: lowercased, and also with leetspeak decoded."""
    lowered = (
        value.lower()
        if len(value.lower()) == len(value)
        else value.translate(_ASCII_LOWER_TABLE)
    )
    return lowered, lowered.translate(str.maketrans(_LEET_SUBSTITUTIONS))


class _PatternStarts:
    """Candidate start positions for a pattern whose guess count is proportional to its length."""

    def __init__(self):
        self.open: list[tuple[int, float]] = []

    def best(self, start: int, base_cost: float, end: int) -> tuple[int, float]:
        """Add a candidate start, then return the best start for ``end`` and its total cost.

        Dominated candidates are pruned, so only a few remain: an earlier start without a lower base
        cost can never be optimal again, and neither can a later one that is no cheaper now, since
        its cost grows faster.
        """
        candidates, min_cost = [], math.inf
        for candidate in [
            *(entry for entry in self.open if entry[1] < base_cost),
            (start, base_cost),
        ]:
            if (total_cost := candidate[1] + math.log10(end - candidate[0])) < min_cost:
                candidates.append(candidate)
                min_cost = total_cost
        self.open = candidates
        return candidates[-1][0], min_cost


def _should_merge(current: Segment, following: Segment) -> bool:
    """Return whether both segments are brute force, or ``current`` lies in the next repeat's unit."""
    both_brute_force = current.pattern == following.pattern == "brute_force"
    return both_brute_force or current.end - current.start <= following.unit


def _match_repeats(value: str, min_costs: Sequence[float]) -> Iterator[list[Segment]]:
    """For each end position, yield the cheapest repeat from every periodic run that covers it."""
    code_points = np.fromiter(map(ord, value), np.int32, len(value))
    runs = find_runs(code_points, np.array([0, len(value)]), min_length=2)
    runs_by_first_end, active_runs = defaultdict(list), []
    for start, length, period in np.array(runs[1:]).T.tolist():
        runs_by_first_end[start + 2 * period].append(
            (start + length, period, defaultdict(_PatternStarts))
        )
    for end in range(1, len(value) + 1):
        active_runs, matches = [
            run for run in active_runs if run[0] >= end
        ] + runs_by_first_end.pop(end, []), []
        for _, period, starts_by_phase in active_runs:
            base_cost = min_costs[end - period] - math.log10(period)
            unit_start, total_cost = starts_by_phase[end % period].best(
                end - 2 * period, base_cost, end
            )
            start = unit_start + period
            matches.append(
                Segment(start, end, "repeat", total_cost - min_costs[start], period)
            )
        yield matches


def _count_case_variants(word: str) -> int:
    num_uppercase = sum(map(str.isupper, word))
    if not num_uppercase:
        return 1
    return (
        2
        if word.isupper() or word == word.capitalize()
        else 2 * math.comb(len(word), num_uppercase)
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for digit_run in re.finditer(r"[0-9][0-9/._-]{3,}", value):
        for start in range(digit_run.start(), digit_run.end() - 3):
            year = value[start : start + 4]
            if year.isdigit() and int(year) in _YEARS:
                yield Segment(start, start + 4, "date", math.log10(len(_YEARS)))
            for end in range(start + 6, min(start + 10, digit_run.end()) + 1):
                if (match := _DATE.fullmatch(value, start, end)) and _is_date(match):
                    guesses = 365 * len(_YEARS) * (4 if match[2] else 1)
                    yield Segment(start, end, "date", math.log10(guesses))


def _is_date(match: re.Match) -> bool:
    """Return whether the match has a year first or last, with a day and month in either order."""
    text = match[0]
    if match[2]:
        candidates = [match.group(1, 3, 4), match.group(4, 1, 3)]
    else:
        candidates = [
            (text[:-4], text[-4:-2], text[-2:]),
            (text[4:], text[:2], text[2:4]),
        ]
    for year, *day_and_month in candidates:
        smaller, larger = sorted(map(int, day_and_month))
        if (
            (len(year) == 2 or int(year) in _YEARS)
            and 1 <= smaller <= 12
            and larger <= 31
        ):
            return True
    return False


def _match_keyboard_walks(
    value: str, min_costs: Sequence[float]
) -> Iterator[list[Segment]]:
    """For each end position, yield the cheapest walk of three or more adjacent keys ending there."""
    # ``turns`` accumulates over the whole value. A walk is charged only for those after its first move.
    starts = _PatternStarts()
    key_pos = None
    direction = None
    turns = 0
    excluded_turns = 0
    for end, key in enumerate(value, start=1):
        prev_pos = key_pos
        key_pos = _KEY_POSITIONS.get(key)
        matches = []
        move = (
            prev_pos
            and key_pos
            and (key_pos[0] - prev_pos[0], key_pos[1] - prev_pos[1])
        )
        if not move or (abs(move[0]), abs(move[1])) not in ((0, 1), (1, 0.5)):
            starts, direction = _PatternStarts(), None
        else:
            shift_changed = key_pos[2] != prev_pos[2]
            turns += (move != direction) + shift_changed
            if direction:
                start, total_cost = starts.best(
                    end - 3, min_costs[end - 3] - _TURN_COST * excluded_turns, end
                )
                cost = (
                    total_cost + _FIRST_KEY_COST + _TURN_COST * turns - min_costs[start]
                )
                matches.append(Segment(start, end, "walk", cost))
            direction = move
            excluded_turns = turns - 1 - shift_changed
        yield matches
