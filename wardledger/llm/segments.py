"""Maximum-scoring segments of a sequence and their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background_score: float
) -> list[Segment]:
    """Find all maximal segments in linear time (Ruzzo and Tompa, 1999); ends are exclusive.

    ``hits`` holds the positive scores in ascending position order. Every other position scores
    ``background_score``, which is negative. Each candidate points to the nearest earlier one that
    starts from a lower cumulative score, so searches never scan past a candidate twice.
    """
    stack: list[_Candidate] = []
    total, end = 0.0, 0
    for position, score in hits:
        start = position
        total_before = total + background_score * (position - end)
        total, end = total_before + score, position + 1
        lower = len(stack) - 1
        while True:
            while lower >= 0 and stack[lower].total_before >= total_before:
                lower = stack[lower].lower
            if lower < 0 or stack[lower].total_after >= total:
                break
            merged = stack[lower]
            del stack[lower:]
            start = merged.start
            total_before = merged.total_before
            lower = merged.lower
        stack.append(_Candidate(start, end, total_before, total, lower))
    return [
        Segment(entry.start, entry.end, entry.total_after - entry.total_before)
        for entry in stack
    ]


@dataclass(frozen=True)
class NullDistribution:
    """Null model expecting ``length * exp(log_rate - decay * x)`` segments to score at least ``x``.

    The maximum score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    log_rate: float
    decay: float

    @classmethod
    def fit(
        cls, threshold: float, length: int, n_segments: int, total_excess: float
    ) -> NullDistribution:
        """Fit by maximum likelihood from the count and total excess of segments above ``threshold``.

        One pseudo-observation smooths the decay towards 1, its value for true log-odds scores.
        """
        decay = (n_segments + 1) / (total_excess + 1)
        return cls(math.log((n_segments + 1) / (length + 1)) + decay * threshold, decay)

    def surprise(self, score: float, length: int) -> float:
        """Return the negative log of the E-value, the expected number of such segments by chance."""
        return self.decay * score - self.log_rate - math.log(length)

    def p_value(self, score: float, length: int) -> float:
        return -math.expm1(-math.exp(min(-self.surprise(score, length), 10)))

    def evidence(self, scores: Iterable[float], length: int) -> float:
        """Return the top segments' combined negative log p-value (Karlin and Altschul, 1993)."""
        best = score_sum = 0.0
        for count, score in enumerate(sorted(scores, reverse=True), start=1):
            score_sum += self.surprise(score, length)
            if count == 1:
                best = max(best, score_sum)
            elif (
                score_sum >= count * count + count - 1
            ):  # The tail approximation is valid here.
                log_factorials = math.lgamma(count + 1) + math.lgamma(count)
                best = max(
                    best, score_sum - (count - 1) * math.log(score_sum) + log_factorials
                )
        return best
