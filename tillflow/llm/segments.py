"""Find the maximal-scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tillflow.llm.attention import sigmoid

_NEWTON_STEPS = 50
# Prior intercept and slope for the logistic regression, and the strength of the L2 penalty towards them.
_PRIOR_CURVE, _RIDGE = np.array([-5.0, 3.0]), 0.1


class Segment(NamedTuple):
    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    first: int
    last: int
    # Cumulative score before and after the segment, and the index of the nearest earlier candidate with a smaller ``low``.
    low: float
    high: float
    lower: int


def find_maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Return all maximal-scoring segments, given each positive score's position and the cumulative sums before and after it.

    Runs in linear time. See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring
    Subsequences", 1999.
    """
    candidates: list[_Candidate] = []
    for position, low, high in positive_steps:
        first, prev_index = position, len(candidates) - 1
        while True:
            while prev_index >= 0 and candidates[prev_index].low >= low:
                prev_index = candidates[prev_index].lower
            if prev_index < 0 or candidates[prev_index].high >= high:
                break
            previous = candidates[prev_index]
            del candidates[prev_index:]
            first = previous.first
            low = previous.low
            prev_index = previous.lower
        candidates.append(_Candidate(first, position, low, high, prev_index))
    return [
        Segment(candidate.first, candidate.last, candidate.high - candidate.low)
        for candidate in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueModel:
    """Convert a sequence's segment scores into the probability that the sequence is not background.

    In ``n`` background tokens, ``density * n * exp(-decay * s)`` segments are expected to score at least ``s``, so the
    maximum follows a Gumbel distribution. A segment's surprise is the negative log of that expected count (its E-value),
    and surprises are summed per sequence. See Karlin and Altschul, "Applications and Statistics for Multiple High-Scoring
    Segments in Molecular Sequences", 1993. Logistic regression maps that sum to a probability.

    ``scores`` holds each segment's score, and ``sequences`` holds its sequence as an index into ``lengths``.
    """

    density: float
    decay: float
    intercept: float = 0.0
    slope: float = 0.0
    floor: float = 0.0

    @classmethod
    def fit(
        cls,
        scores: np.ndarray,
        sequences: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
    ) -> ExtremeValueModel:
        """Fit the background distribution on negatives (label 0), and the regression on those plus positives with a segment.

        Positives without segments carry no information about segment scores. Their share of all sequences
        becomes the probability ``floor``.
        """
        background_scores = scores[labels[sequences] == 0]
        # Smooth with a pseudocount of one segment in 1,000 tokens, which gives the decay of 1 expected for exact log-odds.
        smoothed_count = len(background_scores) + 1
        model = cls(
            density=smoothed_count / (lengths[labels == 0].sum() + 1000),
            decay=smoothed_count / (background_scores.sum() + 1),
        )
        positive_without_segments = (labels == 1) & (
            np.bincount(sequences, minlength=len(labels)) == 0
        )
        features = np.column_stack(
            [np.ones(len(labels)), model._evidence(scores, sequences, lengths)]
        )
        features = features[~positive_without_segments]
        labels = labels[~positive_without_segments]
        coefficients = _PRIOR_CURVE.copy()
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(features @ coefficients)
            hessian = (features.T * probs * (1 - probs)) @ features + _RIDGE * np.eye(2)
            step = np.linalg.solve(
                hessian,
                features.T @ (probs - labels) + _RIDGE * (coefficients - _PRIOR_CURVE),
            )
            coefficients -= step / max(1, np.abs(step).max())
        return replace(
            model,
            intercept=coefficients[0],
            slope=coefficients[1],
            floor=positive_without_segments.mean(),
        )

    def surprises(
        self, scores: np.ndarray, sequences: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return self.decay * scores - np.log(self.density * lengths[sequences])

    def probabilities(
        self, scores: np.ndarray, sequences: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        probs = sigmoid(
            self.intercept + self.slope * self._evidence(scores, sequences, lengths)
        )
        return self.floor + (1 - self.floor) * probs

    def _evidence(
        self, scores: np.ndarray, sequences: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return np.log1p(
            np.bincount(
                sequences,
                np.maximum(self.surprises(scores, sequences, lengths), 0),
                len(lengths),
            )
        )
