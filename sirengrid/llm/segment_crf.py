"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a run of tokens into segments. Each entity is one of the run's candidate
segments, scored with segment-level features; every other token is its own segment with label 0.
Dynamic programming over segment end positions selects boundaries and labels jointly.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

OUTSIDE = 0
LEARNING_RATE = 0.3


class Segment(NamedTuple):
    """A token range from `start` to `end` (exclusive) and its feature names."""

    start: int
    end: int
    features: list[str]


class Run(NamedTuple):
    """A token sequence's length and its candidate segments, ordered by end position."""

    n_tokens: int
    segments: Iterable[Segment]


Entity = tuple[int, int, int]


class SegmentCRF:
    """A semi-Markov CRF with one weight per (feature, label) pair.

    Transitions are modelled by treating the previous segment's label as an additional feature.
    """

    def __init__(
        self, n_labels: int, weights: dict[str, np.ndarray] | None = None
    ) -> None:
        self.n_labels = n_labels
        self._after = [f"after={label}" for label in range(n_labels)]
        self.weights = {name: np.zeros(n_labels) for name in self._after} | (
            weights or {}
        )
        self._only_outside = np.where(np.arange(n_labels) == OUTSIDE, 0, -np.inf)
        self._only_entities = np.where(np.arange(n_labels) == OUTSIDE, -np.inf, 0)

    def transitions(self) -> np.ndarray:
        """Return the transition score matrix, indexed by [previous label, next label]."""
        return np.array([self.weights[name] for name in self._after])

    def steps(self, run: Run) -> Iterator[tuple[Segment, np.ndarray]]:
        """Yield each allowed segment with its per-label scores, ordered by end position."""
        segments = iter(run.segments)
        segment = next(segments, None)
        for end in range(1, run.n_tokens + 1):
            yield Segment(end - 1, end, []), self._only_outside
            while segment and segment.end == end:
                feature_weights = (
                    self.weights[name]
                    for name in segment.features
                    if name in self.weights
                )
                yield segment, sum(feature_weights, self._only_entities)
                segment = next(segments, None)

    def decode(self, run: Run) -> list[Entity]:
        """Return (start, end, label) for each entity in the highest-scoring (Viterbi) labelling."""
        transitions = self.transitions()
        best_scores = np.full((run.n_tokens + 1, self.n_labels), -np.inf)
        best_scores[0] = self._only_outside
        backpointers = np.zeros(best_scores.shape, np.int32)
        for (start, end, _), scores in self.steps(run):
            path_scores = (best_scores[start, :, None] + transitions).max(
                axis=0
            ) + scores
            backpointers[end, path_scores > best_scores[end]] = start
            np.maximum(best_scores[end], path_scores, out=best_scores[end])

        entities, end, label = [], run.n_tokens, OUTSIDE
        while end:
            label = int((best_scores[end] + transitions[:, label]).argmax())
            start = int(backpointers[end, label])
            if label != OUTSIDE:
                entities.append((start, end, label))
            end = start
        return entities[::-1]

    def gradient(self, run: Run, entities: Sequence[Entity]) -> dict[str, np.ndarray]:
        """Compute a labelling's log-likelihood gradient: observed minus expected feature counts."""
        transitions = self.transitions()
        steps = list(self.steps(run))
        forward = np.full((run.n_tokens + 1, self.n_labels), -np.inf)
        backward = forward.copy()
        forward[0], backward[-1] = self._only_outside, transitions[:, OUTSIDE]
        for (start, end, _), scores in steps:
            incoming = (
                np.logaddexp.reduce(forward[start, :, None] + transitions) + scores
            )
            forward[end] = np.logaddexp(forward[end], incoming)
        log_partition = np.logaddexp.reduce(forward[-1] + backward[-1])

        gold_labels = {(start, end): label for start, end, label in entities}
        gradient = defaultdict(lambda: np.zeros(self.n_labels))
        transition_grad = np.zeros_like(transitions)
        transition_grad[:, OUTSIDE] -= np.exp(
            forward[-1] + backward[-1] - log_partition
        )
        for (start, end, features), scores in reversed(steps):
            outgoing = transitions + (scores + backward[end])
            backward[start] = np.logaddexp(
                backward[start], np.logaddexp.reduce(outgoing, axis=1)
            )
            marginals = np.exp(forward[start, :, None] + outgoing - log_partition)
            transition_grad -= marginals
            is_gold = np.arange(self.n_labels) == gold_labels.get((start, end), -1)
            segment_grad = is_gold - marginals.sum(axis=0)
            for name in features:
                gradient[name] += segment_grad

        position, prev_label = 0, OUTSIDE
        entities_by_start = {start: (end, label) for start, end, label in entities}
        while position <= run.n_tokens:
            position, label = entities_by_start.get(position, (position + 1, OUTSIDE))
            transition_grad[prev_label, label] += 1
            prev_label = label
        return gradient | dict(zip(self._after, transition_grad, strict=True))

    def train(
        self, examples: Sequence[tuple[Run, Sequence[Entity]]], n_epochs: int
    ) -> None:
        """Maximize the conditional likelihood of the examples with AdaGrad, without shuffling."""
        squared_grad_sums = defaultdict(lambda: np.full(self.n_labels, 0.1))
        for _ in range(n_epochs):
            for run, entities in examples:
                for name, grad in self.gradient(run, entities).items():
                    squared_grad_sums[name] += grad * grad
                    step = LEARNING_RATE * grad / np.sqrt(squared_grad_sums[name])
                    self.weights[name] = self.weights.get(name, 0) + step
