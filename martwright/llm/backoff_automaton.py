"""A smoothed n-gram model as a weighted automaton with failure arcs.

The representation follows Allauzen, Mohri and Roark, "Generalized algorithms for constructing
statistical language models" (2003). Every history seen in training is a state, and every n-gram is an
arc. A state with no arc for the next token backs off along its failure arc to the next shorter history.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_ROOT_STATE = 0
_LANE_TOKENS = 64


@dataclass(frozen=True)
class Smoothing:
    """P(w | h) = (c(hw) + a P(w | shorter h)) / (c(h) + a), where a = strength * c(h) ** growth.

    This is Witten-Bell smoothing, with the number of distinct tokens after a history estimated from
    its count using Heaps' law. Unigrams use add-one smoothing, with one entry shared by all unknown
    tokens, so that the probabilities given any history sum to 1.
    """

    strength: float = 4.0
    growth: float = 0.8

    def prior_weight(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(history_counts, 1) ** self.growth


class Ngrams(NamedTuple):
    """The distinct n-grams of one order. For unigrams, the array index is the token id."""

    counts: np.ndarray
    last_tokens: np.ndarray
    # Indices into the (n-1)-grams: the history drops the last token, and the suffix drops the first.
    histories: np.ndarray
    suffixes: np.ndarray


class BackoffAutomaton:
    """An n-gram automaton weighted by log10 probabilities. `end` terminates a text and is the next one's history."""

    def __init__(
        self,
        levels: Sequence[Ngrams],
        unigram_probs: np.ndarray,
        end: int,
        smoothing: Smoothing,
    ) -> None:
        self._end = end
        self._memory = len(levels) - 1
        self._alphabet = len(unigram_probs)
        # First state id for each n-gram order. The highest order has no states.
        state_offsets = np.cumsum(
            [_ROOT_STATE + 1, *(len(level.counts) for level in levels)]
        )

        def get_state_ids(order: int, fallback: np.ndarray | int) -> np.ndarray:
            counts = levels[order - 1].counts
            is_state = (counts > 0) & (order < len(levels))
            return np.where(
                is_state, state_offsets[order - 1] + np.arange(len(counts)), fallback
            )

        probs = unigram_probs
        targets = get_state_ids(1, _ROOT_STATE)
        start_state = targets[end]
        arcs = [(np.arange(self._alphabet), probs, targets)]
        failure_arcs = [([_ROOT_STATE], [1.0])]
        suffix_states = np.full(self._alphabet, _ROOT_STATE)
        for order, (prev_level, level) in enumerate(pairwise(levels), 2):
            prior = smoothing.prior_weight(prev_level.counts)
            total = prev_level.counts + prior
            failure_arcs.append((suffix_states, prior / total))
            suffix_states = state_offsets[order - 2] + level.suffixes

            probs = (
                level.counts + prior[level.histories] * probs[level.suffixes]
            ) / total[level.histories]
            targets = np.where(
                level.last_tokens == end,
                start_state,
                get_state_ids(order, targets[level.suffixes]),
            )
            labels = (
                state_offsets[order - 2] + level.histories
            ) * self._alphabet + level.last_tokens
            observed = np.flatnonzero(level.counts)
            observed = observed[np.argsort(labels[observed])]
            arcs.append((labels[observed], probs[observed], targets[observed]))

        # Each arc label packs the source state and token into one integer. Labels are sorted ascending.
        self._labels, probs, self._targets = map(
            np.concatenate, zip(*arcs, strict=True)
        )
        self._weights = np.log10(probs)
        self._failure_targets, probs = map(
            np.concatenate, zip(*failure_arcs, strict=True)
        )
        self._failure_weights = np.log10(probs)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of every token in a stream of texts, each terminated by the end token.

        The stream is split into lanes that advance in lockstep. A state depends only on the last few tokens,
        so prefixing a lane with that context puts it in the state where the previous lane ends.
        """
        padded = np.pad(
            tokens,
            (self._memory, -len(tokens) % _LANE_TOKENS),
            constant_values=self._end,
        )
        lanes = sliding_window_view(padded, self._memory + _LANE_TOKENS)[::_LANE_TOKENS]
        states = np.full(len(lanes), _ROOT_STATE)
        weights = np.array(
            [self._advance(states, next_tokens) for next_tokens in lanes.T]
        )
        return weights[self._memory :].T.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each of the `states` in place by its token and return the summed weight of the arcs it took."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            labels = states[pending] * self._alphabet + tokens[pending]
            # Search in ascending order for better CPU cache locality.
            sort_indices = np.argsort(labels)
            pending = pending[sort_indices]
            labels = labels[sort_indices]
            arc_indices = np.searchsorted(self._labels, labels, side="right") - 1
            found = self._labels[arc_indices] == labels
            sources = states[pending]
            weights[pending] += np.where(
                found, self._weights[arc_indices], self._failure_weights[sources]
            )
            states[pending] = np.where(
                found, self._targets[arc_indices], self._failure_targets[sources]
            )
            pending = pending[~found]
        return weights
