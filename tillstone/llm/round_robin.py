"""Closed-form deficit round-robin scheduling of token queues (Shreedhar and Varghese, 1995).

In every round, each non-empty queue is credited its quantum and emits as many whole tokens as its
credit covers. The remaining fraction is its deficit, which carries over to the next round. Credit
grows linearly until a queue is exhausted and its share is redistributed to the others. Storing one
row per such *phase* is enough to derive the state before any round, so every task can compute the
exact deficits at any point without replaying earlier rounds.
"""

from collections.abc import Sequence

import numpy as np

# Credit is fixed-point in units of 2**-16 tokens, which leaves room for 2**47 tokens in 64 bits.
_FRACTION_BITS = 16


class DeficitRoundRobin:
    """A schedule that drains queues of ``sizes`` tokens at ``round_tokens`` tokens per round.

    Each round is split in proportion to ``weights``. Zero-weight queues wait until the rest are empty.
    """

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], round_tokens: int
    ) -> None:
        self._sizes = np.array(sizes, np.int64)
        required_credit = self._sizes << _FRACTION_BITS
        first_round = 0
        credit = np.zeros_like(required_credit)
        first_rounds = []
        phase_credits = []
        phase_quanta = []
        while (has_tokens := credit < required_credit).any():
            shares = np.where(has_tokens, weights, 0.0)
            if not shares.any():
                shares = np.where(has_tokens, self._sizes, 0.0)
            exact_quanta = shares / shares.sum() * (round_tokens << _FRACTION_BITS)
            quanta = np.ceil(exact_quanta).astype(np.int64)
            first_rounds.append(first_round)
            phase_credits.append(credit)
            phase_quanta.append(quanta)
            is_active = quanta > 0
            n_rounds = int(
                _ceil_div(
                    (required_credit - credit)[is_active], quanta[is_active]
                ).min()
            )
            first_round = first_round + n_rounds
            credit = credit + n_rounds * quanta
        self._first_rounds = np.array(first_rounds, np.int64)
        self._credits = np.array(phase_credits, np.int64)
        self._quanta = np.array(phase_quanta, np.int64)

    def round_of(self, queues: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at the given zero-based index."""
        required_credit = (token_indices + 1) << _FRACTION_BITS
        phases = np.zeros_like(required_credit)
        for queue in np.unique(queues):
            in_queue = queues == queue
            phases[in_queue] = (
                np.searchsorted(self._credits[:, queue], required_credit[in_queue]) - 1
            )
        shortfall = required_credit - self._credits[phases, queues]
        return (
            self._first_rounds[phases]
            + _ceil_div(shortfall, self._quanta[phases, queues])
            - 1
        )

    def given_before(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before the given round."""
        return self._given(queues, *self._locate(rounds))

    def position_of_turn(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the total tokens emitted by all queues before each queue's turn in the given round."""
        phases, turns = self._locate(rounds)
        all_queues = range(len(self._sizes))
        return sum(
            self._given(other, phases, turns + (other < queues)) for other in all_queues
        )

    def _locate(self, rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each round's phase and its offset within that phase."""
        phases = np.searchsorted(self._first_rounds, rounds, "right") - 1
        return phases, rounds - self._first_rounds[phases]

    def _given(
        self, queues: np.ndarray | int, phases: np.ndarray, turns: np.ndarray
    ) -> np.ndarray:
        credit = self._credits[phases, queues] + turns * self._quanta[phases, queues]
        return np.minimum(credit >> _FRACTION_BITS, self._sizes[queues])


def _ceil_div(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return -(-dividend // divisor)
