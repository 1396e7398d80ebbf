"""Executor-side step of the one-to-one assignment: pair per-day queues, vectorized across price groups.

A queue holds either the claims or the orders for one price and day, in id order. It is summarized by its length and
the ids at sampled positions, so large queues stay cheap. Pairs are emitted as runs of consecutive positions.
"""

from collections.abc import Iterable, Iterator
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

RUN_COLUMNS = [
    "price",
    "claim_day",
    "claims_before",
    "order_day",
    "orders_before",
    "length",
]

# Stride between prices in the composite (price, day) sort key. It exceeds the number of days between any two dates.
_PRICE_KEY_STRIDE = 1 << 34


class _Queues:
    """Queues of ``size`` rows, with the first ``taken`` already paired and ``ids`` sampled at 1-based ``places``.

    Each lookup is a single binary search over all queues, using keys that increase from one queue to the next.
    """

    def __init__(self, summaries: pa.Table):
        summaries = summaries.sort_by(
            [(name, "ascending") for name in ("is_claim", "price", "day")]
        )
        self.price, self.is_claim, self.day, self.size, self.taken = (
            summaries[name].to_numpy().astype(np.int64)
            for name in ("price", "is_claim", "day", "size", "taken")
        )
        self._spot = (
            np.unique(self.price, return_inverse=True)[1] * _PRICE_KEY_STRIDE + self.day
        )
        self._owner = np.repeat(
            np.arange(len(summaries)), pc.list_value_length(summaries["ids"]).to_numpy()
        )
        self._places = pc.list_flatten(summaries["places"]).to_numpy()
        self._ranks = np.unique(
            pc.list_flatten(summaries["ids"]).to_numpy(), return_inverse=True
        )[1]
        self._rows_before = np.cumsum(self.size) - self.size
        self._by_place = self._rows_before[self._owner] + self._places
        self._by_rank = self._owner * len(self._ranks) + self._ranks

    def free(self, queues: np.ndarray) -> np.ndarray:
        return self.size[queues] - self.taken[queues]

    def facing(self, reach: int) -> list[np.ndarray]:
        """Return candidate pairs of claim queues (row 0) and order queues (row 1), grouped by ascending distance."""
        claim_queues = np.flatnonzero(self.is_claim)
        order_keys = self._spot[self.is_claim == 0]
        reach = min(reach, _PRICE_KEY_STRIDE // 2)
        starts = order_keys.searchsorted(self._spot[claim_queues] - reach)
        counts = (
            order_keys.searchsorted(self._spot[claim_queues] + reach, "right") - starts
        ).clip(0)
        order_queues = np.repeat(
            starts + counts - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        pairs = np.stack([np.repeat(claim_queues, counts), order_queues])
        distances = abs(self.day[pairs[1]] - self.day[pairs[0]])
        by_distance = np.argsort(distances, kind="stable")
        return np.split(
            pairs[:, by_distance],
            np.flatnonzero(np.diff(distances[by_distance])) + 1,
            axis=1,
        )

    def ahead_of(self, queues: np.ndarray, competitors: np.ndarray) -> np.ndarray:
        """Count each queue's unpaired rows known to have a lower id than all unpaired rows of its competitor, if any."""
        head_indices = (
            self._by_place.searchsorted(
                self._rows_before[competitors] + self.taken[competitors] + 1, "right"
            )
            - 1
        )
        lower_indices = (
            self._by_rank.searchsorted(
                queues * len(self._ranks) + self._ranks[head_indices]
            )
            - 1
        )
        lower_counts = np.where(
            (lower_indices >= 0) & (self._owner[lower_indices] == queues),
            self._places[lower_indices] - self.taken[queues],
            0,
        )
        return np.where(
            (competitors >= 0) & (self.free(competitors) > 0),
            lower_counts,
            self.free(queues),
        )


def _find_competing_queues(pairs: np.ndarray) -> np.ndarray:
    """For each queue in the equidistant ``pairs``, return the queue competing for the same partner, or -1."""
    competitors = np.full_like(pairs, -1)
    for side, partners in enumerate(pairs[::-1]):
        by_partner = np.argsort(partners)
        duplicates = np.flatnonzero(np.diff(partners[by_partner]) == 0)
        first = by_partner[duplicates]
        second = by_partner[duplicates + 1]
        competitors[side, first], competitors[side, second] = (
            pairs[side, second],
            pairs[side, first],
        )
    return competitors


def pair_queues(summaries: pa.Table, reach: int) -> pa.RecordBatch:
    """Compute runs for complete price groups, nearest days first. A zero-length run marks a group needing more ids.

    Two queues pair as many rows as precede their competitors on both sides. Only one of a queue's two partners can
    have the lower next id, so all pairs at the same distance advance together without assigning a row twice.
    """
    queues, runs = _Queues(summaries), []
    stalled_prices = np.zeros(0, np.int64)
    for pairs in queues.facing(reach):
        pairs = pairs[
            :,
            queues.free(pairs).all(axis=0)
            & ~np.isin(queues.price[pairs[0]], stalled_prices),
        ]
        competitors = _find_competing_queues(pairs)
        while (
            can_advance := (lengths := queues.ahead_of(pairs, competitors).min(axis=0))
            > 0
        ).any():
            active_pairs = pairs[:, can_advance]
            days = queues.day[active_pairs]
            offsets = queues.taken[active_pairs]
            runs.append(
                np.array(
                    [
                        queues.price[active_pairs[0]],
                        days[0],
                        offsets[0],
                        days[1],
                        offsets[1],
                        lengths[can_advance],
                    ]
                )
            )
            queues.taken[active_pairs] += lengths[can_advance]
            has_unpaired = queues.free(pairs).all(axis=0)
            pairs = pairs[:, has_unpaired]
            competitors = competitors[:, has_unpaired]
        stalled_prices = np.union1d(stalled_prices, queues.price[pairs[0]])
    sentinel_runs = np.pad(stalled_prices[None], ((0, len(RUN_COLUMNS) - 1), (0, 0)))
    return pa.record_batch(list(np.hstack([*runs, sentinel_runs])), names=RUN_COLUMNS)


def pair_partition(
    batches: Iterable[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs for a partition of queues sorted by price, buffering each batch's last group until it is complete."""
    buffered = []
    for batch in filter(len, batches):
        summaries = pa.Table.from_batches([*buffered, batch])
        prices = summaries["price"].to_numpy()
        if last_group_start := prices.searchsorted(prices[-1]):
            yield pair_queues(summaries.slice(0, last_group_start), reach)
        buffered = summaries.slice(last_group_start).to_batches()
    if buffered:
        yield pair_queues(pa.Table.from_batches(buffered), reach)


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
