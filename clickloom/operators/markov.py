"""Removal effects in an absorbing Markov chain.

Removing a state loses exactly the conversions (paths ending in WON) that pass through it, so its effect is

    P(reach it) * P(convert from it) / P(convert),  where  P(reach it) = visits from the start / visits from itself.

States are free text and can have high cardinality, so no all-pairs matrix is built. Low-degree states are
eliminated, which preserves the expected visits between all other states, and their own values are recovered by
back-substitution (Takahashi et al., 1973). The expected visits to each remaining state solve one sparse linear
system, and these systems are distributed across tasks.
"""

import math
import sys
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from clickloom.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START, WON, LOST = _ENDS = "start", "won", "lost"
MIN_STEPS_PER_TASK = 2_000
# Each solver sweep solves the block of this many highest-traffic states exactly.
BUSY_STATES = 2_048
_MAX_CELLS_PER_BATCH = 1_000_000
_TOLERANCE = 1e-15


def removal_effects(transitions: DataFrame) -> DataFrame:
    """Return (`state`, `effect`) for each state except START, given transition counts (`source`, `target`, `steps`).

    Every path must begin at START and end in WON or LOST. If none converts, all effects are 0. `transitions` has
    one row per distinct transition and is replicated to every task.
    """
    parallelism = transitions.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        1, min(parallelism, math.ceil(transitions.count() / MIN_STEPS_PER_TASK))
    )
    # Drop self-loops, which do not affect the probability of reaching any state.
    replicated = transitions.where("source != target").withColumn(
        "task", explode(sequence(lit(0), lit(tasks - 1)))
    )

    def solve(chain: pa.Table) -> pa.Table:
        return _compute_removal_terms(chain, tasks)

    by_task = replicated.repartitionById(tasks, "task").groupBy("task")
    terms = by_task.applyInArrow(
        solve, "state string, wins_through double, own_visits double"
    )
    return materialize(
        terms.groupBy("state").agg(
            (F.max("wins_through") / F.sum("own_visits")).alias("effect")
        )
    )


def _compute_removal_terms(transitions: pa.Table, tasks: int) -> pa.Table:
    """Compute the numerator of each state's removal effect and this task's share of the denominator.

    The numerator is the expected visits from START times the relative conversion probability. The denominator is
    the expected visits to the state when starting from it.
    """
    traffic = (
        transitions.group_by("source")
        .aggregate([("steps", "sum")])
        .filter(pc.field("source") != START)
    )
    states_by_traffic = traffic.sort_by(
        [("steps_sum", "descending"), ("source", "ascending")]
    )["source"]
    states = pa.concat_arrays(
        [pa.array(_ENDS, states_by_traffic.type), *states_by_traffic.chunks]
    )
    sources, targets = (
        pc.index_in(transitions[col], states).to_numpy().astype(np.int64)
        for col in ("source", "target")
    )
    out_counts = np.bincount(sources, transitions["steps"].to_numpy(), len(states))
    probs = transitions["steps"].to_numpy() / out_counts[sources]
    order = np.lexsort((targets, sources))
    chain = _MarkovChain(
        sources[order],
        targets[order],
        probs[order],
        out_counts,
        transitions["task"][0].as_py(),
        tasks,
    )

    start_visits, conversion_probs, return_visits = chain.solve(
        max_moves=2 * len(transitions)
    )
    weighted_visits = np.maximum(
        start_visits * conversion_probs / (conversion_probs[0] or 1), 0
    )
    self_visits = 1 / tasks + chain.sum_by(chain.sources, chain.chances * return_visits)
    return pa.table(
        {"state": states, "wins_through": weighted_visits, "own_visits": self_visits}
    ).slice(len(_ENDS))


@dataclass(frozen=True)
class _MarkovChain:
    """Sparse transitions sorted by source. States are indexed with `_ENDS` first, then by descending `traffic`."""

    sources: np.ndarray
    targets: np.ndarray
    chances: np.ndarray
    traffic: np.ndarray
    task: int
    tasks: int

    def sum_by(
        self, states: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(states, values, len(self.traffic))

    def solve(self, max_moves: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each state's visits from START and conversion probability, and each transition's return visits.

        Return visits are this task's share of the expected visits from a transition's target back to its source.
        """
        is_eliminated = self._thin_states()
        if len(self.sources) > max_moves or not is_eliminated.any():
            return self._solve_by_sweeps()
        sources = self.sources
        targets = self.targets
        probs = self.chances
        size = len(is_eliminated)
        incoming, outgoing = (
            np.flatnonzero(is_eliminated[end] & (sources != targets))
            for end in (targets, sources)
        )
        holding_times = 1 / np.where(
            is_eliminated, self.sum_by(sources[outgoing], probs[outgoing]), 1
        )

        # Build bypass transitions by pairing each transition into an eliminated state with each one out of it.
        start, stop = (
            np.searchsorted(sources[outgoing], targets[incoming], side)
            for side in ("left", "right")
        )
        in_idx = np.repeat(incoming, stop - start)
        out_idx = outgoing[
            np.repeat(stop - np.cumsum(stop - start), stop - start)
            + np.arange(len(in_idx))
        ]
        retained = np.flatnonzero(~is_eliminated[sources] & ~is_eliminated[targets])
        keys, inverse = np.unique(
            sources[np.r_[retained, in_idx]] * size + targets[np.r_[retained, out_idx]],
            return_inverse=True,
        )
        reduced_probs = np.bincount(
            inverse,
            np.r_[
                probs[retained],
                probs[in_idx] * holding_times[sources[out_idx]] * probs[out_idx],
            ],
        )
        reduced_chain = replace(
            self, sources=keys // size, targets=keys % size, chances=reduced_probs
        )
        start_visits, conversion_probs, reduced_visits = reduced_chain.solve(max_moves)

        start_visits += holding_times * self.sum_by(
            targets[incoming], (start_visits[sources] * probs)[incoming]
        )
        conversion_probs += holding_times * self.sum_by(
            sources[outgoing], (probs * conversion_probs[targets])[outgoing]
        )
        return_visits = np.zeros(len(sources))
        bypass_visits = (
            reduced_visits[inverse[len(retained) :]] * holding_times[sources[out_idx]]
        )
        return_visits[retained] = reduced_visits[inverse[: len(retained)]]
        np.add.at(
            return_visits,
            np.r_[in_idx, out_idx],
            np.r_[bypass_visits * probs[out_idx], bypass_visits * probs[in_idx]],
        )
        self_visits = holding_times * (
            1 / self.tasks
            + self.sum_by(sources[outgoing], (probs * return_visits)[outgoing])
        )
        return (
            start_visits,
            conversion_probs,
            np.where(
                is_eliminated[sources] & is_eliminated[targets],
                self_visits[sources],
                return_visits,
            ),
        )

    def _thin_states(self) -> np.ndarray:
        """Return a mask of states to eliminate: those needing fewer bypasses than any neighbour, cheapest first.

        No states are selected if an elimination pass would not be worthwhile.
        """
        sources, targets = (
            end[self.sources != self.targets] for end in (self.sources, self.targets)
        )
        bypass_counts = self.sum_by(sources) * self.sum_by(targets)
        by_cost = np.argsort(
            bypass_counts
            + np.random.default_rng(len(sources)).random(len(bypass_counts))
        )
        rank = np.argsort(by_cost)
        mask = bypass_counts > 0
        mask[
            np.where(rank[sources] > rank[targets], sources, targets)[
                mask[sources] & mask[targets]
            ]
        ] = False
        mask &= np.cumsum((bypass_counts * mask)[by_cost])[rank] <= 2 * len(sources)
        state_count = np.count_nonzero(bypass_counts) + len(_ENDS)
        return mask & (state_count > BUSY_STATES) & (mask.sum() * 50 > state_count)

    def _solve_by_sweeps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        states = np.union1d(self.sources, range(len(_ENDS)))
        sources = np.searchsorted(states, self.sources)
        targets = np.searchsorted(states, self.targets)
        traffic = self.traffic[states]
        transient_mask = 1.0 * (self.traffic[states] > 0)
        system = _LinearSystem(sources, targets, self.chances, transient_mask, traffic)
        transposed = _LinearSystem(
            targets, sources, self.chances, traffic, transient_mask
        )

        start_visits = np.zeros(len(self.traffic))
        conversion_probs = np.zeros(len(self.traffic))
        return_visits = np.zeros(len(sources))
        [start_visits[states]], [conversion_probs[states]] = transposed.solve(
            np.array([0])
        ), system.solve(np.array([1]))
        task_states = np.arange(self.task, len(states), self.tasks)
        batch_size = max(1, _MAX_CELLS_PER_BATCH // len(sources))
        for batch in np.split(
            task_states, range(batch_size, len(task_states), batch_size)
        ):
            in_batch = np.isin(sources, batch)
            return_visits[in_batch] = system.solve(batch)[
                np.searchsorted(batch, sources[in_batch]), targets[in_batch]
            ]
        return start_visits, conversion_probs * (1 in targets), return_visits


class _LinearSystem:
    """Solves x = e + M x for a unit vector e and the sparse matrix M with `values` at (`rows`, `columns`).

    When paths are long, the error along `slow_mode` decays only at the absorption rate. It is periodically
    deflated by the amount that makes the residual orthogonal to `weights`.
    """

    def __init__(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        slow_mode: np.ndarray,
        weights: np.ndarray,
    ):
        in_dense_block = np.maximum(rows, columns) < BUSY_STATES
        dense_block = np.eye(min(len(slow_mode), BUSY_STATES))
        dense_block[rows[in_dense_block], columns[in_dense_block]] -= values[
            in_dense_block
        ]
        self._busy_inverse = np.linalg.inv(dense_block).T
        sparse_idx = np.flatnonzero(~in_dense_block)[np.argsort(rows[~in_dense_block])]
        self._rows, self._row_starts = np.unique(rows[sparse_idx], return_index=True)
        self._columns = columns[sparse_idx]
        self._values = values[sparse_idx]
        self._slow = slow_mode
        self._slow_residual = slow_mode - np.bincount(
            rows, values * slow_mode[columns], len(slow_mode)
        )
        self._weights = weights / (weights @ self._slow_residual)

    def solve(self, unit_indices: np.ndarray) -> np.ndarray:
        """Solve for the unit vector at each of `unit_indices`, returning one solution per row."""
        residual = 1.0 * (unit_indices[:, None] == np.arange(len(self._slow)))
        solution = np.zeros_like(residual)
        for num_sweeps in count(8):
            for _ in range(num_sweeps):
                residual[:, :BUSY_STATES] = (
                    residual[:, :BUSY_STATES] @ self._busy_inverse
                )
                solution += residual
                products = residual.take(self._columns, axis=1) * self._values
                residual = np.zeros_like(residual)
                residual[:, self._rows] = np.add.reduceat(
                    products, self._row_starts, axis=1
                )
                if not (
                    np.abs(residual).max(axis=1) > _TOLERANCE * solution.max(axis=1)
                ).any():
                    return solution
            corrections = (residual @ self._weights)[:, None]
            solution = solution + corrections * self._slow
            residual = residual - corrections * self._slow_residual
