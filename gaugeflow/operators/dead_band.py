"""Dead-band filter: a stateful process that reports level changes, with a hot-key shortcut."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import inf
from typing import Self

from gaugeflow.operators.keyed_process import Process, Shortcut


def make_dead_band_process(band: int) -> Process:
    """Build a process that emits readings over `band` from the last emitted level (initially 0)."""
    shortcut = Shortcut(
        partial(_summarise_outcomes, band=band), partial(_apply_summary, band=band)
    )
    schema = "seq bigint, id string, vc int, prev_reported int"
    return Process(0, partial(_step, band=band), schema, shortcut)


def _step(reported: int, reading: tuple, band: int) -> tuple[int, list[tuple]]:
    if reading.vc is None or abs(reading.vc - reported) <= band:
        return reported, []
    return reading.vc, [(reading.seq, reading.id, reading.vc, reported)]


@dataclass
class _Trajectory:
    """The last reported level and report count that result from a given first report.

    After a merge, `joined` points to the parent and `reports` is an offset from the parent's count.
    """

    reported: int
    reports: int = 0
    joined: Self | None = None

    def outcome(self) -> tuple[int, int]:
        trajectory, report_count = self, self.reports
        while trajectory.joined:
            trajectory = trajectory.joined
            report_count += trajectory.reports
        return trajectory.reported, report_count


def _summarise_outcomes(
    readings: Iterator[tuple], band: int
) -> list[tuple[int, int, int]]:
    """Return (first level, last level, report count) for each possible first report.

    For any initial state, the first reported level is a new running minimum or maximum.
    Trajectories merge once they report the same level, so only a few are active at a time.
    """
    candidates = []
    active = {}
    min_level = inf
    max_level = -inf
    for level in (reading.vc for reading in readings if reading.vc is not None):
        triggered = [active.pop(prev) for prev in [*active] if abs(level - prev) > band]
        if not min_level <= level <= max_level:
            min_level = min(min_level, level)
            max_level = max(max_level, level)
            triggered.append(_Trajectory(level))
            candidates.append((level, triggered[-1]))
        for trajectory in triggered:
            trajectory.reported, trajectory.reports = level, trajectory.reports + 1
            if (parent := active.setdefault(level, trajectory)) is not trajectory:
                trajectory.joined, trajectory.reports = (
                    parent,
                    trajectory.reports - parent.reports,
                )
    return [(level, *trajectory.outcome()) for level, trajectory in candidates]


def _apply_summary(
    reported: int, outcomes: list[tuple[int, int, int]], band: int
) -> tuple[int, int]:
    matches = (outcome[1:] for outcome in outcomes if abs(outcome[0] - reported) > band)
    return next(matches, (reported, 0))
