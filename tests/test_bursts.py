"""Bursts against a brute-force version over random time lines."""

from __future__ import annotations

import random

import pytest

from eventlens.operators.bursts import bursts


def _brute(times: list[int], least: int, span: int) -> list[tuple]:
    """Join every dense group with all groups that share an event with it."""
    times = sorted(times)
    groups = []
    for i, t in enumerate(times):
        held = {j for j in range(i, len(times)) if times[j] <= t + span}
        if len(held) >= least:
            groups.append(held)
    found: list[tuple[set, int]] = []
    for g in groups:
        peak = len(g)
        apart = []
        for other, n in found:
            if other & g:
                g, peak = g | other, max(peak, n)
            else:
                apart.append((other, n))
        found = [*apart, (g, peak)]
    return sorted((times[min(g)], times[max(g)], len(g), n) for g, n in found)


@pytest.mark.parametrize("least", [2, 3, 5])
def test_bursts_equal_brute_force(spark, least):
    some = random.Random(least)
    lines = {f"u{k}": [some.randrange(some.choice([60, 400, 2000])) - 300 for _ in range(some.randint(0, 120))] for k in range(25)}
    lines["same time"], lines[""] = [7] * 30, [0, 10, 20, 31, 41]
    rows = [(u, t) for u, times in lines.items() for t in times] + [(None, 5)] * 9 + [("untimed", None)] * 9
    got: dict = {}
    for r in bursts(spark.createDataFrame(rows, "user string, t long"), "user", "t", least, 10).collect():
        got.setdefault(r.user, []).append(tuple(r)[1:])
    want = {u: b for u, times in lines.items() if (b := _brute(times, least, 10))}
    assert {u: sorted(b) for u, b in got.items()} == want


def test_no_events_no_bursts(spark):
    assert bursts(spark.createDataFrame([], "user string, t long"), "user", "t", 3, 10).count() == 0
    with pytest.raises(ValueError):
        bursts(spark.createDataFrame([], "user string, t long"), "user", "t", 1, 10)
