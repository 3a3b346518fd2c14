"""The pattern matcher against a plain one that walks each key's events. The events are made up at random."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.matches import Step, matches, one_per_start, without_overlap

KEYS = ["k"]


def _later(events, at, when, until, adjacent):
    """The position of the first later event in ``when``, unless one in ``until`` comes before."""
    for place in range(at + 1, len(events)):
        if events[place] in when:
            return place
        if events[place] in until or adjacent:
            return None
    return None


def _walk(events, steps):
    """All matches as (counts, places)."""
    found = []

    def go(k, counts, places):
        if k == len(steps):
            found.append((tuple(counts), tuple(places)))
            return
        when, least, most, until, adjacent = steps[k]
        some = list(places)
        for n in range(most + 1):
            if n:
                place = _later(events, some[-1], when, until, adjacent) if some else None
                if place is None:
                    break
                some = some + [place]
            if n >= least:
                go(k + 1, counts + [n], some)

    when, least, most, until, adjacent = steps[0]
    for start, kind in enumerate(events):
        if kind not in when:
            continue
        some = [start]
        for n in range(1, most + 1):
            if n > 1:
                place = _later(events, some[-1], when, until, adjacent)
                if place is None:
                    break
                some = some + [place]
            if n >= least:
                go(1, [n], some)
    return found


PATTERNS = {
    "gaps, repeats and a stop": [("a", 2, 4, "d", False), ("b", 1, 1, "d", False)],
    "directly after each other": [("a", 1, 2, "", True), ("b", 1, 1, "", True)],
    "an optional step, a kind in two steps": [("a", 1, 1, "", False), ("bc", 0, 2, "d", False), ("ac", 1, 1, "", False)],
    "one step": [("b", 1, 3, "c", False)],
}


@pytest.mark.parametrize("name", PATTERNS)
def test_matches_equal_a_plain_walk(spark, name):
    """One busy key, cut into blocks, beside small ones; events come in any order; null kinds fit nothing."""
    some = random.Random(name)
    keys = {"busy": 3000, "x": 7, "": 1, "y": 40}
    events = {k: [some.choice(["a", "b", "c", "d", None, "e"]) for _ in range(n)] for k, n in keys.items()}
    rows = [(k, 10 * t, kind, f"{k}{t}") for k, kinds in events.items() for t, kind in enumerate(kinds)]
    some.shuffle(rows)
    table = spark.createDataFrame(rows, "k string, t long, kind string, id string")
    steps = [Step(F.col("kind").isin(*when), least, most, F.col("kind").isin(*until) if until else None, adjacent) for when, least, most, until, adjacent in PATTERNS[name]]
    found = matches(table, KEYS, [F.col("t")], steps, ["id", "t"]).cache()
    got = sorted((r.k, tuple(r.counts), tuple(e.t // 10 for e in r.events)) for r in found.collect())
    walked = {k: _walk([e or "-" for e in kinds], PATTERNS[name]) for k, kinds in events.items()}
    assert got == sorted((k, *m) for k, ms in walked.items() for m in ms)

    single = one_per_start(found, KEYS).cache()
    best = {}
    for k, ms in walked.items():
        for counts, places in ms:
            rank = (places[-1], -len(places), tuple(-n for n in counts))
            best[k, places[0]] = min(best.get((k, places[0]), (rank, places)), (rank, places))
    assert sorted((r.k, tuple(e.t // 10 for e in r.events)) for r in single.collect()) == sorted((k, b[1]) for (k, _), b in best.items())

    kept, ends = [], {}
    for (k, start), (_, places) in sorted(best.items()):
        if start > ends.get(k, -1):
            ends[k] = places[-1]
            kept.append((k, places))
    assert sorted((r.k, tuple(e.t // 10 for e in r.events)) for r in without_overlap(single, KEYS).collect()) == sorted(kept)


def test_no_events_and_wrong_steps(spark):
    none = spark.createDataFrame([], "k string, t long")
    found = matches(none, KEYS, [F.col("t")], [Step(F.lit(True))], ["t"])
    assert without_overlap(one_per_start(found, KEYS), KEYS).collect() == []
    with pytest.raises(ValueError, match="first step"):
        matches(none, KEYS, [F.col("t")], [Step(F.lit(True), 0)], ["t"])
