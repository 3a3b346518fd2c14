"""Event patterns of several steps per key: repeats, gaps, stop events and skip strategies.

A match takes one event after another: each is the first later one that fits, so where the
next event lies depends only on where the last one was. One scan per key therefore finds, for
every event and step, the position to go on at (``keyed_scan`` cuts busy keys into blocks and
joins their results), and each further event of a match is a lookup by key and position.
No task ever holds all events of a key.

Matches may overlap. ``one_per_start`` and ``without_overlap`` choose among them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.sequence import keyed_scan
from eventlens.session import run_folder


class Step(NamedTuple):
    """``least`` to ``most`` events for which ``when`` holds; ``least`` 0 makes the step optional.

    Other events may lie between, unless ``adjacent``. An event for which ``until`` holds ends the
    search for the step's events, unless it fits itself. A null condition counts as false.
    """

    when: Column
    least: int = 1
    most: int = 1
    until: Column | None = None
    adjacent: bool = False


def _kept(table: DataFrame, job: str) -> DataFrame:
    folder = run_folder(table.sparkSession, job)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _links(events: DataFrame, keys: Sequence[str], order: Sequence[Column], steps: Sequence[Step], cols: Sequence[str]) -> DataFrame:
    """Each event with its position, ``fits`` (the first step) and, for step k, the position ``to_k`` of its next event."""
    flags = {f"_w{k}": F.coalesce(s.when, F.lit(False)) for k, s in enumerate(steps)}
    flags |= {f"_u{k}": F.coalesce(s.until, F.lit(False)) for k, s in enumerate(steps) if s.until is not None}
    flagged = events.select(*keys, *[o.alias(f"_o{k}") for k, o in enumerate(order)], F.struct(*cols).alias("_cols"), *[e.alias(n) for n, e in flags.items()])
    if not any(s.adjacent for s in steps):
        flagged = flagged.where(F.greatest(*flags, F.lit(False)))
    numbered = keyed_scan(flagged, keys, [F.col(f"_o{k}") for k in range(len(order))], pos="at")
    numbered = _kept(numbered.select(*keys, "at", "_cols", *flags), "match_events")
    later = {f"_next{name}": F.when(F.col(name), F.col("at")) for name in flags}
    found = keyed_scan(numbered, keys, [-F.col("at")], mins=later, inclusive=False, pos="_back", ties=False)
    to = []
    for k, step in enumerate(steps):
        at = F.col(f"_next_w{k}")
        reached = F.lit(True)
        if step.until is not None:
            reached &= F.coalesce(F.col(f"_next_u{k}") >= at, F.lit(True))
        if step.adjacent:
            reached &= at == F.col("at") + 1
        to.append(F.when(reached, at).alias(f"to_{k}"))
    return _kept(found.select(*keys, "at", F.col("_cols").alias("event"), F.col("_w0").alias("fits"), *to), "match_links")


def matches(events: DataFrame, keys: Sequence[str], order: Sequence[Column], steps: Sequence[Step], cols: Sequence[str]) -> DataFrame:
    """All matches of ``steps`` in each key's events, one for each start and number of repeats.

    Returns the keys, ``first_at`` and ``last_at`` (positions among the events that matter to the
    pattern), ``counts`` (events taken by each step) and ``events`` (``cols`` of each event taken, in
    order). A match starts at every event that fits the first step, which cannot be optional. ``order``
    must make the events of a key distinct; keys must not be null.
    """
    if not steps or steps[0].least < 1 or any(s.most < max(1, s.least) for s in steps):
        raise ValueError("the first step takes at least one event, and no step more than its most")
    links = _links(events, keys, order, steps, cols)
    targets = [f"to_{k}" for k in range(len(steps))]
    place = links.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("at").alias("_at"), F.col("event").alias("_event"), *[F.col(t).alias(f"_{t}") for t in targets])

    def taken(begun: DataFrame, k: int) -> DataFrame:
        """``begun`` with one more event, of step ``k``."""
        at = [F.col(key) == F.col(f"_k{i}") for i, key in enumerate(keys)]
        reached = begun.where(F.col(f"to_{k}").isNotNull()).join(place, [*at, F.col(f"to_{k}") == F.col("_at")])
        counts = F.transform("counts", lambda n, i: F.when(i == k, n + 1).otherwise(n))
        return reached.select(
            *keys, "first_at", F.col("_at").alias("last_at"), counts.alias("counts"), F.concat("events", F.array("_event")).alias("events"), *[F.col(f"_{t}").alias(t) for t in targets]
        )

    counts = F.array(F.lit(1), *[F.lit(0)] * (len(steps) - 1))
    begun = links.where("fits").select(*keys, F.col("at").alias("first_at"), F.col("at").alias("last_at"), counts.alias("counts"), F.array("event").alias("events"), *targets)
    ready = None
    for k, step in enumerate(steps):
        some = begun if k == 0 else taken(ready, k)
        done = ready if step.least == 0 else None
        for n in range(1, step.most + 1):
            if n > 1:
                some = taken(some, k)
            if n >= step.least:
                done = some if done is None else done.unionByName(some)
        ready = _kept(done, "match_steps") if k < len(steps) - 1 else done
    return ready.select(*keys, "first_at", "last_at", "counts", "events")


def one_per_start(found: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of the matches that start at one event, the one that ends first; on a tie that with the most events."""
    rest = [c for c in found.columns if c not in (*keys, "first_at")]
    rank = F.struct("last_at", -F.size("events"), F.transform("counts", lambda n: -n))
    best = found.groupBy(*keys, "first_at").agg(F.min_by(F.struct(*rest), rank).alias("_best"))
    return best.select(*keys, "first_at", "_best.*").select(*found.columns)


def without_overlap(found: DataFrame, keys: Sequence[str]) -> DataFrame:
    """From each key's first match on, those that start after the end of the last one kept.

    ``found`` has one match for each start. Each match points to the first one that starts after
    its end. Following the pointers from the first match visits all that are kept; as the
    pointers are doubled in every round, n of them take log2(n) rounds.
    """
    found = _kept(found, "matches_found")
    both = F.explode(F.array(F.struct(F.col("first_at").alias("at"), F.lit(1).alias("starts")), F.struct(F.col("last_at").alias("at"), F.lit(0).alias("starts"))))
    marks = found.select(*keys, "first_at", both.alias("mark")).select(*keys, "first_at", "mark.*")
    order = [F.col("at"), -F.col("starts"), F.col("first_at")]
    counted = keyed_scan(marks, keys, order, sums={"begun": F.col("starts").cast("long")}, pos="_mark", ties=False)
    numbers = counted.groupBy(*keys, "first_at").agg(F.min("begun").alias("number"), (F.max("begun") + 1).alias("next"))
    numbers = _kept(numbers, "match_numbers")
    visited = numbers.where("number = 1").select(*keys, "number")
    jumps = numbers.select(*keys, "number", "next")
    while not jumps.isEmpty():
        landed = visited.join(jumps, [*keys, "number"]).select(*keys, F.col("next").alias("number"))
        visited = _kept(visited.unionByName(landed), "matches_visited")
        after = jumps.select(*keys, F.col("number").alias("next"), F.col("next").alias("_after"))
        jumps = _kept(jumps.join(after, [*keys, "next"]).select(*keys, "number", F.col("_after").alias("next")), "match_jumps")
    chosen = numbers.join(visited, [*keys, "number"], "left_semi").select(*keys, "first_at")
    return found.join(chosen, [*keys, "first_at"], "left_semi")
