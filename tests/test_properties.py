"""Property tests: generated inputs against plain-Python definitions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from eventlens.operators.windows import cumulative_day_windows
from eventlens.tables import SCHEMAS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# A change: (op, key before, key after, status); made up by the generator.
change = st.tuples(st.sampled_from("rcud"), st.integers(1, 4), st.integers(1, 4), st.integers(0, 3))


def _image(key, status):
    t = dt.datetime(2024, 3, 1)
    return (key, 100 + key, 7, t, status, None, 1, t, t)


def _rows(changes):
    rows = []
    for seq, (op, before, after, status) in enumerate(changes, start=1):
        b = _image(before, status) if op in "ud" else None
        a = _image(after if op == "u" else before, status) if op != "d" else None
        rows.append((seq, op, dt.datetime(2024, 3, 1), b, a))
    return rows


def _apply(rows):
    """Brute force: per touched key, the touching change with the highest seq decides."""
    decided = {}
    for seq, op, _, before, after in rows:
        touches = []
        if op in "rcu":
            touches.append((after[0], after))
        if op == "d" or (op == "u" and before[0] != after[0]):
            touches.append((before[0], None))
        for key, image in touches:
            if key not in decided or decided[key][0] < seq:
                decided[key] = (seq, image)
    return {k: (seq, img[4]) for k, (seq, img) in decided.items() if img is not None}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3 * 86_400_000 - 1), st.integers(1, 5), st.integers(1, 50)), min_size=1, max_size=40))
def test_cumulative_windows_match_brute_force(spark, payments):
    step, day = 3_600_000, 86_400_000
    df = spark.createDataFrame(payments, "t long, id long, money long")
    got = {
        (r.window_start_ms, r.window_end_ms): (r.sum_value, r.count_distinct)
        for r in cumulative_day_windows(df, F.col("t"), step, "money", "id").collect()
    }
    want = {}
    for d in {t // day * day for t, _, _ in payments}:
        first = min((t - d) // step for t, _, _ in payments if d <= t < d + day)
        for k in range(first, day // step):
            end = d + (k + 1) * step
            inside = [(i, m) for t, i, m in payments if d <= t < end]
            want[(d, end)] = (sum(m for _, m in inside), len({i for i, _ in inside}))
    assert got == want


# Rows of (key, time, id, value); key "hot" dominates, and repeated rows stand for copies.
scan_rows = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 30), st.integers(0, 5), st.integers(-3, 9)),
    min_size=1,
    max_size=120,
)


@SETTINGS
@given(scan_rows, st.integers(2, 9), st.booleans())
def test_balanced_scan_equals_plain_window(spark, rows, blocks, inclusive):
    from eventlens.operators.sequence import keyed_scan

    # Rows equal in (key, time, id) are made identical, as copies are.
    seen = {}
    rows = [(k, t, i, seen.setdefault((k, t, i), v)) for k, t, i, v in rows]
    df = spark.createDataFrame(rows, "k string, t int, i int, v int")
    kw = dict(sums={"s": F.col("v")}, maxes={"m": F.col("v")}, nexts=["v"], prevs=["v"], inclusive=inclusive)
    cols = ["k", "t", "i", "v", "pos", "s", "m", "next_v", "prev_v", "has_next", "has_prev"]
    for order in ([F.col("t"), F.col("i")], [-F.col("t"), -F.col("i")]):
        fast = keyed_scan(df, ["k"], order, blocks=blocks, **kw).select(cols)
        plain = keyed_scan(df, ["k"], order, skew_safe=False, **kw).select(cols)
        assert sorted(fast.collect()) == sorted(plain.collect())
