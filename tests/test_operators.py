"""Operators against brute-force definitions on small rows built here (including odd rows)."""

from __future__ import annotations

import functools
import csv
import io
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from eventlens.operators import trips
from eventlens.operators.sequence import keyed_scan
from eventlens.plans import text
from eventlens.sources import files


def _segment_crosses_open_cell(x1, y1, x2, y2, cx, cy) -> bool:
    """Brute force: does the centre-to-centre segment meet the open unit square (cx, cy)?"""
    ax, ay = Fraction(2 * x1 + 1, 2), Fraction(2 * y1 + 1, 2)
    bx, by = Fraction(2 * x2 + 1, 2), Fraction(2 * y2 + 1, 2)
    # Clip the segment's parameter range to the open square on each axis (Liang-Barsky, strict).
    lo, hi = Fraction(0), Fraction(1)
    for a, b, cmin in ((ax, bx, cx), (ay, by, cy)):
        d = b - a
        if d == 0:
            if not (cmin < a < cmin + 1):
                return False
            continue
        t1, t2 = (cmin - a) / d, (cmin + 1 - a) / d
        if t1 > t2:
            t1, t2 = t2, t1
        lo, hi = max(lo, t1), min(hi, t2)
    return lo < hi


def _brute_cells(x1, y1, x2, y2, cols=250):
    out = set()
    for cx in range(min(x1, x2), max(x1, x2) + 1):
        for cy in range(min(y1, y2), max(y1, y2) + 1):
            if _segment_crosses_open_cell(x1, y1, x2, y2, cx, cy):
                out.add(cx + cols * cy)
    return out


def test_path_cells_match_brute_force(spark):
    rng = random.Random(7)
    # Made-up cell pairs, with corner-touching diagonals, straight lines and single cells.
    cases = [(0, 1, 1, 0), (0, 0, 3, 3), (2, 5, 2, 9), (4, 4, 4, 4), (10, 3, 0, 3), (0, 0, 2, 1), (5, 0, 0, 10)]
    cases += [(rng.randrange(30), rng.randrange(30), rng.randrange(30), rng.randrange(30)) for _ in range(150)]
    df = spark.createDataFrame(cases, "x1 int, y1 int, x2 int, y2 int")
    got = df.select("x1", "y1", "x2", "y2", trips.path_cells(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")).alias("cells"))
    for r in got.collect():
        assert set(r.cells) == _brute_cells(r.x1, r.y1, r.x2, r.y2), (r.x1, r.y1, r.x2, r.y2)
        assert len(r.cells) == len(set(r.cells))
    flat = trips.path_cell_rows(df.withColumn("case", F.monotonically_increasing_id()), "x1", "y1", "x2", "y2")
    by_case = {}
    for r in flat.collect():
        by_case.setdefault((r.case, r.x1, r.y1, r.x2, r.y2), []).append(r.cell_id)
    assert len(by_case) == len(cases)
    for (_, x1, y1, x2, y2), cells in by_case.items():
        assert sorted(cells) == sorted(_brute_cells(x1, y1, x2, y2))


def _hot_rows(rng, n=3000):
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(40)}"
        t = rng.randrange(500)
        rows.append((key, t, i, rng.randrange(-5, 10), rng.random() < 0.3))
    # Identical copies of one row, many times: a hot group of copies.
    rows += [("hot", 7, 10_000, 3, True)] * 300
    return rows


def test_keyed_scan_equals_plain_window(spark):
    rng = random.Random(11)
    df = spark.createDataFrame(_hot_rows(rng), "k string, t int, id int, v int, flag boolean")
    order = [F.col("t"), F.col("id")]
    kw = dict(sums={"s": F.col("v")}, mins={"lo": F.col("v")}, maxes={"hi": F.col("v")}, nexts=["v"], prevs=["v"])
    fast = keyed_scan(df, ["k"], order, blocks=7, **kw)
    plain = keyed_scan(df, ["k"], order, skew_safe=False, **kw)
    cols = ["k", "t", "id", "v", "pos", "s", "lo", "hi", "next_v", "prev_v", "has_next", "has_prev"]
    assert sorted(fast.select(cols).collect()) == sorted(plain.select(cols).collect())
    kw_ex = dict(sums={"s": F.col("v")}, maxes={"hi": F.col("v")}, inclusive=False)
    fast_ex = keyed_scan(df, ["k"], order, blocks=5, **kw_ex).select(cols[:6] + ["hi"])
    plain_ex = keyed_scan(df, ["k"], order, skew_safe=False, **kw_ex).select(cols[:6] + ["hi"])
    assert sorted(fast_ex.collect()) == sorted(plain_ex.collect())


def test_keyed_scan_without_key_is_a_total_order(spark):
    df = spark.createDataFrame([(i % 17, i) for i in range(500)], "a int, b int")
    out = keyed_scan(df, [], [F.col("a"), F.col("b")], blocks=5, ties=False)
    w = Window.orderBy("a", "b")
    want = df.withColumn("pos", F.row_number().over(w))
    assert sorted(out.collect()) == sorted(want.select("a", "b", "pos").collect())


def _brute_patterns(events):
    """Brute-force pattern results per key over ordered (key, id, kind) events."""
    by_key = {}
    for k, i, kind in events:
        by_key.setdefault(k, []).append((i, kind))
    nexts, firsts, runs = set(), set(), []
    for k, evs in by_key.items():
        evs.sort()
        for p, (i, kind) in enumerate(evs):
            if kind == "a" and p + 1 < len(evs) and evs[p + 1][1] == "b":
                nexts.add((k, i, evs[p + 1][0]))
            if kind == "a":
                later = [j for j, kd in evs[p + 1:] if kd == "b"]
                if later:
                    firsts.add((k, i, later[0]))
        run = []
        for i, kind in evs + [(None, None)]:
            if kind == "a":
                run.append(i)
            else:
                if len(run) >= 3:
                    runs.append((k, run[0], run[-1], len(run)))
                run = []
    return nexts, firsts, sorted(runs)


def test_gate_csv_parsing_matches_csv_module(spark, mid_dir):
    lines = [r.line for r in spark.read.parquet(f"{mid_dir}/gate_csv.parquet").collect()]
    want = []
    for line in lines:
        fields = next(csv.reader(io.StringIO(line)), [])
        if len(fields) == 17 and line.count('"') % 2 == 0:
            want.append(tuple(fields))
    got = text.gate_csv_read(spark, mid_dir)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_csv_parse_odd_lines(spark):
    # Made-up lines: quoted commas, empty fields, too few and too many fields.
    names = [f"f{i}" for i in range(3)]
    rows = [('a,"b,c",d',), ("a,,",), ("a,b",), ("a,b,c,d",), (' a , b ,c',)]
    df = spark.createDataFrame(rows, "line string")
    out = files.parse_csv_lines(df, "line", names).where("_well_formed").select(*names).collect()
    assert sorted(tuple(r) for r in out) == sorted([("a", "b,c", "d"), ("a", "", ""), (" a ", " b ", "c")])


def test_csv_quotes_inside_a_field_are_ordinary(spark):
    # Made-up lines: a stray quote, a doubled quote inside a wrapped field, an unclosed quote.
    rows = [('a,5" pipe,b',), ('a,"x ""y"", z",b',), ('"a,b,c',)]
    out = files.parse_csv_lines(spark.createDataFrame(rows, "line string"), "line", ["f0", "f1", "f2"]).collect()
    assert [tuple(r)[1:4] for r in out] == [("a", '5" pipe', "b"), ("a", 'x ""y"", z', "b"), ('"a', "b", "c")]


def test_bloom_summary_has_no_false_negatives(spark):
    from eventlens.operators import bloom

    ids = spark.range(0, 5000).withColumnRenamed("id", "k")
    filt = bloom.summary(ids, "k", 1 << 16, 4)
    probe = spark.range(0, 10000).withColumnRenamed("id", "k")
    res = bloom.maybe_contains(probe, "k", filt, 1 << 16, 4)
    assert res.where("k < 5000 AND NOT maybe_seen").count() == 0
    false_pos = res.where("k >= 5000 AND maybe_seen").count()
    assert false_pos < 1000


def test_bloom_chain_keeps_its_error_rate_as_keys_come_in(spark):
    from eventlens.operators import bloom

    total, parts, links = 0, [], {}
    for size in (500, 400, 3_000, 100, 7_000, 9_000):
        keys = spark.range(total, total + size).select(F.col("id").alias("k"))
        total += size
        at = bloom.link_for(total, 1_000)
        links[at.number] = at
        parts.append(bloom.summary(keys, "k", at.bits, at.hashes).withColumn("link", F.lit(at.number)))
    filters = functools.reduce(lambda a, b: a.unionByName(b), parts).groupBy("link", "word").agg(F.bit_or("bits").alias("bits"))
    probes = spark.range(0, 3 * total).select(F.col("id").alias("k"))
    found = bloom.chain_contains(probes, "k", filters, list(links.values())).where("maybe_seen").agg(
        F.count_if(F.col("k") < total).alias("seen"), F.count_if(F.col("k") >= total).alias("unseen")
    ).first()
    assert len(links) == 4 and found.seen == total and found.unseen < 0.02 * 2 * total


def test_chained_scan_reusing_blocks(spark):
    rng = random.Random(5)
    df = spark.createDataFrame(_hot_rows(rng), "k string, t int, id int, v int, flag boolean")
    first = keyed_scan(df, ["k"], [F.col("t"), F.col("id")], blocks=6, keep_block=True)
    second = keyed_scan(
        first.where("v >= 0"), ["k"], [F.col("pos")], sums={"s": F.col("v")}, pos="p2", ties=False, reuse_block=True
    )
    plain = keyed_scan(
        keyed_scan(df, ["k"], [F.col("t"), F.col("id")], skew_safe=False).where("v >= 0"),
        ["k"], [F.col("pos")], sums={"s": F.col("v")}, pos="p2", skew_safe=False,
    )
    cols = ["k", "t", "id", "v", "pos", "p2", "s"]
    assert "_blk" not in second.columns
    assert sorted(second.select(cols).collect()) == sorted(plain.select(cols).collect())


def test_neighbour_join_equals_lead_and_lag(spark):
    from eventlens.operators.sequence import neighbour

    rng = random.Random(9)
    rows = [(rng.choice("ab"), i, rng.randrange(100)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    numbered = keyed_scan(df, ["k"], [F.col("t")], blocks=4)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lead("v", 2).over(w).alias("n2"), F.lag("v", 1).over(w).alias("p1"))
    got = neighbour(neighbour(numbered, ["k"], ["v"], step=2, prefix="n2_"), ["k"], ["v"], step=-1, prefix="p1_",
                    source=numbered)
    got = got.select("k", "t", F.col("n2_v").alias("n2"), F.col("p1_v").alias("p1"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_spread_join_splits_busy_keys_and_keeps_every_pair(spark):
    from eventlens.operators.joins import spread_join

    # Key "a" has 900 of 1,000 rows; null keys match nothing.
    left = [("a" if i % 10 else "b" if i % 20 else None, i) for i in range(1000)]
    right = [("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)]
    got = spread_join(spark.createDataFrame(left, "k string, l long"), spark.createDataFrame(right, "k string, r long"), "k", ["l"], 100)
    want = [(k, i, r) for k, i in left for q, r in right if k is not None and k == q]
    assert sorted(map(tuple, got.collect())) == sorted(want)
