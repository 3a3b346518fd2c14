"""Small hand-worked cases: each input is made up here, with the result worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.functions.columns import tokens
from eventlens.operators.sequence import keyed_scan
from eventlens.operators.transform import computed_columns, route_by_rules
from eventlens.operators.windows import tumbling
from eventlens.operators.ticks import tick_windows


def test_computed_columns_add_42_and_minus_1(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "id long")
    out = computed_columns(df, {"c1": "id + 42", "c2": "id - 1"}).orderBy("id").collect()
    assert [r.c1 for r in out] == list(range(43, 53)) and [r.c2 for r in out] == list(range(0, 10))


def test_routes_split_by_first_matching_rule(spark):
    df = spark.createDataFrame([(k,) for k in [1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5]], "k int")
    rules = [(f"r{i}", F.col("k") == i) for i in range(1, 5)]
    counts = {r.route: r["count"] for r in route_by_rules(df, rules).groupBy("route").count().collect()}
    assert counts == {"r1": 3, "r2": 3, "r3": 2, "r4": 2}


def test_word_counts_lower_and_kept_case(spark):
    lines = spark.createDataFrame([("Hello World Spark",), ("hello world spark",)] * 2, "line string")
    lower = lines.select(F.explode(tokens("line")).alias("w")).groupBy("w").count().collect()
    assert sorted((r.w, r["count"]) for r in lower) == [("hello", 4), ("spark", 4), ("world", 4)]
    words = spark.createDataFrame([("hello",), ("world",), ("hello",), ("spark",)], "w string")
    kept = {r.w: r["count"] for r in words.groupBy("w").count().collect()}
    assert kept == {"hello": 2, "world": 1, "spark": 1}


def test_running_reduce_passes_field_once(spark):
    rows = [(0, 1, 2, 3), (1, 2, 2, 2), (2, 3, 3, 3), (3, 2, 8, 7), (4, 1, 0, 12)]
    df = spark.createDataFrame(rows, "arrival int, f0 int, f1 int, f2 int")
    s = keyed_scan(df, ["f0"], [F.col("arrival")], sums={"run": F.col("f2")}, blocks=3)
    out = s.select("arrival", "f0", F.when(F.col("pos") == 1, F.col("f1")).otherwise(0).alias("f1"), "run")
    got = [(r.f0, r.f1, r.run) for r in out.orderBy("arrival").collect()]
    assert got == [(1, 2, 3), (2, 2, 2), (3, 3, 3), (2, 0, 9), (1, 0, 15)]


def test_count_window_average_of_two(spark):
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate([3, 5, 7, 5, 2])], "arrival int, k int, v int")
    s = keyed_scan(df, ["k"], [F.col("arrival")], blocks=2)
    g = s.groupBy("k", F.floor((F.col("pos") - 1) / 2).alias("g")).agg(F.count("*").alias("n"), F.sum("v").alias("s"))
    got = sorted((r.k, int(r.s / 2)) for r in g.where("n = 2").collect())
    assert got == [(1, 4), (1, 6)]


def test_tumbling_window_stats(spark):
    rows = [("A", 90), ("A", 80), ("A", 100), ("B", 90), ("B", 85), ("C", 100), ("C", 100), ("C", 100)]
    df = spark.createDataFrame([(n, s, 1_000 + i) for i, (n, s) in enumerate(rows)], "name string, score long, ts long")
    w = tumbling(df, "ts", 5_000).groupBy("window_start_ms", "name").agg(
        F.sum("score").alias("total"), F.count("*").alias("cnt"), F.avg("score").alias("mean")
    )
    got = sorted((r.name, r.total, r.cnt, r.mean) for r in w.collect())
    assert got == [("A", 270, 3, 90.0), ("B", 175, 2, 87.5), ("C", 300, 3, 100.0)]


def _search(spark, rows):
    return spark.createDataFrame([(u, i, p) for i, (u, p) in enumerate(rows)], "user string, i int, product string")


def test_tumbling_windows_with_a_3s_watermark(spark):
    base = 1553503185
    arrivals = [0, 3, 4, 5, 2, 1] + list(range(6, 19))
    # Made-up socket lines for one key; the last one is 2 s into a window already closed.
    lines = [f"k,{(base + s) * 1000}" for s in arrivals] + [f"k,{(base + 2) * 1000}"]
    df = spark.createDataFrame(list(enumerate(lines)), "arrival_seq long, line string")
    out = tick_windows(df).select(F.unix_seconds("window_start").alias("ws"), "vals")
    got = {r.ws: r.vals for r in out.collect()}

    def joined(secs):
        return "-".join(str((base + s) * 1000) for s in secs)

    w0 = (base // 5) * 5
    windows = {}
    for s in arrivals:
        windows.setdefault(((base + s) // 5) * 5, []).append(s)
    assert got == {ws: joined(secs) for ws, secs in windows.items()}
    assert got[w0] == joined([0, 3, 4, 2, 1])
