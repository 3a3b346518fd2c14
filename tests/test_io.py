"""Sources and sinks: file round trips, key-value writes, route outputs, report helpers."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens import tables
from eventlens.operators import traffic
from eventlens.operators.transform import outputs_by_route, route_by_rules
from eventlens.plans import actions
from eventlens.sinks.versioned import read_latest, write_version
from eventlens.sources import files
from eventlens.functions.columns import utc8_day


def test_text_csv_and_json_files_round_trip(spark):
    work = tempfile.mkdtemp(prefix="files-", dir="/tmp")
    # Made-up text lines, including an empty and a padded one.
    with open(f"{work}/lines.txt", "w", encoding="utf-8") as fh:
        fh.write("first line\n\n  spaced  \nCJK 字\n")
    assert [r.value for r in files.scan_text(spark, f"{work}/lines.txt").collect()] == ["first line", "", "  spaced  ", "CJK 字"]

    # Made-up CSV: a good row, a quoted comma, and a row with too many fields.
    with open(f"{work}/gates.csv", "w", encoding="utf-8") as fh:
        fh.write('a,1,x\n"b,c",2,y\nd,3,z,extra\n')
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("name", "n", "tag")])
    rows = files.scan_csv(spark, f"{work}/gates.csv", schema).collect()
    good = [(r.name, r.n, r.tag) for r in rows if r._bad_line is None]
    assert ("a", "1", "x") in good and ("b,c", "2", "y") in good

    # Made-up order lines: one complete, one with a missing field.
    with open(f"{work}/orders.json", "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"order_no": 1, "order_status": 2}) + "\n" + json.dumps({"order_no": 2}) + "\n")
    js = T.StructType([T.StructField("order_no", T.LongType()), T.StructField("order_status", T.IntegerType())])
    got = sorted((r.order_no, r.order_status) for r in files.scan_json_lines(spark, f"{work}/orders.json", js).collect())
    assert got == [(1, 2), (2, None)]


def test_versioned_writes_replace_without_deleting(spark):
    work = tempfile.mkdtemp(prefix="ver-", dir="/tmp")
    write_version(spark.createDataFrame([(1,)], "x int"), f"{work}/t")
    write_version(spark.createDataFrame([(2,), (3,)], "x int"), f"{work}/t")
    assert sorted(r.x for r in read_latest(spark, f"{work}/t").collect()) == [2, 3]
    assert len([d for d in os.listdir(f"{work}/t") if d.startswith("v=")]) == 2


class _FolderStore:
    """A made-up key-value client for the test: one file per key in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def set(self, key, value):
        with open(os.path.join(self.folder, key), "w", encoding="utf-8") as fh:
            fh.write(value)


def test_each_route_is_its_own_output(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "k int")
    routed = route_by_rules(df, [("low", F.col("k") < 3), ("mid", F.col("k") < 6)])
    outs = outputs_by_route(routed, ["low", "mid"])
    assert outs["low"].count() == 3 and outs["mid"].count() == 3


def test_merged_day_sketches_estimate_the_period(spark, mid_dir):
    a = tables.load(spark, mid_dir, "user_actions")
    days = traffic.hll_daily_uv(a, utc8_day("ts_ms"), "user_id")
    est = traffic.merged_estimate(days).first().uv_approx
    exact = a.where(F.col("ts_ms").isNotNull()).select("user_id").where(F.col("user_id").isNotNull()).distinct().count()
    assert abs(est - exact) <= 0.1 * exact + 1


def test_active_users_stay_within_a_tenth(spark, mid_dir):
    a = tables.load(spark, mid_dir, "user_actions").where("ts_ms is not null and user_id is not null")
    seen = {}
    for r in a.select(utc8_day("ts_ms").alias("day"), "user_id").distinct().collect():
        seen.setdefault(r.day, set()).add(r.user_id)
    got = actions.active_users_from_sketches(spark, mid_dir).collect()
    assert {r.day for r in got} >= set(seen)
    for r in got:
        for estimate, days in ((r.daily_users, 1), (r.weekly_users, 7), (r.monthly_users, 30)):
            exact = len(set().union(*[users for day, users in seen.items() if 0 <= (r.day - day).days < days]))
            assert abs(estimate - exact) <= 0.1 * exact + 1


def test_stored_daily_sketches_merge_later(spark, odd_dir):
    from eventlens.plans import actions

    work = tempfile.mkdtemp(prefix="hll-", dir="/tmp")
    actions.hll_daily_uv(spark, odd_dir, f"{work}/sketches")
    estimate = traffic.merged_estimate(read_latest(spark, f"{work}/sketches")).first().uv_approx
    users = tables.load(spark, odd_dir, "user_actions").where("ts_ms is not null").agg(F.countDistinct("user_id")).first()[0]
    assert abs(estimate - users) <= 0.1 * users + 1
