"""Daily PV/UV: batch and streaming forms against SQL, and the HLL bound."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.plans import actions
from tests.conftest import assert_same_rows, spark_rows


def test_daily_pv_uv_batch_matches_sql(spark, mid_dir):
    assert_same_rows(actions.daily_pv_uv_batch(spark, mid_dir), actions.DAILY_PV_UV_SQL, mid_dir)


def test_daily_pv_uv_stream_equals_batch(spark, odd_dir):
    streamed = actions.daily_pv_uv(spark, odd_dir)
    assert spark_rows(streamed) == spark_rows(actions.daily_pv_uv_batch(spark, odd_dir))
    assert_same_rows(streamed, actions.DAILY_PV_UV_SQL, odd_dir)


def test_daily_pv_uv_laws(spark, odd_dir):
    out = actions.daily_pv_uv_batch(spark, odd_dir)
    rows = out.collect()
    assert all(r.uv2 == r.uv <= r.pv for r in rows)
    timed = spark.read.parquet(f"{odd_dir}/user_actions.parquet").where(F.col("ts_ms").isNotNull()).count()
    assert sum(r.pv for r in rows) == timed


def test_hll_daily_uv_within_bound(spark, mid_dir):
    out = actions.hll_daily_uv(spark, mid_dir)
    assert_same_rows(out, actions.HLL_DAILY_UV_SQL, mid_dir, columns=["day", "uv_exact"])
    for r in out.collect():
        assert abs(r.uv_approx - r.uv_exact) <= 0.1 * r.uv_exact + 1
