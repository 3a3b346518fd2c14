"""Plan shape: expression-only jobs stay in the JVM, filters and columns reach the scan,
and per-key ordered work is never gathered into one partition."""

from __future__ import annotations

from eventlens.operators.sequence import keyed_scan
from eventlens.plans import actions, rides


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(actions.purchase_rows(spark, small_dir))
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,0.00)]" in plan, plan
    assert "ReadSchema: struct<action_id:bigint,user_id:string,ts_ms:bigint,action:string,category:string,amount:decimal(10,2)>" in plan


def test_scan_plan_does_not_grow_with_the_number_of_blocks(spark):
    df = spark.range(4000).selectExpr("if(id % 4 = 0, id, -1) as k", "id as t")
    sizes = []
    for blocks in (4, 400):
        scanned = keyed_scan(df, ["k"], ["t"], blocks=blocks, keep_block=True)
        hot = scanned.where("k = -1").select("_blk").distinct().count()
        assert hot >= blocks // 2
        sizes.append(len(scanned._jdf.queryExecution().optimizedPlan().toString()))
    assert abs(sizes[0] - sizes[1]) < 200
