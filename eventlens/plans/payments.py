"""Jobs over the payment feed: row-wise maps and cumulative day windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.columns import ms_to_ts
from eventlens.operators.transform import computed_columns as add_columns
from eventlens.operators.windows import cumulative_day_windows
from eventlens.session import run_folder
from eventlens.sinks.alerts import log_rows


def _payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.load(spark, base_dir, "payments")


INCREMENT_MAP_SQL = "SELECT money, money + 1 AS money_plus_one FROM payments"


def increment_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-wise map: every payment's money and money plus one."""
    return _payments(spark, base_dir).select("money", (F.col("money") + 1).alias("money_plus_one"))


COMPUTED_COLUMNS_SQL = "SELECT id, money, row_time, id + 42 AS c1, id - 1 AS c2 FROM payments"


def computed_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments with two computed columns: id plus 42 and id minus 1."""
    return add_columns(_payments(spark, base_dir), {"c1": "id + 42", "c2": "id - 1"})


PAYMENT_CUMULATIVE_TOTALS_SQL = """
WITH p AS (SELECT id, money, epoch_ms(row_time) AS t FROM payments),
s AS (SELECT CAST(floor(t / 86400000) AS BIGINT) * 86400000 AS d,
             CAST(floor((t - CAST(floor(t / 86400000) AS BIGINT) * 86400000) / 5000) AS INTEGER) AS step, id, money FROM p),
f AS (SELECT d, min(step) AS first_step FROM s GROUP BY d),
g AS (SELECT f.d, CAST(k AS INTEGER) AS step FROM f, range(0, 17280) r(k) WHERE k >= f.first_step),
m AS (SELECT d, step, sum(money) AS sm FROM s GROUP BY d, step),
n AS (SELECT d, step, count(*) AS nn FROM (SELECT d, id, min(step) AS step FROM s GROUP BY d, id) GROUP BY d, step),
c AS (
  SELECT epoch_ms(g.d) AS window_start, g.d + (g.step + 1) * 5000 AS window_end_ms,
         CAST(sum(coalesce(sm, 0)) OVER w AS BIGINT) AS sum_money,
         CAST(sum(coalesce(nn, 0)) OVER w AS BIGINT) AS count_distinct_id
  FROM g LEFT JOIN m ON m.d = g.d AND m.step = g.step LEFT JOIN n ON n.d = g.d AND n.step = g.step
  WINDOW w AS (PARTITION BY g.d ORDER BY g.step ROWS UNBOUNDED PRECEDING))
"""


def payment_cumulative_totals(spark: SparkSession, base_dir: str, step_ms: int = 5000) -> DataFrame:
    """Cumulative windows within each UTC day: money sum and distinct payer ids up to every 5 s step."""
    p = _payments(spark, base_dir)
    cum = cumulative_day_windows(p, F.unix_millis("row_time"), step_ms, "money", "id")
    return cum.select(
        ms_to_ts("window_start_ms").alias("window_start"),
        F.col("window_end_ms").cast("long").alias("window_end_ms"),
        F.col("sum_value").cast("long").alias("sum_money"),
        F.col("count_distinct").alias("count_distinct_id"),
    )


PAYMENT_THRESHOLD_ALERTS_SQL = PAYMENT_CUMULATIVE_TOTALS_SQL + "SELECT * FROM c WHERE sum_money > 10000"
PAYMENT_CUMULATIVE_TOTALS_SQL = PAYMENT_CUMULATIVE_TOTALS_SQL + "SELECT * FROM c"


def payment_threshold_alerts(spark: SparkSession, base_dir: str, limit: int = 10_000, log: bool = True) -> DataFrame:
    """Cumulative payment windows whose money sum is strictly above ``limit``.

    With ``log=True`` the windows are written once to the shared work folder; the executor
    logs get one alert line for each, and the result is read from there.
    """
    alerts = payment_cumulative_totals(spark, base_dir).where(F.col("sum_money") > limit)
    if not log:
        return alerts
    folder = run_folder(spark, "payment_threshold_alerts")
    alerts.write.parquet(folder)
    written = spark.read.schema(alerts.schema).parquet(folder)
    log_rows(written, "payment window over limit")
    return written
