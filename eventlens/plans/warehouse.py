"""Reports over the shop's actions that count every action id once, by its first delivery.

``sales_warehouse`` keeps three layers of tables, each built from the one below;
``scripted_access_alerts`` looks for users who act faster than people do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.columns import UTC8_OFFSET_MS, day_of_ms, floor_ms, norm_action
from eventlens.operators.bursts import bursts
from eventlens.operators.dedup import dedup_first
from eventlens.session import run_folder
from eventlens.sinks.versioned import read_latest, write_version

SALES_WAREHOUSE_SQL = """
WITH d AS (SELECT * FROM user_actions QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY arrival_ms) = 1),
p AS (SELECT CAST(DATE '1970-01-01' + CAST(floor((ts_ms + 28800000) / 86400000) AS INTEGER) AS DATE) AS day,
             CAST(floor((ts_ms + 28800000) / 3600000) AS BIGINT) % 24 AS hour, category, user_id, amount
      FROM d WHERE ts_ms IS NOT NULL AND amount IS NOT NULL AND lower(trim(action)) = 'purchase'),
h AS (SELECT day, category, hour, sum(amount) AS revenue FROM p GROUP BY ALL),
k AS (SELECT day, category, hour FROM h QUALIFY row_number() OVER (PARTITION BY day, category ORDER BY revenue DESC, hour) = 1),
t AS (SELECT day, category, count(*) FILTER (amount >= 0) AS purchases, count(*) FILTER (amount < 0) AS refunds,
             CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(DISTINCT user_id) AS buyers FROM p GROUP BY ALL)
SELECT t.*, k.hour AS peak_hour FROM t JOIN k ON t.day = k.day AND t.category IS NOT DISTINCT FROM k.category
"""


def sales_detail(actions: DataFrame) -> DataFrame:
    """Purchases and refunds with a time and an amount; of repeated deliveries the first one counts."""
    first = dedup_first(actions.select("action_id", "user_id", "ts_ms", "action", "category", "amount", "arrival_ms"), ["action_id"], F.col("arrival_ms"))
    sold = first.where(F.col("ts_ms").isNotNull() & F.col("amount").isNotNull() & (norm_action() == "purchase"))
    return sold.select("action_id", "user_id", "ts_ms", "category", "amount", day_of_ms("ts_ms", UTC8_OFFSET_MS).alias("day"))


def sales_by_hour(detail: DataFrame) -> DataFrame:
    """The detail summed up per clock hour (UTC+8), category and buyer.

    One row per buyer keeps distinct buyers countable over any set of hours.
    """
    hour = F.pmod(floor_ms(F.col("ts_ms") + UTC8_OFFSET_MS, 3_600_000) / 3_600_000, F.lit(24)).cast("int")
    return detail.groupBy("day", hour.alias("hour"), "category", "user_id").agg(
        F.count_if(F.col("amount") >= 0).alias("purchases"), F.count_if(F.col("amount") < 0).alias("refunds"), F.sum("amount").cast("decimal(20,2)").alias("revenue")
    )


def sales_by_day(hours: DataFrame) -> DataFrame:
    """The hour layer summed up per day and category, with distinct buyers and the hour of highest revenue."""
    def total(name: str):
        return F.sum(name).alias(name)

    # Hours and buyers are each brought down to one row before anything is counted, so no distinct set is held in memory.
    by_hour = hours.groupBy("day", "category", "hour").agg(total("purchases"), total("refunds"), total("revenue"))
    sums = by_hour.groupBy("day", "category").agg(
        total("purchases"), total("refunds"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.max_by("hour", F.struct("revenue", -F.col("hour"))).alias("peak_hour")
    )
    buyers = hours.select("day", "category", "user_id").distinct().groupBy(F.col("day").alias("_day"), F.col("category").alias("_category")).agg(F.count("user_id").alias("buyers"))
    joined = sums.join(buyers, (F.col("day") == F.col("_day")) & F.col("category").eqNullSafe(F.col("_category")))
    return joined.select("day", "category", "purchases", "refunds", "revenue", "buyers", "peak_hour")


def sales_warehouse(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Build the detail, hour and day tables of the shop's sales under ``folder``; returns the day table.

    Each run writes a new version of every table, in one folder per day, and reads the layer below as written.
    """
    layer = folder or run_folder(spark, "sales_warehouse")
    detail = sales_detail(tables.load(spark, base_dir, "user_actions"))
    write_version(detail, f"{layer}/detail", partition_by="day")
    hours = sales_by_hour(read_latest(spark, f"{layer}/detail", detail.schema))
    write_version(hours, f"{layer}/hour", partition_by="day")
    days = sales_by_day(read_latest(spark, f"{layer}/hour", hours.schema))
    write_version(days, f"{layer}/day")
    return read_latest(spark, f"{layer}/day", days.schema)


SCRIPTED_ACCESS_ALERTS_SQL = """
WITH d AS (SELECT * FROM user_actions QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY arrival_ms) = 1),
e AS (SELECT user_id, ts_ms, count(*) OVER (PARTITION BY user_id ORDER BY ts_ms RANGE BETWEEN CURRENT ROW AND 600000 FOLLOWING) AS n
      FROM d WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL),
s AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS prev FROM e WHERE n >= 10),
b AS (SELECT *, sum(CASE WHEN ts_ms - prev <= 600000 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts_ms) AS burst FROM s),
r AS (SELECT user_id, min(ts_ms) AS first_ts_ms, max(ts_ms) + 600000 AS until, max(n) AS peak_actions FROM b GROUP BY user_id, burst)
SELECT r.user_id, first_ts_ms, max(e.ts_ms) AS last_ts_ms, count(*) AS actions, any_value(peak_actions) AS peak_actions
FROM r JOIN e ON e.user_id = r.user_id AND e.ts_ms BETWEEN first_ts_ms AND until GROUP BY r.user_id, first_ts_ms
"""


def scripted_access_alerts(spark: SparkSession, base_dir: str, least: int = 10, span_ms: int = 600_000) -> DataFrame:
    """Users who act like scripts: every burst of at least ten actions within ten minutes."""
    actions = tables.load(spark, base_dir, "user_actions").select("action_id", "user_id", "ts_ms", "arrival_ms")
    return bursts(dedup_first(actions, ["action_id"], F.col("arrival_ms")), "user_id", "ts_ms", least, span_ms)
