"""Jobs over the click and shop action stream (``user_actions``).

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` with their declared schemas, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.tables import FILES_PER_TRIGGER
from eventlens.functions.columns import floor_ms, ms_to_ts, norm_action, utc8_day
from eventlens.operators import evictors as evict
from eventlens.operators import traffic
from eventlens.operators.dedup import dedup_first
from eventlens.operators.ranking import top_n
from eventlens.operators.sequence import keyed_scan
from eventlens.operators.transform import route_by_rules
from eventlens.operators.windows import sessions, sliding_sum, tumbling
from eventlens.sinks.files import read_routes, write_routes
from eventlens.sinks.versioned import read_latest, write_version
from eventlens.session import run_folder
from eventlens.streaming import traffic as traffic_stream
from eventlens.streaming.runner import drain

# Page views and exact unique visitors per UTC+8 day (DuckDB SQL over the raw table).
DAILY_PV_UV_SQL = """
SELECT DATE '1970-01-01' + CAST(floor((ts_ms + 28800000) / 86400000) AS INTEGER) AS day,
       count(*) AS pv,
       count(DISTINCT user_id) AS uv,
       count(DISTINCT user_id) AS uv2
FROM user_actions
WHERE ts_ms IS NOT NULL
GROUP BY 1
"""


def daily_pv_uv(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """PV and exact UV per UTC+8 day: the latest totals that the streaming job has written.

    The stream reads the action table with its declared schema. Every trigger writes its
    ``(day, user)`` counts and then new totals for the days that it has touched.
    A later call with the same ``folder`` goes on where the last one stopped.
    """
    folder = folder or run_folder(spark, "daily_pv_uv")
    actions = tables.load_stream(spark, base_dir, "user_actions", files_per_trigger=FILES_PER_TRIGGER)
    writer = traffic_stream.start_daily_pv_uv(actions, f"{folder}/updates", f"{folder}/checkpoint", totals_dir=f"{folder}/totals")
    drain(writer)
    return traffic_stream.read_latest_totals(spark, f"{folder}/totals")


def daily_pv_uv_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of ``daily_pv_uv`` over the whole table."""
    actions = tables.load(spark, base_dir, "user_actions")
    return traffic.daily_pv_uv(actions, utc8_day("ts_ms"), "user_id")


# Exact distinct users per UTC+8 day; the sketch estimate is checked against it within 10 %.
HLL_DAILY_UV_SQL = """
SELECT DATE '1970-01-01' + CAST(floor((ts_ms + 28800000) / 86400000) AS INTEGER) AS day,
       count(DISTINCT user_id) AS uv_exact
FROM user_actions
WHERE ts_ms IS NOT NULL
GROUP BY 1
"""


def hll_daily_uv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact and HyperLogLog-estimated unique visitors per UTC+8 day.

    Each day's sketch is kept in ``out_dir`` (a new version per run), where
    ``traffic.merged_estimate`` can merge any days later; the estimates are read from there.
    """
    out = out_dir or f"{run_folder(spark, 'hll_daily_uv')}/sketches"
    actions = tables.load(spark, base_dir, "user_actions")
    write_version(traffic.hll_daily_uv(actions, utc8_day("ts_ms"), "user_id").select("day", "uv_exact", "sketch"), out)
    return read_latest(spark, out).select("day", "uv_exact", F.hll_sketch_estimate("sketch").alias("uv_approx"))


def _actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.load(spark, base_dir, "user_actions")


def _purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase rows with a time, category and amount (copies count)."""
    return _actions(spark, base_dir).where(
        (norm_action() == "purchase")
        & F.col("ts_ms").isNotNull()
        & F.col("category").isNotNull()
        & F.col("amount").isNotNull()
    )


PURCHASE_ROWS_SQL = """
SELECT action_id, user_id, epoch_ms(ts_ms) AS event_time, category, amount
FROM user_actions
WHERE lower(trim(action)) = 'purchase' AND amount > 0
"""


def purchase_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive purchases with a readable UTC event time (projection and filter)."""
    return _actions(spark, base_dir).where((norm_action() == "purchase") & (F.col("amount") > 0)).select(
        "action_id", "user_id", ms_to_ts("ts_ms").alias("event_time"), "category", "amount"
    )


DISTINCT_USER_CATEGORIES_SQL = "SELECT DISTINCT user_id, category FROM user_actions"


def distinct_user_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (user, category) pairs; null is a value of its own."""
    return _actions(spark, base_dir).select("user_id", "category").distinct()


BUSY_PURCHASERS_SQL = """
SELECT user_id, count(*) AS purchases, CAST(sum(amount) AS DECIMAL(20,2)) AS total
FROM user_actions
WHERE user_id IS NOT NULL AND lower(trim(action)) = 'purchase'
GROUP BY user_id
HAVING count(*) >= 5
"""


def busy_purchasers(spark: SparkSession, base_dir: str, min_purchases: int = 5) -> DataFrame:
    """Users with at least ``min_purchases`` purchase rows, their count and total (group with a filter)."""
    rows = _actions(spark, base_dir).where(F.col("user_id").isNotNull() & (norm_action() == "purchase"))
    return (
        rows.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast("decimal(20,2)").alias("total"))
        .where(F.col("purchases") >= min_purchases)
    )


ROUTE_ACTIONS_BY_TYPE_SQL = """
SELECT action_id, arrival_ms, lower(trim(action)) AS route
FROM user_actions
WHERE lower(trim(action)) IN ('view', 'click', 'cart', 'purchase')
"""


def route_actions_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route each action to the view, click, cart or purchase output; others go nowhere.

    Each route is written as its own output folder; the rows are read back from them.
    """
    t = norm_action()
    routed = route_by_rules(
        _actions(spark, base_dir).select("action_id", "arrival_ms", "action"),
        [(name, t == name) for name in ("view", "click", "cart", "purchase")],
    ).select("action_id", "arrival_ms", "route")
    folder = run_folder(spark, "route_actions_by_type")
    write_routes(routed, folder, "route")
    return read_routes(spark, folder, "route").select("action_id", "arrival_ms", "route")


ACTION_DEDUP_FIRST_SQL = """
SELECT action_id, user_id, ts_ms, action, category, product_id, amount, referrer, arrival_ms
FROM (SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY arrival_ms) AS rn FROM user_actions)
WHERE rn = 1
"""


def action_dedup_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per action id: the first delivery (smallest arrival time)."""
    return dedup_first(_actions(spark, base_dir), ["action_id"], F.col("arrival_ms"))


FN_DATETIME_SQL = """
SELECT action_id, arrival_ms,
       epoch_ms(ts_ms) AS event_time,
       strftime(DATE '1970-01-01' + CAST(floor((ts_ms + 28800000) / 86400000) AS INTEGER), '%Y-%m-%d') AS day_cn,
       CAST(floor(ts_ms / 1000) AS BIGINT) AS epoch_s,
       ts_ms + 5000 AS plus_5s_ms,
       CAST((floor(ts_ms / 3600000) % 24 + 24) % 24 AS INTEGER) AS hour_utc
FROM user_actions
"""


def fn_datetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date and time functions: epoch ms to timestamp, UTC+8 day text, epoch seconds, +5 s, UTC hour."""
    a = _actions(spark, base_dir)
    return a.select(
        "action_id",
        "arrival_ms",
        ms_to_ts("ts_ms").alias("event_time"),
        F.date_format(utc8_day("ts_ms"), "yyyy-MM-dd").alias("day_cn"),
        F.floor(F.col("ts_ms") / 1000).cast("long").alias("epoch_s"),
        (F.col("ts_ms") + 5000).alias("plus_5s_ms"),
        F.pmod(F.floor(F.col("ts_ms") / 3_600_000), F.lit(24)).cast("int").alias("hour_utc"),
    )


FN_ARRAY_MAP_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM user_actions WHERE user_id IS NOT NULL),
cats AS (
  SELECT user_id, list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)) AS categories
  FROM user_actions WHERE user_id IS NOT NULL GROUP BY user_id),
acts AS (
  SELECT user_id, map_from_entries(list({'k': a, 'v': n})) AS action_counts, list_sort(list(a)) AS action_keys
  FROM (SELECT user_id, lower(trim(action)) AS a, count(*) AS n FROM user_actions
        WHERE user_id IS NOT NULL AND action IS NOT NULL GROUP BY 1, 2)
  GROUP BY user_id)
SELECT u.user_id, coalesce(categories, []) AS categories, CAST(len(coalesce(categories, [])) AS INTEGER) AS n_categories,
       coalesce(categories, [])[1] AS first_category,
       coalesce(action_counts, MAP {}) AS action_counts, coalesce(action_keys, []) AS action_keys
FROM u LEFT JOIN cats USING (user_id) LEFT JOIN acts USING (user_id)
"""


def fn_array_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: sorted distinct categories, their count and first, and a map of action counts.

    Both lists are bounded per user (categories and action names), and each is built
    from a pre-aggregated table, so a very active user adds no work to one task.
    """
    rows = _actions(spark, base_dir).where(F.col("user_id").isNotNull())
    cats = rows.groupBy("user_id").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    counts = (
        rows.where(F.col("action").isNotNull())
        .groupBy("user_id", norm_action().alias("a"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("a", "n"))).alias("action_counts"))
    )
    empty_map = F.create_map().cast("map<string,bigint>")
    return cats.join(counts, "user_id", "left").select(
        "user_id",
        "categories",
        F.size("categories").alias("n_categories"),
        F.get("categories", 0).alias("first_category"),
        F.coalesce("action_counts", empty_map).alias("action_counts"),
        F.array_sort(F.map_keys(F.coalesce("action_counts", empty_map))).alias("action_keys"),
    )


_HOUR_MS = 3_600_000
_EVICT_BASE_SQL = """
WITH p AS (
  SELECT action_id, ts_ms, arrival_ms, category, amount,
         CAST(floor(ts_ms / 3600000) AS BIGINT) * 3600000 AS ws
  FROM user_actions
  WHERE lower(trim(action)) = 'purchase' AND ts_ms IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL)
"""

EVICT_BY_COUNT_SQL = _EVICT_BASE_SQL + """
SELECT epoch_ms(ws) AS window_start, category, action_id, ts_ms, amount
FROM (SELECT *, row_number() OVER (PARTITION BY ws, category ORDER BY ts_ms DESC, arrival_ms DESC, action_id DESC) AS rn FROM p)
WHERE rn <= 3
"""

EVICT_BY_TIME_SQL = _EVICT_BASE_SQL + """
SELECT epoch_ms(ws) AS window_start, category, action_id, ts_ms, amount
FROM (SELECT *, max(ts_ms) OVER (PARTITION BY ws, category) AS m FROM p)
WHERE ts_ms > m - 600000
"""

EVICT_BY_DELTA_SQL = _EVICT_BASE_SQL + """
SELECT epoch_ms(ws) AS window_start, category, action_id, ts_ms, amount
FROM (SELECT *, last_value(amount) OVER (PARTITION BY ws, category ORDER BY ts_ms, arrival_ms, action_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_amount FROM p)
WHERE abs(amount - last_amount) < 100.00
"""

_EVICT_COLS = ["window_start", "category", "action_id", "ts_ms", "amount"]


def _hourly_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return _purchases(spark, base_dir).withColumn("window_start_ms", floor_ms("ts_ms", _HOUR_MS))


def _evict_out(df: DataFrame) -> DataFrame:
    return df.select(ms_to_ts("window_start_ms").alias("window_start"), *_EVICT_COLS[1:])


def _event_order() -> list:
    return [F.col("ts_ms"), F.col("arrival_ms"), F.col("action_id")]


def evict_by_count(spark: SparkSession, base_dir: str, keep: int = 3) -> DataFrame:
    """In each hourly window per category, keep the last ``keep`` purchases."""
    return _evict_out(evict.evict_by_count(_hourly_purchases(spark, base_dir), ["window_start_ms", "category"], _event_order(), keep))


def evict_by_time(spark: SparkSession, base_dir: str, keep_ms: int = 600_000) -> DataFrame:
    """In each hourly window per category, keep purchases from the window's last ``keep_ms`` of event time."""
    return _evict_out(evict.evict_by_time(_hourly_purchases(spark, base_dir), ["window_start_ms", "category"], "ts_ms", keep_ms))


def evict_by_delta(spark: SparkSession, base_dir: str, limit: str = "100.00") -> DataFrame:
    """In each hourly window per category, drop purchases 100.00 or more away from the last purchase's amount."""
    from decimal import Decimal

    return _evict_out(
        evict.evict_by_delta(
            _hourly_purchases(spark, base_dir),
            ["window_start_ms", "category"],
            F.struct(*_event_order()),
            "amount",
            F.lit(Decimal(limit)),
        )
    )


TUMBLING_CATEGORY_STATS_SQL = """
SELECT epoch_ms(CAST(floor(ts_ms / 5000) AS BIGINT) * 5000) AS window_start, category,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total, count(*) AS cnt, CAST(sum(amount) AS DOUBLE) / count(*) AS mean
FROM user_actions
WHERE lower(trim(action)) = 'purchase' AND ts_ms IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2
"""


def tumbling_category_stats(spark: SparkSession, base_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Per 5-second tumbling window and category: purchase sum, count and mean."""
    p = tumbling(_purchases(spark, base_dir), "ts_ms", size_ms)
    agg = p.groupBy("window_start_ms", "category").agg(
        F.sum("amount").cast("decimal(20,2)").alias("total"), F.count(F.lit(1)).alias("cnt")
    )
    return agg.select(
        ms_to_ts("window_start_ms").alias("window_start"),
        "category",
        "total",
        "cnt",
        (F.col("total").cast("double") / F.col("cnt")).alias("mean"),
    )


CATEGORY_SLIDING_REVENUE_SQL = """
WITH p AS (
  SELECT ts_ms, category, amount FROM user_actions
  WHERE lower(trim(action)) = 'purchase' AND ts_ms IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL),
w AS (
  SELECT CAST(floor(ts_ms / 10000) AS BIGINT) * 10000 - k * 10000 AS ws, category, amount
  FROM p, range(0, 6) t(k))
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end, category,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(*) AS purchases
FROM w GROUP BY ws, category
"""


def _sliding_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return sliding_sum(_purchases(spark, base_dir), ["category"], "ts_ms", 60_000, 10_000, "amount",
                       total="revenue", count="purchases")


def category_sliding_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase revenue and count per category over 60 s windows sliding every 10 s."""
    return _sliding_revenue(spark, base_dir).select(
        ms_to_ts("window_start_ms").alias("window_start"),
        ms_to_ts("window_end_ms").alias("window_end"),
        "category",
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        F.col("purchases").cast("long").alias("purchases"),
    )


CATEGORY_REVENUE_TOP3_SQL = """
WITH p AS (
  SELECT ts_ms, category, amount FROM user_actions
  WHERE lower(trim(action)) = 'purchase' AND ts_ms IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL),
w AS (
  SELECT CAST(floor(ts_ms / 10000) AS BIGINT) * 10000 - k * 10000 + 60000 AS we, category, amount
  FROM p, range(0, 6) t(k)),
r AS (SELECT we, category, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM w GROUP BY we, category)
SELECT epoch_ms(we) AS window_end, CAST(rk AS INTEGER) AS rank, category, revenue
FROM (SELECT *, row_number() OVER (PARTITION BY we ORDER BY revenue DESC, category COLLATE "binary") AS rk FROM r)
WHERE rk <= 3
"""


def category_revenue_top3(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Every 10 s, the ``n`` categories with the highest purchase revenue over the last 60 s."""
    ranked = top_n(
        _sliding_revenue(spark, base_dir),
        ["window_end_ms"],
        [F.col("revenue").desc(), F.col("category").asc()],
        n,
    )
    return ranked.select(
        ms_to_ts("window_end_ms").alias("window_end"),
        F.col("rank").cast("int").alias("rank"),
        "category",
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
    )


USER_SESSION_WINDOWS_SQL = """
WITH e AS (
  SELECT user_id, ts_ms, lower(trim(action)) = 'purchase' AS is_purchase,
         row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, arrival_ms, action_id) AS rn
  FROM user_actions WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL),
f AS (SELECT *, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY rn) AS prev FROM e),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 1800000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sid
  FROM f)
SELECT user_id, epoch_ms(min(ts_ms)) AS session_start, epoch_ms(max(ts_ms) + 1800000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE is_purchase) AS purchases
FROM s GROUP BY user_id, sid
"""


def user_session_windows(spark: SparkSession, base_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Activity sessions per user: rows at most 30 minutes apart share a session."""
    rows = _actions(spark, base_dir).where(F.col("user_id").isNotNull() & F.col("ts_ms").isNotNull())
    rows = rows.select("user_id", "ts_ms", "arrival_ms", "action_id", "action")
    tagged = sessions(rows, ["user_id"], "ts_ms", _event_order(), gap_ms)
    return tagged.groupBy("user_id", "session_no").agg(
        ms_to_ts(F.min("ts_ms")).alias("session_start"),
        ms_to_ts(F.max("ts_ms") + gap_ms).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(norm_action() == "purchase", 1)).alias("purchases"),
    ).drop("session_no")




LATE_ACTION_AUDIT_SQL = """
WITH d AS (SELECT action_id, arrival_ms, any_value(ts_ms) AS ts_ms, count(*) AS copies
           FROM user_actions WHERE ts_ms IS NOT NULL GROUP BY action_id, arrival_ms),
w AS (SELECT *, max(ts_ms) OVER (ORDER BY arrival_ms, action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600000 AS watermark_ms,
             CAST(floor(ts_ms / 3600000) AS BIGINT) * 3600000 AS ws FROM d)
SELECT action_id, arrival_ms, ts_ms, epoch_ms(ws) AS window_start, watermark_ms
FROM w, range(0, 100000) r(i) WHERE i < copies AND watermark_ms >= ws + 3600000
"""


def late_action_audit(spark: SparkSession, base_dir: str, delay_ms: int = 3_600_000, size_ms: int = 3_600_000) -> DataFrame:
    """Actions a streaming job with hourly event-time windows and a 60-minute watermark would drop.

    The watermark before a row is the highest event time among rows strictly earlier in
    arrival order, minus the delay. Identical copies (same id and arrival) are one step of
    that order, so they are collapsed first and expanded again in the output. The running
    maximum is a balanced scan over the whole arrival order (no single-task window).
    """
    rows = _actions(spark, base_dir).where(F.col("ts_ms").isNotNull())
    steps = rows.groupBy("action_id", "arrival_ms").agg(F.first("ts_ms").alias("ts_ms"), F.count(F.lit(1)).alias("_copies"))
    scanned = keyed_scan(
        steps, [], [F.col("arrival_ms"), F.col("action_id")], maxes={"_max_before": F.col("ts_ms")}, inclusive=False,
        ties=False,
    )
    audited = scanned.select(
        "action_id",
        "arrival_ms",
        "ts_ms",
        floor_ms("ts_ms", size_ms).alias("_ws"),
        (F.col("_max_before") - delay_ms).alias("watermark_ms"),
        "_copies",
    ).where(F.col("watermark_ms") >= F.col("_ws") + size_ms)
    return audited.select(
        "action_id", "arrival_ms", "ts_ms", ms_to_ts("_ws").alias("window_start"), "watermark_ms",
        F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


CATEGORY_PURCHASE_FUNNEL_SQL = """
WITH a AS (SELECT CAST(DATE '1970-01-01' + CAST(floor((ts_ms + 28800000) / 86400000) AS INTEGER) AS DATE) AS day, category, user_id, ts_ms, lower(trim(action)) AS t
           FROM user_actions WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL AND category IS NOT NULL AND action IS NOT NULL),
v AS (SELECT day, category, user_id, min(ts_ms) FILTER (t = 'view') AS viewed, max(ts_ms) FILTER (t = 'purchase') AS bought FROM a GROUP BY ALL),
u AS (SELECT v.day, v.category, v.user_id, bool_or(a.ts_ms >= v.viewed) AS carted, bool_or(a.ts_ms >= v.viewed AND a.ts_ms <= v.bought) AS buyer
      FROM v LEFT JOIN a ON a.day = v.day AND a.category = v.category AND a.user_id = v.user_id AND a.t = 'cart' WHERE v.viewed IS NOT NULL GROUP BY ALL)
SELECT day, category, count(*) AS viewers, count(*) FILTER (carted) AS carters, count(*) FILTER (buyer) AS buyers, count(*) FILTER (buyer) / count(*) AS conversion FROM u GROUP BY day, category
"""


def category_purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and category, how many users viewed, then put into the cart, then purchased.

    A user's first view and last purchase bound the carts that count, so no user's actions are ever
    gathered or sorted: one aggregate finds the bounds, and carts are held against them.
    """
    known = F.col("user_id").isNotNull() & F.col("ts_ms").isNotNull() & F.col("category").isNotNull()
    t = norm_action()
    keys = ["day", "category", "user_id"]
    steps = _actions(spark, base_dir).where(known & t.isin("view", "cart", "purchase")).select(utc8_day("ts_ms").alias("day"), "category", "user_id", "ts_ms", t.alias("t"))
    time = F.col("ts_ms")
    bounds = steps.groupBy(*keys).agg(
        F.min(F.when(F.col("t") == "view", time)).alias("viewed"), F.max(F.when(F.col("t") == "purchase", time)).alias("bought"), F.max(F.when(F.col("t") == "cart", time)).alias("carted")
    ).where("viewed is not null")
    # Only carts of users who also bought after the first view need a closer look.
    open_ = bounds.where("bought >= viewed and carted >= viewed").select(*keys, "viewed", "bought")
    carts = steps.where("t = 'cart'").select(*keys, "ts_ms")
    buyers = carts.join(open_, keys).where("ts_ms between viewed and bought").groupBy(*keys).agg(F.lit(True).alias("buyer"))
    found = bounds.join(buyers, keys, "left").groupBy("day", "category").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("carted") >= F.col("viewed")).alias("carters"), F.count("buyer").alias("buyers")
    )
    return found.withColumn("conversion", F.col("buyers") / F.col("viewers"))


VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(floor((ts_ms + 28800000) / 86400000) AS INTEGER) AS day FROM user_actions WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM d),
c AS (SELECT first_day, day - first_day AS days_since, count(*) AS visitors FROM f GROUP BY ALL)
SELECT CAST(DATE '1970-01-01' + first_day AS DATE) AS first_day, days_since, visitors,
       max(visitors) FILTER (days_since = 0) OVER (PARTITION BY first_day) AS new_visitors,
       visitors / max(visitors) FILTER (days_since = 0) OVER (PARTITION BY first_day) AS retention FROM c
"""


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each day's first-time visitors, how many come back on each later day."""
    seen = _actions(spark, base_dir).where("user_id is not null and ts_ms is not null").select("user_id", utc8_day("ts_ms").alias("day")).distinct()
    # A user has one row per day here, so a window over users is small for every one of them.
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = seen.withColumn("first_day", first).groupBy("first_day", F.date_diff("day", "first_day").alias("days_since")).agg(F.count(F.lit(1)).alias("visitors"))
    new = F.max(F.when(F.col("days_since") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("new_visitors", new).withColumn("retention", F.col("visitors") / F.col("new_visitors"))


def active_users_from_sketches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily, weekly and monthly active users, estimated from one stored sketch per day.

    Sketches go to ``out_dir``, a new version per run. Every day's sketch is handed to the 30 periods
    that it belongs to and merged there; no action is read for a week or month again.
    """
    out = out_dir or run_folder(spark, "active_users_from_sketches")
    timed = _actions(spark, base_dir).where("ts_ms is not null").select(utc8_day("ts_ms").alias("day"), "user_id")
    write_version(timed.groupBy("day").agg(F.hll_sketch_agg("user_id", 12).alias("sketch")), out)
    days = read_latest(spark, out)
    reached = days.select(F.posexplode(F.sequence("day", F.date_add("day", 29))).alias("age", "last_day"), "sketch")
    merged = reached.groupBy("last_day").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("sketch")))).alias(name) for n, name in ((1, "daily_users"), (7, "weekly_users"), (30, "monthly_users"))]
    )
    return days.select("day").join(merged, F.col("day") == F.col("last_day")).drop("last_day")
