"""Jobs over orders: topic messages, the change feed and the small lookup tables.

Lookups: the status table is a fixed handful of rows and is broadcast after a
row-count check; the customer table grows with the business, so its join is
left to adaptive execution, which broadcasts it only when its measured size
is small and otherwise shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.operators import changelog
from eventlens.operators.joins import broadcast_if_small
from eventlens.operators.sequence import keyed_scan
from eventlens.session import run_folder
from eventlens.sinks.versioned import read_batches, read_latest, write_version
from eventlens.sources import topics
from eventlens.streaming import jobs
from eventlens.streaming.runner import drain

ORDER_FIELDS = [
    "order_id", "order_no", "customer_id", "order_time", "order_status",
    "order_amount", "goods_id", "created_time", "updated_time",
]


def decoded_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order messages whose value is one JSON object, with the payload as a Variant ``v``."""
    m = tables.load(spark, base_dir, "order_messages")
    return m.withColumn("v", topics.payload("msg_value")).where(topics.is_object(F.col("v")))


_DECODE_SQL = """
WITH m AS (
  SELECT kafka_partition, kafka_offset, record_ts, TRY_CAST(decode(msg_value) AS JSON) AS j FROM order_messages),
o AS (SELECT * FROM m WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
f AS (SELECT *,
  CASE WHEN json_type(j, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.order_id' AS BIGINT) END AS order_id,
  CASE WHEN json_type(j, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.customer_id' AS BIGINT) END AS customer_id,
  CASE WHEN json_type(j, '$.order_status') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.order_status' AS INTEGER) END AS order_status,
  CASE WHEN json_type(j, '$.order_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(CAST(j->>'$.order_amount' AS DECIMAL(18,6)) AS DECIMAL(10,2)) END AS order_amount
  FROM o)
"""

ORDER_LOOKUP_ENRICHMENT_SQL = _DECODE_SQL + """
SELECT f.kafka_partition, f.kafka_offset, f.record_ts AS event_time, f.order_id, CAST(f.order_status AS TINYINT) AS order_status,
       s.status_value, f.customer_id, c.name
FROM f LEFT JOIN order_status_dim s ON s.status_code = f.order_status
LEFT JOIN customer_dim c ON c.id = f.customer_id
"""


def enrich_orders(orders: DataFrame, status_dim: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Attach the status label and customer name to each order, keeping orders with no match."""
    status = broadcast_if_small(status_dim.select("status_code", "status_value"), max_rows=10_000)
    customers = customer_dim.select(F.col("id").alias("customer_id"), "name")
    return (
        orders.join(status, orders.order_status == status.status_code, "left")
        .drop("status_code")
        .join(customers, "customer_id", "left")
    )


def order_lookup_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode order messages and attach status label and customer name (left joins)."""
    v = F.col("v")
    orders = decoded_messages(spark, base_dir).select(
        "kafka_partition",
        "kafka_offset",
        F.col("record_ts").alias("event_time"),
        topics.json_integer(v, "order_id").alias("order_id"),
        topics.json_integer(v, "order_status", "tinyint").alias("order_status"),
        topics.json_integer(v, "customer_id").alias("customer_id"),
    )
    out = enrich_orders(orders, tables.load(spark, base_dir, "order_status_dim"), tables.load(spark, base_dir, "customer_dim"))
    return out.select(
        "kafka_partition", "kafka_offset", "event_time", "order_id", "order_status", "status_value", "customer_id", "name"
    )


FN_JSON_SQL = _DECODE_SQL + """
SELECT kafka_partition, kafka_offset, order_id, customer_id, order_status, order_amount,
       '{"order_id":' || coalesce(CAST(order_id AS VARCHAR), 'null') || ',"customer_id":' || coalesce(CAST(customer_id AS VARCHAR), 'null')
       || ',"order_status":' || coalesce(CAST(order_status AS VARCHAR), 'null') || '}' AS compact
FROM f
"""


def fn_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse order JSON into typed fields and write a compact JSON record of three of them."""
    v = F.col("v")
    parsed = decoded_messages(spark, base_dir).select(
        "kafka_partition",
        "kafka_offset",
        topics.json_integer(v, "order_id").alias("order_id"),
        topics.json_integer(v, "customer_id").alias("customer_id"),
        topics.json_integer(v, "order_status", "int").alias("order_status"),
        topics.json_number(v, "order_amount").alias("order_amount"),
    )
    compact = F.to_json(F.struct("order_id", "customer_id", "order_status"), {"ignoreNullFields": "false"})
    return parsed.withColumn("compact", compact)


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.load(spark, base_dir, "order_changes")


_CURRENT_SQL = """
WITH t AS (
  SELECT after.order_id AS k, seq, false AS is_delete, after AS img FROM order_changes WHERE op IN ('r', 'c', 'u') AND after.order_id IS NOT NULL
  UNION ALL
  SELECT before.order_id AS k, seq, true, NULL FROM order_changes
  WHERE (op = 'd' OR (op = 'u' AND before.order_id <> after.order_id)) AND before.order_id IS NOT NULL),
l AS (SELECT k, max(seq) AS last_seq, arg_max_null(is_delete, seq) AS is_delete, arg_max_null(img, seq) AS img FROM t GROUP BY k),
cur AS (SELECT img.*, last_seq FROM l WHERE NOT is_delete)
"""

CURRENT_ORDERS_FROM_CHANGES_SQL = _CURRENT_SQL + "SELECT * FROM cur"


def current_orders_from_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current order table implied by the whole change feed, with each row's last change."""
    return changelog.current_table(_changes(spark, base_dir))


CURRENT_ORDERS_LABELED_SQL = _CURRENT_SQL + """
SELECT cur.order_id, cur.customer_id, c.name AS customer_name, cur.order_status, s.status_value, cur.order_amount, cur.order_time
FROM cur LEFT JOIN order_status_dim s ON s.status_code = cur.order_status
LEFT JOIN customer_dim c ON c.id = cur.customer_id
"""


def current_orders_labeled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders with their status label and customer name, keeping orders without a match."""
    cur = current_orders_from_changes(spark, base_dir)
    out = enrich_orders(cur, tables.load(spark, base_dir, "order_status_dim"), tables.load(spark, base_dir, "customer_dim"))
    return out.select(
        "order_id", "customer_id", F.col("name").alias("customer_name"), "order_status", "status_value",
        "order_amount", "order_time",
    )


CUSTOMER_ORDER_TOTALS_SQL = _CURRENT_SQL + """
SELECT g.customer_id, c.name, g.orders, g.total_amount, g.paid_amount
FROM (SELECT customer_id, count(*) AS orders, CAST(sum(order_amount) AS DECIMAL(20,2)) AS total_amount,
             CAST(coalesce(sum(order_amount) FILTER (WHERE order_status IN (1, 3)), 0) AS DECIMAL(20,2)) AS paid_amount
      FROM cur GROUP BY customer_id) g
LEFT JOIN customer_dim c ON c.id = g.customer_id
"""


def customer_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: number and value of current orders, the paid part, and the customer name."""
    cur = current_orders_from_changes(spark, base_dir)
    paid = F.when(F.col("order_status").isin(1, 3), F.col("order_amount"))
    totals = cur.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_amount").cast("decimal(20,2)").alias("total_amount"),
        F.coalesce(F.sum(paid), F.lit(0)).cast("decimal(20,2)").alias("paid_amount"),
    )
    names = tables.load(spark, base_dir, "customer_dim").select(F.col("id").alias("customer_id"), "name")
    return totals.join(names, "customer_id", "left").select("customer_id", "name", "orders", "total_amount", "paid_amount")


DAILY_STATUS_REVENUE_SQL = _CURRENT_SQL + """
SELECT g.day, g.order_status, s.status_value, g.orders, g.amount
FROM (SELECT CAST(order_time AS DATE) AS day, order_status, count(*) AS orders,
             CAST(sum(order_amount) AS DECIMAL(20,2)) AS amount
      FROM cur WHERE order_time IS NOT NULL GROUP BY 1, 2) g
LEFT JOIN order_status_dim s ON s.status_code = g.order_status
"""


def daily_status_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily count and amount of current orders per status, with the status label."""
    cur = current_orders_from_changes(spark, base_dir).where(F.col("order_time").isNotNull())
    g = cur.groupBy(F.to_date("order_time").alias("day"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").cast("decimal(20,2)").alias("amount")
    )
    status = broadcast_if_small(tables.load(spark, base_dir, "order_status_dim"), max_rows=10_000)
    return g.join(status, g.order_status == status.status_code, "left").select(
        "day", "order_status", "status_value", "orders", "amount"
    )


ORDER_CHANGELOG_DECODE_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM order_changes),
r AS (
  SELECT seq, '+I' AS row_kind, after AS img FROM d WHERE op IN ('r', 'c')
  UNION ALL SELECT seq, '-D', before FROM d WHERE op = 'd'
  UNION ALL SELECT seq, '-U', before FROM d WHERE op = 'u'
  UNION ALL SELECT seq, '+U', after FROM d WHERE op = 'u')
SELECT seq, row_kind, img.* FROM r
"""


def order_changelog_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed as changelog rows (+I, -U, +U, -D) with row images."""
    return changelog.changelog_rows(_changes(spark, base_dir))


_AMOUNT_SQL = "TRY_CAST(CASE WHEN json_type(j, '$.order_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') THEN j->>'$.order_amount' END AS DECIMAL(18,8))"


def _time_sql(name: str) -> str:
    """DuckDB text of a time field that may have a T and a Z."""
    text = f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN j->>'$.{name}' END"
    plain = "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?'"
    return f"CASE WHEN regexp_full_match({text}, {plain}) THEN TRY_CAST(rtrim(replace({text}, 'T', ' '), 'Z') AS TIMESTAMP) END AS {name}"


def _integer_sql(name: str, kind: str) -> str:
    return f"CASE WHEN json_type(j, '$.{name}') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.{name}' AS {kind}) END AS {name}"


ORDER_DETAIL_TABLE_SQL = f"""
WITH m AS (SELECT *, TRY_CAST(decode(msg_value) AS JSON) AS j FROM order_messages),
f AS (SELECT kafka_partition, kafka_offset, record_ts AS event_time, {_integer_sql("order_id", "BIGINT")}, {_integer_sql("order_no", "BIGINT")},
  {_integer_sql("customer_id", "BIGINT")}, {_integer_sql("order_status", "TINYINT")}, {_integer_sql("goods_id", "BIGINT")},
  TRY_CAST({_AMOUNT_SQL} AS DECIMAL(10,2)) AS order_amount, {_time_sql("order_time")}, {_time_sql("created_time")}, {_time_sql("updated_time")}
  FROM m WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
l AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_time DESC NULLS LAST, event_time DESC, kafka_partition DESC, kafka_offset DESC) AS n
      FROM f WHERE order_id IS NOT NULL)
SELECT order_id, order_no, customer_id, c.name AS customer_name, order_time, order_status, s.status_value, order_amount, goods_id, created_time, updated_time, event_time
FROM l LEFT JOIN order_status_dim s ON s.status_code = l.order_status LEFT JOIN customer_dim c ON c.id = l.customer_id WHERE n = 1
"""


def _time(v, name: str):
    """``yyyy-MM-dd HH:mm:ss``, also with a T and a Z; null for any other text."""
    text = topics.json_string(v, name)
    plain = F.when(text.rlike(r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\dZ?\z"), F.concat_ws(" ", F.substring(text, 1, 10), F.substring(text, 12, 8)))
    return plain.try_cast("timestamp_ntz").alias(name)


def order_detail_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed, labelled row for each order of the raw order topic, taken from its latest message.

    Writes three tables under ``out_dir``, a new version per run: ``detail``; ``quarantine``, the
    messages that are no order, with partition and offset; and ``summary``, the number and value of
    orders per day and status.
    """
    out = out_dir or run_folder(spark, "order_detail_table")
    v = F.col("v")
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    parsed = tables.load(spark, base_dir, "order_messages").withColumn("v", F.try_parse_json(text))
    fields = parsed.withColumn("order_id", F.when(topics.is_object(v), topics.json_integer(v, "order_id")))
    bad = fields.where("order_id is null").select("topic", "kafka_partition", "kafka_offset", "record_ts", "msg_key", "msg_value")
    write_version(bad, f"{out}/quarantine")
    orders = fields.where("order_id is not null").select(
        "order_id", "kafka_partition", "kafka_offset", F.col("record_ts").alias("event_time"),
        *[topics.json_integer(v, c).alias(c) for c in ("order_no", "customer_id", "goods_id")],
        topics.json_integer(v, "order_status", "tinyint").alias("order_status"),
        topics.json_number_or_numeric_string(v, "order_amount").alias("order_amount"),
        *[_time(v, c) for c in ("order_time", "created_time", "updated_time")],
    )
    rank = F.struct("updated_time", "event_time", "kafka_partition", "kafka_offset")
    latest = orders.groupBy("order_id").agg(F.max_by(F.struct(*[c for c in orders.columns if c != "order_id"]), rank).alias("_row"))
    labelled = enrich_orders(latest.select("order_id", "_row.*"), tables.load(spark, base_dir, "order_status_dim"), tables.load(spark, base_dir, "customer_dim"))
    write_version(
        labelled.select(
            "order_id", "order_no", "customer_id", F.col("name").alias("customer_name"), "order_time", "order_status", "status_value",
            "order_amount", "goods_id", "created_time", "updated_time", "event_time",
        ),
        f"{out}/detail",
    )
    detail = read_latest(spark, f"{out}/detail")
    per_day = detail.groupBy(F.to_date("order_time").alias("day"), "order_status", "status_value")
    write_version(per_day.agg(F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("amount")), f"{out}/summary")
    return detail


ORDER_HISTORY_FROM_CHANGES_SQL = """
WITH d AS (SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY seq) = 1),
t AS (SELECT after.order_id AS k, seq, source_ts, after AS img FROM d WHERE op IN ('r', 'c', 'u') AND after.order_id IS NOT NULL
  UNION ALL
  SELECT before.order_id, seq, source_ts, NULL FROM d WHERE before.order_id IS NOT NULL AND (op = 'd' OR (op = 'u' AND before.order_id <> after.order_id))),
v AS (SELECT *, count(img) OVER (PARTITION BY k ORDER BY seq) AS version, lead(source_ts) OVER (PARTITION BY k ORDER BY seq) AS valid_to FROM t)
SELECT seq, k AS order_id, version, img.order_no, img.customer_id, img.order_time, img.order_status, img.order_amount, img.goods_id,
       img.created_time, img.updated_time, source_ts AS valid_from, valid_to
FROM v WHERE img IS NOT NULL
"""


def order_history_from_changes(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Every version of every order with the time in which it was valid, from the streamed change feed.

    The stream logs each change as it arrives and sets those without effect aside. A later call with
    the same ``folder`` goes on where the last one stopped.
    """
    folder = folder or run_folder(spark, "order_history_from_changes")
    stream = tables.load_stream(spark, base_dir, "order_changes", files_per_trigger=tables.FILES_PER_TRIGGER)
    drain(jobs.change_history_writer(stream, folder, f"{folder}/checkpoint"))
    found = changelog.versions(read_batches(spark, f"{folder}/changes"))
    return found.select(
        "seq", "order_id", "version", "order_no", "customer_id", "order_time", "order_status", "order_amount", "goods_id",
        "created_time", "updated_time", "valid_from", "valid_to",
    )


STALLED_ORDERS_SQL = ORDER_HISTORY_FROM_CHANGES_SQL.replace("SELECT seq, k AS order_id, version", ", h AS (SELECT seq, k AS order_id, version", 1).replace(
    "FROM v WHERE img IS NOT NULL\n", ", next_seq FROM v WHERE img IS NOT NULL)"
).replace("AS valid_to FROM t)", "AS valid_to, lead(seq) OVER (PARTITION BY k ORDER BY seq) AS next_seq FROM t)") + """,
b AS (SELECT *, CASE WHEN lag(next_seq) OVER o = seq AND lag(order_status) OVER o = 1 THEN 0 ELSE 1 END AS begins FROM h WINDOW o AS (PARTITION BY order_id ORDER BY seq)),
g AS (SELECT *, sum(begins) OVER (PARTITION BY order_id ORDER BY seq) AS stay FROM b WHERE order_status = 1),
s AS (SELECT min(seq) AS seq, order_id, arg_max_null(customer_id, seq) AS customer_id, arg_max_null(order_amount, seq) AS order_amount,
             arg_min(valid_from, seq) AS paid_since, arg_max_null(valid_to, seq) AS left_at FROM g GROUP BY order_id, stay)
SELECT * FROM s WHERE coalesce(left_at, (SELECT max(source_ts) FROM order_changes)) - paid_since > INTERVAL 24 HOURS
"""


def stalled_orders(spark: SparkSession, base_dir: str, paid: int = 1, hours: int = 24) -> DataFrame:
    """Stays of an order in the paid status that lasted longer than ``hours``, open ones included.

    A stay is a run of versions with that status in which each change starts the next one.
    """
    changes = _changes(spark, base_dir)
    held = changelog.versions(changes).where(F.col("order_status") == paid)
    follows = F.coalesce(F.col("prev_ended_by") == F.col("seq"), F.lit(False))
    runs = keyed_scan(held, ["order_id"], [F.col("seq")], prevs=["ended_by"], pos="_at", ties=False, keep_block=True)
    counted = keyed_scan(
        runs.drop("has_prev"), ["order_id"], [F.col("seq")], sums={"stay": F.when(follows, 0).otherwise(1)}, pos="_again", ties=False, reuse_block=True
    )
    last = F.max_by(F.struct("customer_id", "order_amount", "valid_to"), "seq").alias("last")
    stays = counted.groupBy("order_id", "stay").agg(F.min("seq").alias("seq"), F.min_by("valid_from", "seq").alias("paid_since"), last)
    now = changes.agg(F.max("source_ts").alias("now"))
    left = F.coalesce("last.valid_to", now.scalar())
    return stays.where(left - F.col("paid_since") > F.make_dt_interval(hours=F.lit(hours))).select(
        "seq", "order_id", "last.customer_id", "last.order_amount", "paid_since", F.col("last.valid_to").alias("left_at")
    )
