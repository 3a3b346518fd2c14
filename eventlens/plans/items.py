"""Jobs over the catalogue item stream: parity splits, a many-to-many type join, sliding maxima."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import tables
from eventlens.functions.columns import ms_to_ts
from eventlens.operators.joins import spread_join
from eventlens.operators.transform import split_two_way
from eventlens.operators.windows import sliding_max_by
from eventlens.session import run_folder
from eventlens.sinks.files import read_routes, write_routes


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.load(spark, base_dir, "item_feed")


ITEM_PARITY_SPLIT_SQL = """
SELECT item_id, item_type, CASE WHEN item_id % 2 = 0 THEN 'even' ELSE 'odd' END AS side FROM item_feed
"""


def item_parity_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split items into even and odd ids, each side delivered as its own output folder."""
    sided = split_two_way(_items(spark, base_dir), (F.col("item_id") % 2) == 0, "even", "odd").select(
        "item_id", "item_type", "side"
    )
    folder = run_folder(spark, "item_parity_split")
    write_routes(sided, folder, "side")
    return read_routes(spark, folder, "side").select("item_id", "item_type", "side")


ITEM_PARITY_TYPE_JOIN_SQL = """
SELECT e.item_id AS even_id, e.item_type, e.item_name AS even_name, o.item_id AS odd_id, o.item_name AS odd_name
FROM item_feed e JOIN item_feed o ON e.item_type = o.item_type
WHERE e.item_id % 2 = 0 AND o.item_id % 2 <> 0
"""


def item_parity_type_join(spark: SparkSession, base_dir: str, type_rows: int = 10_000) -> DataFrame:
    """Even-id items joined to odd-id items of the same type, every pair (an inner equi-join).

    Types with more than ``type_rows`` even rows are split, so that no task makes all pairs of a busy type.
    """
    items = _items(spark, base_dir).where(F.col("item_type").isNotNull())
    even = items.where((F.col("item_id") % 2) == 0).select(
        F.col("item_id").alias("even_id"), "item_type", F.col("item_name").alias("even_name")
    )
    odd = items.where((F.col("item_id") % 2) != 0).select(
        F.col("item_id").alias("odd_id"), "item_type", F.col("item_name").alias("odd_name")
    )
    return spread_join(even, odd, "item_type", ["even_id", "even_name"], type_rows).select(
        "even_id", "item_type", "even_name", "odd_id", "odd_name"
    )


SLIDING_MAX_ITEM_SQL = """
WITH w AS (
  SELECT CAST(floor(epoch_ms(emit_ts) / 3000) AS BIGINT) * 3000 - k * 3000 AS ws, item_type, item_id, item_name, emit_ts
  FROM item_feed, range(0, 2) r(k) WHERE item_type IS NOT NULL)
SELECT epoch_ms(ws) AS window_start, item_type, arg_max(item_id, item_id) AS item_id,
       arg_max_null(item_name, item_id) AS item_name, arg_max_null(emit_ts, item_id) AS emit_ts
FROM w GROUP BY ws, item_type
"""


def sliding_max_item(spark: SparkSession, base_dir: str, size_ms: int = 6000, slide_ms: int = 3000) -> DataFrame:
    """Per item type, the whole row with the highest id in 6 s windows sliding every 3 s."""
    items = _items(spark, base_dir).where(F.col("item_type").isNotNull())
    best = sliding_max_by(items, ["item_type"], F.unix_millis("emit_ts"), size_ms, slide_ms, "item_id")
    return best.select(
        ms_to_ts("window_start_ms").alias("window_start"),
        "item_type",
        F.col("row.item_id").alias("item_id"),
        F.col("row.item_name").alias("item_name"),
        F.col("row.emit_ts").alias("emit_ts"),
    )
