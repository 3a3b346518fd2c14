"""Per-key positions and running aggregates that stay balanced under key skew.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. When one account holds a large share of all rows (a bot, a busy
driver, a burst of re-delivered copies), that task becomes the whole job.
``keyed_scan`` instead computes a blocked prefix scan:

1. find the keys that outgrow a block from a thin sample of all rows, and write
   their cut points in ``(order, tie)`` to a small table, about one for each
   ``ROWS_PER_BLOCK`` rows; all other keys stay whole. Without any such key the
   scan is a plain window per key;
2. join the cut points on the key and find each row's block by binary search, an
   expression whose size does not depend on the number of blocks;
3. compute positions and running values inside each ``(block, key)`` slice
   with an ordinary window, one hash shuffle on ``(block, key)``;
4. aggregate one total per ``(block, key)`` (partial aggregation, a small
   shuffle), a table with at most ``#keys + #blocks`` rows, turn it into
   per-block offsets with a window over blocks, and join them back.

The result is exact. Positions let callers replace "previous / next event"
logic by equi-joins on ``(key, pos)``, which hash-partition evenly too.
Order expressions are ascending; negate or invert a column for descending order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import col
from eventlens.session import run_folder

BLOCK = "_blk"
ROWS_PER_BLOCK = 1_000_000
# Session setting overriding ROWS_PER_BLOCK (tests use small blocks to exercise the split path).
ROWS_PER_BLOCK_CONF = "eventlens.scan.rowsPerBlock"
SAMPLES_PER_BLOCK = 8


def _sort_exprs(order: Sequence[str | Column]) -> list[Column]:
    return [col(c) for c in order]


def _block_rows(df: DataFrame, keyed: bool, blocks: int | None) -> int:
    """Rows that a block should hold; without a key there is at least one block per shuffle partition."""
    conf = df.sparkSession.conf
    rows = int(conf.get(ROWS_PER_BLOCK_CONF, str(ROWS_PER_BLOCK)))
    if keyed and not blocks:
        return rows
    even = math.ceil(df.count() / (blocks or int(conf.get("spark.sql.shuffle.partitions"))))
    return max(1, even if blocks else min(rows, even))


def _cut_points(df: DataFrame, keys: Sequence[str], place: Column, block_rows: int) -> DataFrame:
    """One row for each key of more than about two blocks: its sorted cut points and the steps to search them.

    The table is written once, so that every branch of the plan and every repeated task sees the same cuts.
    """
    per_block = min(SAMPLES_PER_BLOCK, block_rows)
    sample = df.select(*keys, place.alias("_place")).sample(fraction=per_block / block_rows, seed=20240301)
    places = sample.groupBy(*keys).agg(F.sort_array(F.collect_list("_place")).alias("_places"))
    if keys:
        places = places.where(F.size("_places") >= 2 * per_block)
    points = places.select(
        *[F.col(k).alias(f"_c_k_{i}") for i, k in enumerate(keys)],
        F.filter("_places", lambda _, i: (i + 1) % per_block == 0).alias("points"),
    )
    halvings = F.reverse(F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size("points"), F.lit(1)))).cast("int")))
    steps = F.transform(halvings, lambda n: F.pow(F.lit(2), n).cast("int"))
    cuts = points.select(*points.columns[:-1], F.struct("points", steps.alias("steps")).alias("_cuts"))
    folder = run_folder(df.sparkSession, "scan_cuts")
    cuts.write.parquet(folder)
    return df.sparkSession.read.schema(cuts.schema).parquet(folder)


def _with_block(df: DataFrame, keys: Sequence[str], place: Column, cuts: DataFrame) -> DataFrame:
    """``df`` with the number of its key's cut points up to ``place``, found by binary search."""
    if keys:
        cond = [F.col(k) == F.col(f"_c_k_{i}") for i, k in enumerate(keys)]
        # One cut point for about a million rows: small enough for every task at any table size.
        found = df.join(F.broadcast(cuts), cond, "left")
    else:
        found = df.withColumn("_cuts", cuts.select("_cuts").scalar())
    points = F.col("_cuts.points")
    passed = F.aggregate(
        F.col("_cuts.steps"), F.lit(0), lambda low, step: F.when(F.get(points, low + step - 1) <= place, low + step).otherwise(low)
    )
    return found.select(*[F.col(c) for c in df.columns], F.coalesce(passed, F.lit(0)).alias(BLOCK))


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    sums: Mapping[str, Column] | None = None,
    mins: Mapping[str, Column] | None = None,
    maxes: Mapping[str, Column] | None = None,
    nexts: Sequence[str] = (),
    prevs: Sequence[str] = (),
    inclusive: bool = True,
    pos: str = "pos",
    blocks: int | None = None,
    ties: bool = True,
    skew_safe: bool = True,
    keep_block: bool = False,
    reuse_block: bool = False,
) -> DataFrame:
    """Add ``pos`` (1-based position per key in ``order``), running aggregates and neighbours.

    ``sums``, ``mins`` and ``maxes`` map an output column name to an expression;
    each output holds the aggregate over the key's rows up to and including the
    current row (``inclusive=False``: strictly before it; null when there are none).
    ``nexts`` / ``prevs`` name columns whose values on the key's next / previous
    row are added as ``next_<c>`` / ``prev_<c>``, with ``has_next`` / ``has_prev``.
    ``order`` must make rows of a key distinct, except for rows that are identical
    copies; with ``ties=True`` such copies get a tie-breaker taken from their input
    position, so even a huge group of copies is split across blocks (``df`` should
    then come straight from a file scan, whose row order is stable). Keys must be
    non-null: filter or fill them first.

    ``keep_block=True`` keeps the block id column (``_blk``) in the output. A later
    scan of those rows (or a subset) in an order that agrees with this one, such as
    by ``pos``, can pass ``reuse_block=True`` to use the same blocks and skip sampling.
    """
    sums, mins, maxes = dict(sums or {}), dict(mins or {}), dict(maxes or {})
    nexts, prevs = list(nexts), list(prevs)
    order_exprs = _sort_exprs(order)
    upper = Window.currentRow if inclusive else -1

    value_cols = {f"_v_{name}": e for name, e in {**sums, **mins, **maxes}.items()}
    base = df.withColumns(value_cols)
    tie = []
    cuts = None
    if reuse_block and BLOCK not in df.columns:
        # The earlier scan found no key to split (a plain per-key window): so is this one.
        skew_safe, reuse_block = False, False
    if skew_safe and not reuse_block:
        if ties:
            base = base.withColumn("_tie", F.monotonically_increasing_id())
            tie = [F.col("_tie")]
        place = F.struct(*[e.alias(f"_s{i}") for i, e in enumerate(order_exprs + tie)])
        cuts = _cut_points(base, keys, place, _block_rows(base, bool(keys), blocks))
        skew_safe = not keys or not cuts.isEmpty()
    if not skew_safe:
        w = Window.partitionBy(*keys).orderBy(*order_exprs)
        run = w.rowsBetween(Window.unboundedPreceding, upper)
        out = df.withColumn(pos, F.row_number().over(w).cast("long"))
        for name, e in sums.items():
            out = out.withColumn(name, F.sum(e).over(run))
        for name, e in mins.items():
            out = out.withColumn(name, F.min(e).over(run))
        for name, e in maxes.items():
            out = out.withColumn(name, F.max(e).over(run))
        for c in nexts:
            out = out.withColumn(f"next_{c}", F.lead(c).over(w))
        for c in prevs:
            out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
        if nexts:
            out = out.withColumn("has_next", F.lead(F.lit(True)).over(w).isNotNull())
        if prevs:
            out = out.withColumn("has_prev", F.col(pos) > 1)
        if BLOCK in out.columns and not keep_block:
            out = out.drop(BLOCK)
        return out

    if reuse_block:
        blocked = base
    else:
        blocked = _with_block(base, keys, place, cuts)

    slice_w = Window.partitionBy(BLOCK, *keys).orderBy(*order_exprs, *tie)
    run = slice_w.rowsBetween(Window.unboundedPreceding, upper)
    local = blocked.withColumn("_lpos", F.row_number().over(slice_w).cast("long"))
    for name in sums:
        local = local.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(run))
    for name in mins:
        local = local.withColumn(f"_l_{name}", F.min(f"_v_{name}").over(run))
    for name in maxes:
        local = local.withColumn(f"_l_{name}", F.max(f"_v_{name}").over(run))
    for c in nexts:
        local = local.withColumn(f"_ln_{c}", F.lead(c).over(slice_w))
    for c in prevs:
        local = local.withColumn(f"_lp_{c}", F.lag(c).over(slice_w))

    # One row per (block, key): slice totals and the slice's first and last rows.
    # Aggregated straight from the blocked rows (partial aggregation before a small
    # shuffle), so it costs a pruned scan, not a sort.
    rank = F.struct(*order_exprs, *tie)
    edge = []
    if prevs:
        edge.append(F.max_by(F.struct(*[F.col(c) for c in prevs]), rank).alias("_t_last"))
    if nexts:
        edge.append(F.min_by(F.struct(*[F.col(c) for c in nexts]), rank).alias("_t_first"))
    totals = blocked.groupBy(BLOCK, *keys).agg(
        F.count(F.lit(1)).alias("_t_cnt"),
        *[F.sum(f"_v_{n_}").alias(f"_t_{n_}") for n_ in sums],
        *[F.min(f"_v_{n_}").alias(f"_t_{n_}") for n_ in mins],
        *[F.max(f"_v_{n_}").alias(f"_t_{n_}") for n_ in maxes],
        *edge,
    )
    by_block = Window.partitionBy(*keys).orderBy(BLOCK)
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    neighbours = []
    if prevs:
        neighbours += [F.lag("_t_last").over(by_block).alias("_o_last"), F.lag(BLOCK).over(by_block).alias("_o_pblk")]
    if nexts:
        neighbours += [F.lead("_t_first").over(by_block).alias("_o_first"), F.lead(BLOCK).over(by_block).alias("_o_nblk")]
    offsets = totals.select(
        F.col(BLOCK).alias("_o_blk"),
        *[F.col(k).alias(f"_o_k_{i}") for i, k in enumerate(keys)],
        F.col("_t_cnt").alias("_o_own_cnt"),
        F.coalesce(F.sum("_t_cnt").over(before), F.lit(0)).alias("_o_cnt"),
        *[F.sum(f"_t_{n_}").over(before).alias(f"_o_{n_}") for n_ in sums],
        *[F.min(f"_t_{n_}").over(before).alias(f"_o_{n_}") for n_ in mins],
        *[F.max(f"_t_{n_}").over(before).alias(f"_o_{n_}") for n_ in maxes],
        *neighbours,
    )
    cond = [F.col(BLOCK) == F.col("_o_blk")] + [F.col(k) == F.col(f"_o_k_{i}") for i, k in enumerate(keys)]
    joined = local.join(offsets, on=cond, how="inner")

    outputs = [F.col(c) for c in df.columns if not (reuse_block and c == BLOCK and not keep_block)]
    if keep_block and not reuse_block:
        outputs.append(F.col(BLOCK))
    outputs.append((F.col("_lpos") + F.col("_o_cnt")).alias(pos))
    for name in sums:
        o, l_ = F.col(f"_o_{name}"), F.col(f"_l_{name}")
        outputs.append(F.coalesce(o + l_, l_, o).alias(name))
    for name in mins:
        outputs.append(F.least(F.col(f"_o_{name}"), F.col(f"_l_{name}")).alias(name))
    for name in maxes:
        outputs.append(F.greatest(F.col(f"_o_{name}"), F.col(f"_l_{name}")).alias(name))
    last_in_slice = F.col("_lpos") == F.col("_o_own_cnt")
    first_in_slice = F.col("_lpos") == 1
    for c in nexts:
        outputs.append(F.when(last_in_slice, F.col(f"_o_first.{c}")).otherwise(F.col(f"_ln_{c}")).alias(f"next_{c}"))
    if nexts:
        outputs.append((~last_in_slice | F.col("_o_nblk").isNotNull()).alias("has_next"))
    for c in prevs:
        outputs.append(F.when(first_in_slice, F.col(f"_o_last.{c}")).otherwise(F.col(f"_lp_{c}")).alias(f"prev_{c}"))
    if prevs:
        outputs.append((~first_in_slice | F.col("_o_pblk").isNotNull()).alias("has_prev"))
    return joined.select(*outputs)


def neighbour(
    numbered: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    *,
    step: int = 1,
    pos: str = "pos",
    prefix: str = "next_",
    source: DataFrame | None = None,
) -> DataFrame:
    """Attach columns of the row ``step`` positions later (negative: earlier) of the same key.

    An equi-join on ``(key, pos)``: unlike ``lead``/``lag`` over a key window it
    spreads one hot key over all partitions. Rows without such a neighbour get nulls.
    ``source`` holds the numbered rows to look up (default: ``numbered`` itself), so
    a filtered subset can be matched against all rows.
    """
    other = (source if source is not None else numbered).select(
        *[F.col(k).alias(f"_n_k_{i}") for i, k in enumerate(keys)],
        (F.col(pos) - F.lit(step)).alias("_n_pos"),
        *[F.col(c).alias(f"{prefix}{c}") for c in cols],
    )
    cond = [F.col(pos) == F.col("_n_pos")] + [F.col(k) == F.col(f"_n_k_{i}") for i, k in enumerate(keys)]
    out = numbered.join(other, on=cond, how="left")
    return out.drop("_n_pos", *[f"_n_k_{i}" for i in range(len(keys))])
