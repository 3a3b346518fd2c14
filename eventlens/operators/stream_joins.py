"""Equi-joins of two streams (or two tables) with an optional time bound.

Without a bound, a stream-stream inner join keeps every row of both sides in
state forever, so it is only for bounded inputs; with ``within`` both sides get
watermarks and the join condition bounds the time distance, which lets Spark
drop state older than the bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stream_equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    within: str | None = None,
    left_time: str = "left_ts",
    right_time: str = "right_ts",
    delay: str = "1 minute",
) -> DataFrame:
    """Inner many-to-many join on ``on``; with ``within``, only rows at most that far apart in time.

    ``left_time`` / ``right_time`` name the event-time columns of each side (used only with
    ``within``); both sides must not share other column names. Output is append-only.
    """
    if within is None:
        return left.join(right, list(on), "inner")
    lw = left.withWatermark(left_time, delay)
    rw = right.withWatermark(right_time, delay)
    cond = [lw[k] == rw[k] for k in on] + [
        F.col(right_time) >= F.col(left_time) - F.expr(f"INTERVAL {within}"),
        F.col(right_time) <= F.col(left_time) + F.expr(f"INTERVAL {within}"),
    ]
    joined = lw.join(rw, cond, "inner")
    return joined.select(*[lw[k].alias(k) for k in on], *[c for c in joined.columns if c not in on])
