"""``key,millis`` lines: parsing, lateness against a watermark in order of arrival, and joined times per window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.sequence import keyed_scan

# Times are compared as decimals: close to the ends of their range, integers would overflow.
_WIDE = "decimal(20,0)"
_LAST_MS = (1 << 63) // 1000 - 1  # of a timestamp


def parse_ticks(lines: DataFrame) -> DataFrame:
    """``lines`` with ``key``, ``t_text`` and ``t`` (epoch ms), or the ``reason`` why there are none.

    Fields after the second are ignored. The first reason that applies counts: ``fields`` (fewer
    than two), ``key`` (empty) or ``time`` (no integer of 64 bits).
    """
    parts = F.split(F.col("line"), ",")
    key, t_text = F.trim(F.get(parts, 0)), F.trim(F.get(parts, 1))
    t = F.when(t_text.rlike(r"^-?[0-9]+\z"), t_text.try_cast("long"))
    reason = F.when(F.coalesce(F.size(parts), F.lit(0)) < 2, "fields").when(key == "", "key").when(t.isNull(), "time")
    found = lines.withColumns({"reason": reason, "key": key, "t_text": t_text, "t": t})
    return found.withColumns({c: F.when(F.col("reason").isNull(), F.col(c)) for c in ("key", "t_text", "t")})


def judged_ticks(lines: DataFrame, delay_ms: int, size_ms: int, highest: int | None = None) -> DataFrame:
    """Every line of ``lines`` (arrival_seq, line) with its window, or with the ``reason`` why none takes it.

    The watermark before a line is the highest time of earlier valid lines, late ones included, less
    ``delay_ms``; ``highest`` is that of lines before these. A line is ``late`` once it has reached
    the last millisecond of the line's window. The running maximum over the order of arrival is a
    scan in blocks (``keyed_scan``), so no task reads all lines.
    """
    parsed = parse_ticks(lines)
    scanned = keyed_scan(
        parsed.where("reason is null"), [], [F.col("arrival_seq")], maxes={"before": F.col("t")}, inclusive=False, ties=False
    )
    t = F.col("t").cast(_WIDE)
    window = t - F.pmod(t, F.lit(size_ms).cast(_WIDE))
    before = F.greatest(F.col("before"), F.lit(highest).cast("long")).cast(_WIDE)
    late = F.when(before - delay_ms >= window + size_ms - 1, "late")
    columns = ["arrival_seq", "line", "key", "t_text", "t"]
    valid = scanned.select(*columns, window.cast(_WIDE).alias("window_ms"), late.alias("reason"))
    return valid.unionByName(parsed.where("reason is not null").select(*columns, F.lit(None).cast(_WIDE).alias("window_ms"), "reason"))


def joined_times(kept: DataFrame) -> DataFrame:
    """Per key and window, the times of its lines in order of arrival, joined by ``-``.

    A window beyond the range of timestamps has a null start.
    """
    times = F.transform(F.array_sort(F.collect_list(F.struct("arrival_seq", "t_text"))), lambda x: x["t_text"])
    start = F.when(F.abs("window_ms") < _LAST_MS, F.col("window_ms").cast("long"))
    return kept.groupBy("key", "window_ms").agg(F.array_join(times, "-").alias("vals")).select("key", F.timestamp_millis(start).alias("window_start"), "vals")


def tick_windows(lines: DataFrame, delay_ms: int = 3000, size_ms: int = 5000) -> DataFrame:
    """The windows of a whole table of lines (arrival_seq, line)."""
    return joined_times(judged_ticks(lines, delay_ms, size_ms).where("reason is null"))
