"""Log sinks: one log line per row, written by the executors that hold the rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOGGER = "eventlens.alerts"


def task_logger(name: str, level: int = logging.INFO) -> logging.Logger:
    """A logger that writes ``level`` and above from inside a task: to its own or inherited handlers,
    or to the standard error of the executor's Python worker where there are none."""
    log = logging.getLogger(name)
    if not log.isEnabledFor(level):
        log.setLevel(level)
    if not log.hasHandlers():
        handler = logging.StreamHandler()
        handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(name)s %(message)s"))
        log.addHandler(handler)
    return log


def log_rows(df: DataFrame, label: str, logger: str = LOGGER, level: int = logging.INFO) -> None:
    """Write one ``label: row`` line per row to the Python logger on the executors."""

    def write(rows) -> None:
        log = task_logger(logger, level)
        for row in rows:
            log.log(level, "%s: %s", label, row[0])

    # Rows become one JSON string each in the JVM; Python only hands strings to the logger.
    df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]))).foreachPartition(write)


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows on the driver (a bounded look, never the whole result)."""
    df.show(n, truncate=False)
