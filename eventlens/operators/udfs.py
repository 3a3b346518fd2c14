"""Running user-supplied Python functions on Spark, through Arrow batches.

- ``udf_scalar``: a row function with one-time setup per task (iterator pandas UDF);
- ``udf_table``: zero or more output rows per input row (``mapInPandas``);
- ``udf_aggregate``: a mergeable accumulator (create / add / merge / result), folded
  per task before the shuffle and merged per key after it, so a hot key sends one
  accumulator per task over the network, not its rows;
- ``udf_window``: a function that sees all rows of one key and time window at once.

Python only runs the user's code; grouping, shuffles and joins stay in Spark.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.columns import col, floor_ms


def udf_scalar(
    df: DataFrame,
    column: str | Column,
    output: str,
    make_fn: Callable[[], Callable[[Any], Any]],
    return_type: T.DataType,
) -> DataFrame:
    """Add ``output`` = ``fn(value)`` for every row; ``make_fn()`` runs once per task (setup)."""

    @F.pandas_udf(return_type)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = make_fn()
        for s in batches:
            yield s.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else fn(v))

    return df.withColumn(output, apply(col(column)))


def udf_table(
    df: DataFrame,
    fn: Callable[[dict], Iterable[tuple]],
    schema: T.StructType,
) -> DataFrame:
    """Rows produced by ``fn(row_as_dict)``, which yields zero or more tuples per input row."""
    names = schema.fieldNames()

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [t for rec in pdf.to_dict("records") for t in fn(rec)]
            yield pd.DataFrame.from_records(out, columns=names)

    return df.mapInPandas(apply, schema=schema)


def udf_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    create: Callable[[], Any],
    add: Callable[[Any, dict], Any],
    merge: Callable[[Any, Any], Any],
    result: Callable[[Any], tuple],
    result_schema: T.StructType,
) -> DataFrame:
    """Fold rows per key with a mergeable accumulator.

    Phase 1 (per task, no shuffle): fold each key's rows of the task into one accumulator.
    Phase 2 (after a shuffle on the key): merge the accumulators and emit ``result``.
    ``result_schema`` lists the key columns first, then the fields ``result`` returns.
    """
    keys = list(keys)
    partial_schema = T.StructType(
        [*[df.schema[k] for k in keys], T.StructField("_acc", T.BinaryType())]
    )

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                k = tuple(rec[c] for c in keys)
                acc = accs[k] if k in accs else create()
                accs[k] = add(acc, {c: rec[c] for c in value_cols})
        rows = [(*k, pickle.dumps(a)) for k, a in accs.items()]
        yield pd.DataFrame.from_records(rows, columns=[*keys, "_acc"])

    partials = df.select(*keys, *value_cols).mapInPandas(fold, schema=partial_schema)

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for blob in pdf["_acc"]:
            part = pickle.loads(blob)
            acc = part if acc is None else merge(acc, part)
        k = [pdf[c].iloc[0] for c in keys]
        return pd.DataFrame.from_records([(*k, *result(acc))], columns=result_schema.fieldNames())

    return partials.groupBy(*keys).applyInPandas(combine, schema=result_schema)


def udf_window(
    df: DataFrame,
    keys: Sequence[str],
    ts_ms: str | Column,
    size_ms: int,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType,
) -> DataFrame:
    """Call ``fn`` once per key and tumbling window with all of that window's rows.

    ``fn`` receives the rows plus ``window_start_ms`` and returns rows of ``schema``.
    Rows are hash-partitioned by (key, window) and sorted, then each task streams
    through its windows one after another, so many small windows cost one Python
    call each without a per-group task overhead, and only one window is held in
    memory at a time. A very busy key-window is still handled by one call, as a
    whole-window function requires.
    """
    group_cols = [*keys, "window_start_ms"]
    windowed = df.withColumn("window_start_ms", floor_ms(ts_ms, size_ms))
    # A fixed partition count: adaptive execution would otherwise merge small shuffle
    # partitions and run all the Python work in a few tasks.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = windowed.repartition(parts, *[F.col(c) for c in group_cols]).sortWithinPartitions(*group_cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Pieces of the window that the last batch ended in; they are joined once, when it is complete.
        pieces: list[pd.DataFrame] = []
        current: tuple = ()
        for pdf in batches:
            outs = []
            for _, rows in pdf.groupby(group_cols, sort=False, dropna=False):
                key = tuple(None if pd.isna(v) else v for v in rows[group_cols].iloc[0])
                if pieces and key != current:
                    outs.append(fn(pd.concat(pieces, ignore_index=True)))
                    pieces = []
                pieces.append(rows)
                current = key
            if outs:
                # One Arrow batch per input batch, not one per window.
                yield pd.concat(outs, ignore_index=True)
        if pieces:
            yield fn(pd.concat(pieces, ignore_index=True))

    return ordered.mapInPandas(run, schema=schema)
