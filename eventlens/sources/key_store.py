"""A lookup store in Parquet files, for tables too large to join or to hold in memory.

``write_key_store`` lays the rows out in key order, in small row groups, and writes a
sparse index beside them: the first and last key of every row group. ``KeyStore``
holds the wanted keys against the index and reads only the row groups that can have
them, so the cost of a lookup follows the keys asked for and not the size of the store.

Rows without a key are left out. Rows that share a key are all returned. An index
entry stands for ``rows_per_group`` rows, so every task can hold the whole index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_GROUP = 10_000


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def write_key_store(df: DataFrame, path: str, key: str, rows_per_group: int = ROWS_PER_GROUP) -> None:
    """Write ``df`` as a store to look up by ``key``; ``path`` must not exist yet."""
    rows = f"{path.rstrip('/')}/rows"
    spark = df.sparkSession
    ordered = df.where(F.col(key).isNotNull()).repartitionByRange(key).sortWithinPartitions(key)
    ordered.write.option("parquet.block.row.count.limit", rows_per_group).parquet(rows)
    files = spark.createDataFrame([(f,) for f in spark.read.schema(df.schema).parquet(rows).inputFiles()], "file string")
    kind = df.schema[key].dataType
    schema = T.StructType([T.StructField("file", T.StringType()), T.StructField("row_group", T.IntegerType()), T.StructField("first", kind), T.StructField("last", kind)])

    def groups(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for pdf in batches:
            for file in pdf["file"]:
                system, inside = _open(file)
                with system.open_input_file(inside) as source:
                    footer = pq.ParquetFile(source).metadata
                column = footer.schema.to_arrow_schema().get_field_index(key)
                stats = [footer.row_group(g).column(column).statistics for g in range(footer.num_row_groups)]
                if any(s is None or not s.has_min_max for s in stats):
                    raise ValueError(f"{file} has no key ranges for {key}")
                if stats:
                    yield pd.DataFrame({"file": [file] * len(stats), "row_group": range(len(stats)), "first": [s.min for s in stats], "last": [s.max for s in stats]})

    files.repartition("file").mapInPandas(groups, schema).coalesce(1).write.parquet(f"{path.rstrip('/')}/index")


class KeyStore:
    """Reads the rows of given keys from a store; the index is read once in each process that needs it."""

    def __init__(self, path: str, key: str, columns: Sequence[str]):
        self.path, self.key, self.columns = path.rstrip("/"), key, list(columns)
        self._index: pd.DataFrame | None = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_index": None}

    def row_groups(self, keys: Sequence) -> dict[str, list[int]]:
        """The row groups that can hold any of ``keys``, by file."""
        if self._index is None:
            system, inside = _open(f"{self.path}/index")
            self._index = pq.read_table(inside, filesystem=system).to_pandas()
        wanted = np.sort(np.asarray(keys))
        index = self._index
        hit = np.searchsorted(wanted, index["first"].to_numpy(), "left") < np.searchsorted(wanted, index["last"].to_numpy(), "right")
        return index[hit].groupby("file")["row_group"].apply(list).to_dict()

    def __call__(self, keys: Sequence) -> pd.DataFrame:
        """The stored rows of ``keys``, with the key and the columns asked for."""
        found = [pd.DataFrame(columns=[self.key, *self.columns])]
        for file, numbers in self.row_groups(keys).items():
            system, inside = _open(file)
            with system.open_input_file(inside) as source:
                table = pq.ParquetFile(source).read_row_groups(numbers, columns=[self.key, *self.columns])
            rows = table.filter(pc.is_in(table[self.key], value_set=pa.array(keys, table.schema.field(self.key).type)))
            if rows.num_rows:
                found.append(rows.to_pandas())
        return pd.concat(found[1:]) if len(found) > 1 else found[0]
