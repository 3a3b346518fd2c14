"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Each vector is padded with zeros to a few times its dimensions, rotated by a fixed
random rotation and stored as the signs of its coordinates, with two correction
scalars: its length and how well the signs align with it. The packed bits estimate
an inner product without bias, and the scalars bound its error. The candidates with
the best estimates are scored on the original vectors first; of the others, only
those whose upper bound reaches the k-th best of these scores are reranked.

Queries and candidates are dealt into blocks of bounded size, and each pair of
blocks is one group of work that returns the best of each query.

Rules for odd input: null ids, and vectors that are null, all zero, not of the
commonest length or hold null or non-finite components, take no part; of rows
that repeat an id the smallest vector counts; ties go to the smaller id; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 8192
BITS_PER_DIMENSION = 4
BOUND = 3.5
QUERIES_AT_ONCE = 256
FIRST_RERANKED = 4  # times k
RERANKED_AT_ONCE = 20_000
INDEX = "vec_id long, vector array<float>, bits binary, length double, align double"


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random rotation of ``size`` dimensions, padded to the bits of a code; the same for a seed."""
    bits = size * BITS_PER_DIMENSION
    q, r = np.linalg.qr(np.random.RandomState(seed).standard_normal((bits, size)))
    return (q * np.sign(np.diag(r))).T


def index_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row of codes and correction scalars for each usable vector."""
    finite = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = (
        vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        .where(finite & F.exists("vector", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for batch in batches:
            rows = _matrix(batch.column("vector"), size)
            length = np.linalg.norm(rows, axis=1)
            turned = rows @ turn
            align = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]) / np.maximum(length, 1e-300)
            bits = [b.tobytes() for b in np.packbits(turned > 0, axis=1)]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("vec_id", "vector")), pa.array(bits, pa.binary()), pa.array(length), pa.array(align)],
                ["vec_id", "vector", "bits", "length", "align"],
            )

    return usable.where(F.size("vector") == size).mapInArrow(encode, INDEX)


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def nearest(index: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of each indexed vector that ``is_query`` picks."""
    counts = index.agg(F.count(F.lit(1)).alias("all"), F.count_if(is_query).alias("queries")).first()
    query_blocks, blocks = 1 + counts["queries"] // QUERY_BLOCK, 1 + counts["all"] // CANDIDATE_BLOCK

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
        )

    queries = dealt(index.where(is_query).select("vec_id", "vector"), "query_block", query_blocks, "block", blocks)
    candidates = dealt(index, "block", blocks, "query_block", query_blocks)

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        return _search(asked, stored, k)

    found = (
        queries.groupBy("query_block", "block")
        .cogroup(candidates.groupBy("query_block", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(asked: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not asked.num_rows or not stored.num_rows:
        return schema.empty_table()
    size = len(asked.column("vector")[0])
    queries, rows = _matrix(asked.column("vector"), size), _matrix(stored.column("vector"), size)
    query_id, vec_id = asked.column("vec_id").to_numpy(), stored.column("vec_id").to_numpy()
    length, align = stored.column("length").to_numpy(), stored.column("align").to_numpy()
    # Estimates are in units of both lengths, so that no length overflows single precision.
    asked_length, longest = np.linalg.norm(queries, axis=1), length.max()
    turned = (queries / asked_length[:, None] @ rotation(size)).astype(np.float32)
    length = length / longest
    bits = turned.shape[1]
    packed = np.frombuffer(b"".join(stored.column("bits").to_pylist()), np.uint8).reshape(len(rows), -1)
    signs = np.unpackbits(packed, axis=1, count=bits).astype(np.float32) * 2 - 1
    signs *= (length / align / np.sqrt(bits)).astype(np.float32)[:, None]
    slack = (length * np.sqrt(np.maximum(1 - align**2, 0)) / align * BOUND / np.sqrt(max(bits - 1, 1))).astype(np.float32)
    at = {v: i for i, v in enumerate(vec_id.tolist())}
    own = np.array([at.get(v, -1) for v in query_id.tolist()])

    def score(q: np.ndarray, c: np.ndarray) -> np.ndarray:
        parts = [slice(a, a + RERANKED_AT_ONCE) for a in range(0, len(q), RERANKED_AT_ONCE)]
        return np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", queries[q[p]], rows[c[p]]) for p in parts)])

    out = []
    for low in range(0, len(queries), QUERIES_AT_ONCE):
        some = np.arange(low, min(low + QUERIES_AT_ONCE, len(queries)))
        upper = turned[some] @ signs.T
        here = np.flatnonzero(own[some] >= 0)
        upper[here, own[some[here]]] = -np.inf
        floor = np.full(len(some), -np.inf)
        if len(rows) > (n := FIRST_RERANKED * k):
            best = np.argpartition(upper, len(rows) - n, axis=1)[:, len(rows) - n :]
            first = score(np.repeat(some, n), best.ravel()).reshape(-1, n)
            first[np.isneginf(np.take_along_axis(upper, best, axis=1))] = -np.inf
            floor = np.partition(first, n - k, axis=1)[:, n - k]
        upper += slack
        least = (floor / asked_length[some] / longest - 1e-5).astype(np.float32)
        q, c = np.nonzero((upper >= least[:, None]) & ~np.isneginf(upper))
        scores = score(some[q], c)
        # The same pair may differ in its last digits between two calls.
        high = scores >= (floor - 1e-9 * np.abs(floor))[q]
        q, c, scores = some[q[high]], c[high], scores[high]
        order = np.lexsort((vec_id[c], -scores, q))
        q, c, scores = q[order], c[order], scores[order]
        kept = np.arange(len(q)) - np.searchsorted(q, q) < k
        out.append(pa.table([query_id[q[kept]], vec_id[c[kept]], scores[kept]], schema=schema))
    return pa.concat_tables(out)
