"""Similarity join of documents on runs of five words, by chosen paths.

Each text is the set of its five-word shingles; a text of fewer words, but not
none, is one shingle. Two documents are linked when the Jaccard similarity of
their sets reaches ``threshold``. Documents that links connect form a class.

The join splits sets recursively. In each run a node of the tree keeps the sets
that hold a shingle sampled for it, so similar sets fall into the same node with
a known chance and unrelated ones rarely meet. A node of up to ``BUCKET`` sets is
compared by brute force; a larger one is split once more on further shingles, and
what is still larger then is compared in blocks, by several tasks. Runs repeat
until a pair at the threshold is met with the chance ``recall``. Equal sets are
one set from the start. A pair that shares several nodes is compared in the first
of them only: by a 128-byte sketch at first, then by the whole sets.

Rules for odd input: texts without words (null, empty, punctuation) have no
links and are their own class; a null document id is kept and gives its class a
null id only if no other document is in it; rows that repeat an id and text are
copies; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrow_text import gather, mix, shingles, text_bytes, text_slices, words
from eventlens.operators.joins import broadcast_if_small
from eventlens.session import run_folder

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
SAMPLED = 2.0
BUCKET = 256
BLOCK = 2048
SKETCH = 128
SKETCH_MARGIN = 0.16
PAIRS_AT_ONCE = 200_000
BROADCAST_IDS = 4_000_000


def runs_needed(threshold: float, recall: float) -> int:
    """Runs after which two sets at the threshold have met in a twice split node with the chance ``recall``."""
    shared = SAMPLED / threshold * 2 * threshold / (1 + threshold)
    met = 1 - math.exp(-shared * (1 - math.exp(-shared)))
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest document id of its class, ``n_links`` the number of
    different texts it is linked to, ``n_copies`` the number of other rows with the same set.
    """
    folder = run_folder(docs.sparkSession, "similar_documents")
    docs = docs.select("doc_id", "text")
    described = _kept(docs.mapInArrow(_describer(threshold, runs_needed(threshold, recall)), DESCRIBED), f"{folder}/described")
    sets = described.where("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("rows"), F.first(F.struct("n", "sketch", "nodes")).alias("one")
    )
    sets = _kept(sets.select("set_id", "doc_id", "rows", "one.*"), f"{folder}/sets")
    close = _kept(_close_members(sets, threshold), f"{folder}/close")
    links = _kept(_links(docs, sets, close, threshold), f"{folder}/links")
    labels = components(links.where("label < set_id").select("set_id", "label").distinct(), f"{folder}/components")
    n_links = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    classed = (
        sets.select("set_id", "doc_id", "rows")
        .join(labels, "set_id", "left")
        .join(n_links, "set_id", "left")
        .withColumn("label", F.coalesce("label", "set_id"))
    )
    first = classed.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    classed = _kept(classed.join(first, "label").select("set_id", "class_id", "rows", "n_links"), f"{folder}/classes")
    return described.select("doc_id", "set_id", "n").join(classed, "set_id", "left").select(
        "doc_id",
        F.when(F.col("n") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("rows") - 1, F.lit(0)).alias("n_copies"),
    )


def _kept(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


DESCRIBED = "doc_id long, set_id long, n int, sketch binary, nodes array<struct<node:long,children:array<long>>>"


def _shingle_sets(some: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row and 48-bit shingle of every row's set, sorted; equal ones once."""
    _, _, row, word = words(*text_bytes(some.column("text")))
    row, code = shingles(row, word, SHINGLE_WORDS)
    both = np.sort((row.astype(np.uint64) << np.uint64(48)) | (code >> np.uint64(16)))
    both = both[np.r_[True, both[1:] != both[:-1]]] if len(both) else both
    return (both >> np.uint64(48)).astype(np.int64), both & np.uint64((1 << 48) - 1)


def _set_ids(row: np.ndarray, code: np.ndarray, n: int) -> np.ndarray:
    sums = np.r_[np.uint64(0), np.cumsum(mix(code + np.uint64(77)))]
    ends = np.searchsorted(row, np.arange(n + 1))
    return mix(sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from text_slices(batch, "text")


def _describer(threshold: float, runs: int):
    """Set id, size, sketch and sampled tree nodes of each document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _slices(batches):
            n = some.num_rows
            row, code = _shingle_sets(some)
            size = np.bincount(row, minlength=n)
            begin = np.cumsum(size) - size
            bin_of = (code >> np.uint64(41)).astype(np.int64)
            lowest = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (bin_of[1:] != bin_of[:-1])]) if len(row) else []
            sketch = np.zeros((n, SKETCH), np.uint8)
            sketch[row[lowest], bin_of[lowest]] = 1 + mix(code[lowest]) % np.uint64(255)
            chance = np.minimum(SAMPLED / threshold / np.maximum(size, 1), 1) * (2.0**64 - 2**12)
            limit = chance.astype(np.uint64)
            found: list[list[tuple[int, list[int]]]] = [[] for _ in range(n)]
            for run in range(runs):
                picked = np.flatnonzero(mix(code ^ np.uint64((run + 1) << 49)) <= limit[row])
                node = mix(code[picked] * np.uint64(2 * runs + 1) + np.uint64(run))
                at = row[picked]
                inner = gather(begin[at], size[at])
                parent = np.repeat(np.arange(len(picked)), size[at])
                child = mix(code[inner] ^ node[parent])
                below = (child <= limit[at][parent]) & (code[inner] != code[picked][parent])
                ends = np.searchsorted(parent[below], np.arange(len(picked) + 1)).tolist()
                child = mix(child[below]).view(np.int64).tolist()
                for k, (r, x) in enumerate(zip(at.tolist(), node.view(np.int64).tolist(), strict=True)):
                    found[r].append((x, child[ends[k] : ends[k + 1]]))
            flat = [x for of_row in found for x in of_row]
            nodes = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                pa.StructArray.from_arrays(
                    [pa.array([x for x, _ in flat], pa.int64()), pa.array([c for _, c in flat], pa.list_(pa.int64()))],
                    ["node", "children"],
                ),
            )
            yield pa.RecordBatch.from_arrays(
                [
                    some.column("doc_id").cast(pa.int64()),
                    pa.array(_set_ids(row, code, n)),
                    pa.array(size.astype(np.int32)),
                    pa.array([s.tobytes() for s in sketch], pa.binary()),
                    nodes,
                ],
                ["doc_id", "set_id", "n", "sketch", "nodes"],
            )

    return describe


def _shared(members: DataFrame) -> DataFrame:
    """Members of nodes with more than one set, with the number of sets."""
    sizes = members.groupBy("node").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    return members.join(sizes, "node")


def _close_members(sets: DataFrame, threshold: float) -> DataFrame:
    """Members of compared groups that have a partner there which their sketches don't rule out."""
    tops = _shared(sets.select("set_id", F.explode("nodes").alias("x")).select("set_id", "x.*"))
    below = tops.where(F.col("sets") > BUCKET).select("set_id", F.explode("children").alias("node"))
    members = tops.where(F.col("sets") <= BUCKET).select("node", "set_id", "sets").unionByName(_shared(below.distinct()))
    members = _kept(members.select("node", "set_id", "sets"), run_folder(sets.sparkSession, "similar_documents/members"))
    own = members.groupBy("set_id").agg(F.sort_array(F.collect_set("node")).alias("own"))
    blocks = F.ceil(F.col("sets") / BLOCK).cast("int")
    pieces = (
        members.withColumn("block", F.pmod(F.xxhash64("set_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "node",
            "set_id",
            "block",
            (F.least("block", "other") * F.lit(1 << 20).cast("long") + F.greatest("block", "other")).alias("piece"),
        )
    )
    rows = pieces.join(own.join(sets.select("set_id", "n", "sketch"), "set_id"), "set_id")
    return _by_piece(rows).mapInArrow(_closeness(threshold), rows.schema)


def _by_piece(rows: DataFrame) -> DataFrame:
    return rows.repartition("node", "piece").sortWithinPartitions("node", "piece")


def _whole_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that never part the rows of a piece."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        node, piece = (batch.column(c).to_numpy() for c in ("node", "piece"))
        changes = np.flatnonzero((node[1:] != node[:-1]) | (piece[1:] != piece[:-1])) + 1
        if rest and (rest[-1].column("node")[-1], rest[-1].column("piece")[-1]) != (batch.column("node")[0], batch.column("piece")[0]):
            changes = np.r_[0, changes]
        if len(changes):
            cut = int(changes[-1])
            yield _joined([*rest, batch.slice(0, cut)])
            rest = [batch.slice(cut)]
        else:
            rest.append(batch)
    if rest:
        yield _joined(rest)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if len(parts) > 1 else parts[0]


def _close_pairs(rows: pa.RecordBatch, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a piece that meet here first and whose sizes and sketches allow the threshold."""
    node, piece, block = (rows.column(c).to_numpy() for c in ("node", "piece", "block"))
    n = rows.column("n").to_numpy()
    sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
    own = rows.column("own")
    owned, ends = own.values.to_numpy(), own.offsets.to_numpy()
    length = np.diff(ends)
    firsts = np.full((len(node), 4), np.iinfo(np.int64).max)
    for k in range(4):
        has = length > k
        firsts[has, k] = owned[ends[:-1][has] + k]
    names, local = np.unique(owned[ends[0] : ends[-1]], return_inverse=True)
    codes = np.sort(np.repeat(np.arange(len(node)), length) * len(names) + local)
    change = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (piece[1:] != piece[:-1])])
    end = np.repeat(np.r_[change[1:], len(node)], np.diff(np.r_[change, len(node)]))
    count = end - np.arange(len(node)) - 1
    total = np.r_[0, np.cumsum(count)]
    low = 0
    while low < len(node):
        high = max(low + 1, int(np.searchsorted(total, total[low] + PAIRS_AT_ONCE, side="right")) - 1)
        a = np.repeat(np.arange(low, high), count[low:high])
        b = gather(np.arange(low, high) + 1, count[low:high])
        low = high
        fits = np.minimum(n[a], n[b]) >= threshold * np.maximum(n[a], n[b])
        fits &= (piece[a] >> 20 == piece[a] & ((1 << 20) - 1)) | (block[a] != block[b])
        a, b = a[fits], b[fits]
        for k in range(4):
            for j in range(4):
                later = (firsts[a, k] != firsts[b, j]) | (firsts[a, k] >= node[a])
                a, b = a[later], b[later]
        x, y = sketch[a], sketch[b]
        same = ((x == y) & (x > 0)).sum(axis=1)
        filled = SKETCH - ((x | y) == 0).sum(axis=1)
        fits = same >= (threshold - SKETCH_MARGIN) * filled - 2 * (filled < SKETCH)
        a, b = a[fits], b[fits]
        if not len(a):
            continue
        at = gather(ends[a] - ends[0], length[a])
        pair = np.repeat(np.arange(len(a)), length[a])
        early = names[local[at]] < node[a][pair]
        wanted = b[pair[early]] * len(names) + local[at][early]
        hit = codes[np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)] == wanted
        met = np.zeros(len(a), bool)
        met[pair[early][hit]] = True
        if not met.all():
            yield a[~met], b[~met]


def _closeness(threshold: float):
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_pieces(batches):
            kept = np.zeros(rows.num_rows, bool)
            for a, b in _close_pairs(rows, threshold):
                kept[a] = kept[b] = True
            if kept.any():
                yield rows.filter(pa.array(kept))

    return close


def _links(docs: DataFrame, sets: DataFrame, close: DataFrame, threshold: float) -> DataFrame:
    """For each compared set and piece: its links there and the smallest set id they lead to."""
    needed = close.select("set_id").distinct().join(sets.select("set_id", "doc_id"), "set_id").select("doc_id", F.col("set_id").alias("wanted"))
    ids = needed.select("doc_id").distinct()
    ids = broadcast_if_small(ids, BROADCAST_IDS)
    texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")
    whole = texts.mapInArrow(_whole_sets, "set_id long, shingles array<long>").groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    return _by_piece(close.join(whole, "set_id")).mapInArrow(_verifier(threshold), "set_id long, n_links long, label long")


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for some in _slices(batches):
        row, code = _shingle_sets(some)
        ends = np.searchsorted(row, np.arange(some.num_rows + 1)).astype(np.int32)
        sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(code.view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(_set_ids(row, code, some.num_rows)), sets], ["set_id", "shingles"])


def _verifier(threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_pieces(batches):
            set_id = rows.column("set_id").to_numpy()
            n = rows.column("n").to_numpy().astype(np.int64)
            shingle = rows.column("shingles")
            _, number = np.unique(shingle.flatten().to_numpy(), return_inverse=True)
            begin = np.cumsum(n) - n
            links = np.zeros(len(set_id), np.int64)
            left, right = [], []
            for a, b in _close_pairs(rows, threshold):
                for low in range(0, len(a), 2000):
                    x, y = a[low : low + 2000], b[low : low + 2000]
                    pair = np.r_[np.repeat(np.arange(len(x)), n[x]), np.repeat(np.arange(len(y)), n[y])]
                    both = np.sort(pair * (int(number.max()) + 1) + number[np.r_[gather(begin[x], n[x]), gather(begin[y], n[y])]])
                    twice = both[1:][both[1:] == both[:-1]] // (int(number.max()) + 1)
                    common = np.bincount(twice, minlength=len(x))
                    linked = common >= threshold * (n[x] + n[y] - common) - 1e-9
                    left.append(x[linked])
                    right.append(y[linked])
            if not left:
                continue
            x, y = np.concatenate(left), np.concatenate(right)
            links = np.bincount(x, minlength=len(links)) + np.bincount(y, minlength=len(links))
            label = _local_labels(set_id, x, y)
            on = links > 0
            if on.any():
                yield pa.RecordBatch.from_arrays([pa.array(set_id[on]), pa.array(links[on]), pa.array(label[on])], ["set_id", "n_links", "label"])

    return verify


def _local_labels(set_id: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest set id that each row reaches over the pairs."""
    label = set_id.copy()
    while len(x):
        least = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        if (new == label).all():
            break
        label = new
    return label


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``set_id`` and ``label``, the smallest id of its component, for edges from a larger to a smaller id.

    Each round links the larger neighbours of a row to its smallest neighbour, then
    all smaller ones; rounds halve the distances, and end when every row points to
    the smallest id directly.
    """
    edges = edges.select(F.col("set_id").alias("u"), F.col("label").alias("v"))
    for k in range(64):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _relinked(both, both, F.col("v") > F.col("u"))
        edges = _relinked(edges, edges, F.lit(True))
        edges = _kept(edges.distinct(), f"{folder}/{k}")
        inner = edges.select(F.col("v").alias("u")).distinct().join(edges, "u", "left_semi")
        repeated = edges.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        if inner.isEmpty() and repeated.isEmpty():
            break
    else:
        raise RuntimeError("components are still open after 64 rounds")
    return edges.select(F.col("u").alias("set_id"), F.col("v").alias("label"))


def _relinked(edges: DataFrame, of: DataFrame, chosen: Column) -> DataFrame:
    """Chosen neighbours ``v`` of each ``u`` point to the smallest of ``u`` and its neighbours, and so does ``u``."""
    least = of.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = edges.where(chosen).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).where("v < u").distinct()
