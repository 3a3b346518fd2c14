"""Merkle manifest of a table: one digest for all rows, and for each row the proof that it belongs to it.

Rows are leaves of one tree for each group (here: language), in order of their ids. While
a tree has several nodes, every ``FANOUT`` consecutive ones become the digest of theirs.
What remains of each group is again a leaf of the tree above, which ends in the root.

Every node is labelled by the interval of leaf ranks that it covers. On one level all
intervals have the same width, so the start of a node's interval, cut to the width of the
next level, is the bucket in which the interval that contains it lies: one equality join
for each level attaches the parents. A parent keeps the digests of its interval as one
string; the parts before and after a child's own interval are the child's siblings.

Going up, a level has an eighth of the rows of the one below; coming down, the proofs of
the upper levels reach runs of eight leaves rather than single ones.

Rules for odd input: a null value is written ``-`` and differs from an empty text; rows
with equal ids are ordered by their digests, so repeated rows are leaves of their own; a
null group is a group, the first one; other columns are carried along; a table without
rows has no manifest and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.ranks import ranked

FANOUT = 8
_DIGEST = 64  # characters of a SHA-256 digest
_STEP = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value with the number of its bytes, so that no two rows read alike."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(v) for v in values]).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in ``proof``, from the leaf's level to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "").cast("binary"), 256)


def _kept(table: DataFrame, folder: str) -> DataFrame:
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _siblings(digests: Column, child: Column) -> Column:
    """What the parent's digests hold before and after the interval of child number ``child``."""
    at = (child * _DIGEST).cast("int")
    left, right = F.substr(digests, F.lit(1), at), F.substr(digests, at + _DIGEST + 1, F.length(digests))
    return F.array(F.struct(left.alias("left"), right.alias("right")))


def _trees(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Runs of up to ``FANOUT`` leaves with their proof within their tree, and the trees' tops.

    ``leaves``: tree, sort, leaf, row. Runs: tree, members, their digests as one string, whether the
    run is a single leaf and so the whole tree (``alone``), and ``path``. Tops: tree, leaf.
    """
    placed = ranked(leaves, "tree", ["sort", "leaf"], f"{folder}/leaves")
    members = F.sort_array(F.collect_list(F.struct("rank", "leaf", "row")))
    runs = placed.groupBy("tree", F.floor(F.col("rank") / FANOUT).alias("low")).agg(members.alias("members"), F.max("group_size").alias("size"))
    runs = runs.withColumns({"digests": F.array_join("members.leaf", ""), "alone": F.col("size") == 1})
    node = F.when(F.col("alone"), F.col("digests")).otherwise(F.sha2(F.col("digests").cast("binary"), 256))
    levels = [_kept(runs.withColumn("node", node), f"{folder}/level_0")]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    width = FANOUT
    # ``low`` counts the intervals of a level. A node that covers its whole tree is the tree's top.
    while width < largest:
        below = levels[-1].where(F.col("size") > width)
        digests = F.array_join(F.sort_array(F.collect_list(F.struct("low", "node")))["node"], "")
        above = below.groupBy("tree", F.floor(F.col("low") / FANOUT).alias("low")).agg(digests.alias("digests"), F.max("size").alias("size"))
        levels.append(_kept(above.withColumn("node", F.sha2(F.col("digests").cast("binary"), 256)), f"{folder}/level_{len(levels)}"))
        width *= FANOUT
    tops, paths = None, None
    for k in reversed(range(len(levels))):
        nodes = levels[k]
        top = nodes.where(F.col("size") <= FANOUT ** (k + 1)).select("tree", F.col("node").alias("leaf"))
        tops = top if tops is None else tops.unionByName(top)
        if paths is None:
            paths = nodes.withColumn("path", F.array().cast(_STEP))
        else:
            above = paths.select(*[F.col(c).alias(f"above_{c}") for c in ("tree", "low", "digests", "path")])
            contained = (F.floor(F.col("low") / FANOUT) == F.col("above_low")) & F.col("tree").eqNullSafe(F.col("above_tree"))
            path = F.concat(_siblings(F.col("above_digests"), F.col("low") % FANOUT), F.col("above_path"))
            paths = nodes.join(above, contained, "left").select(*nodes.columns, F.coalesce(path, F.array().cast(_STEP)).alias("path"))
        if k:
            paths = _kept(paths.select("tree", "low", "digests", "path"), f"{folder}/paths_{k}")
    return paths, tops


def _opened(runs: DataFrame, *more: str) -> DataFrame:
    """One row for each leaf, with its proof and the columns ``more`` of its run."""
    each = runs.select("tree", "digests", "alone", "path", *more, F.posexplode("members").alias("at", "member"))
    proof = F.when(F.col("alone"), F.col("path")).otherwise(F.concat(_siblings(F.col("digests"), F.col("at")), F.col("path")))
    return each.select("tree", "member.row", "member.leaf", *more, proof.alias("proof"))


def manifest(leaves: DataFrame, group: str, order: str, folder: str) -> DataFrame:
    """``leaves`` with ``subroot`` (of the group), ``root`` and ``proof``, the siblings on the way from leaf to root.

    ``leaves`` has the columns named by ``group`` and ``order``, the digest ``leaf``, and others to carry.
    ``folder`` is a new one that all executors share; it keeps the levels of the tree.
    """
    rows = leaves.select(F.col(group).alias("tree"), F.col(order).alias("sort"), "leaf", F.struct(*leaves.columns).alias("row"))
    runs, tops = _trees(rows, f"{folder}/rows")
    tops = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("sort"), "leaf", F.struct(F.col("tree").alias("name")).alias("row"))
    upper, top = _trees(_kept(tops, f"{folder}/tops"), f"{folder}/groups")
    root = top.first()
    groups = _opened(upper).select(F.col("row.name").alias("name"), F.col("leaf").alias("subroot"), F.col("proof").alias("upper"))
    found = runs.join(_kept(groups, f"{folder}/subroots"), F.col("tree").eqNullSafe(F.col("name")))
    each = _opened(found.withColumn("path", F.concat("path", "upper")), "subroot")
    return each.select("row.*", "subroot", F.lit(root.leaf if root else None).cast("string").alias("root"), "proof")
