"""Prefix trie of conversations: which beginnings are shared, by how many, and what sharing them saves.

A node is a distinct sequence of first turns. Names and totals follow the recursion of
van Emde Boas: sequences are cut at half their depth, the cut prefix gets a name, and the
upper trie (all first halves) and the lower forests (second halves, one forest for each
name) are treated alike, down to single turns. All pieces of one size are treated at once, so
a conversation of n turns takes log2(n) rounds, and no task ever holds a whole one:

1. halves are joined upwards: the content of 2, 4, 8 ... turns gets a digest;
2. names are handed downwards: a first half starts at the name its piece starts at, a
   second half at the name of the cut prefix, made from that name and the first half's digest;
3. totals are grafted upwards: the totals of each lower forest's first nodes are added to the
   nodes above them in the upper trie. One conversation that has the node, the smallest,
   names those: forests of one depth have different ones, so no node is visited in vain.

Rules for odd input: turns are ordered by number, role and text, nulls first; a null role
or text is empty; rows that repeat a turn are turns of their own; rows without a
conversation id are left out; a conversation without turns counts at the root if it is
listed in ``conversations``; other columns are ignored. Without any conversation there is
no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.ranks import ranked

# At most 2 ** STRETCH_BITS turns of one conversation share a join key when totals are grafted.
STRETCH_BITS = 10
# Ids of one node that are joined to a text before its digest is taken.
IDS_IN_TEXT = 1000
# Parents that have more than one in BUSY_SHARE of all nodes as children go to every task.
BUSY_SHARE = 1000
ROOT = "root"


def _kept(table: DataFrame, folder: str) -> DataFrame:
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _name(*parts: Column) -> Column:
    """128 bits of a digest."""
    return F.substring(F.sha2(F.concat_ws(" ", *parts).cast("binary"), 256), 1, 32)


def _numbered(turns: DataFrame, folder: str) -> DataFrame:
    """Each turn as a digest: conv_id, at (from 0), item, bytes of the text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    item = _name(F.octet_length(role).cast("string"), role, text)
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("said"), item.alias("item"))
    found = ranked(rows, "conv_id", ["said"], folder)
    return found.select("conv_id", F.col("rank").alias("at"), "item", F.octet_length("said.text").cast("long").alias("bytes"), F.col("group_size").alias("n_turns"))


def _named(turns: DataFrame, rounds: int, folder: str) -> DataFrame:
    """``turns`` with the names of the node each turn ends at (``node``) and of the one above it (``above``)."""
    digests = [turns.select("conv_id", "at", F.col("item").alias("digest"))]
    for k in range(1, rounds):
        halves = [F.max(F.when(F.col("at") % 2 == half, F.col("digest"))) for half in (0, 1)]
        pairs = digests[-1].groupBy("conv_id", F.shiftright("at", 1).alias("at")).agg(halves[0].alias("first"), halves[1].alias("second"))
        whole = pairs.where("second is not null").select("conv_id", "at", _name(F.col("first"), F.col("second")).alias("digest"))
        digests.append(_kept(whole, f"{folder}/digests_{k}"))
    pieces = turns.where("at = 0").select("conv_id", "at", "n_turns", F.lit(ROOT).alias("name"))
    for k in reversed(range(rounds)):
        cut = digests[k].select(F.col("conv_id").alias("cut_id"), F.col("at").alias("cut_at"), "digest")
        found = pieces.join(cut, (F.col("conv_id") == F.col("cut_id")) & (F.col("at") * 2 == F.col("cut_at")), "left")
        first = F.struct((F.col("at") * 2).alias("at"), F.col("name"))
        second = F.struct((F.col("at") * 2 + 1).alias("at"), _name(F.col("name"), F.col("digest")).alias("name"))
        halves = found.select("conv_id", "n_turns", F.explode(F.array(first, second)).alias("half"))
        pieces = halves.select("conv_id", "half.at", "n_turns", "half.name").where(F.col("at") * 2**k <= F.col("n_turns"))
    pieces = _kept(pieces, f"{folder}/prefixes")
    # Each turn lies between the name of the prefix before it and that of the prefix it completes.
    above = pieces.select("conv_id", "at", F.col("name").alias("above"))
    node = pieces.select("conv_id", (F.col("at") - 1).alias("at"), F.col("name").alias("node"))
    return turns.join(above, ["conv_id", "at"]).join(node, ["conv_id", "at"])


def _with_parents(nodes: DataFrame, folder: str) -> DataFrame:
    """``nodes`` with ``n_children`` and the ``parent_conv_id`` of those below the first level."""
    children = nodes.groupBy(F.col("above").alias("parent")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, F.col("node") == F.col("parent"), "left").drop("parent").fillna(0, "n_children")
    nodes = _kept(nodes, f"{folder}/nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    # At most BUSY_SHARE parents can have so many of the children; as join keys they would gather in single tasks.
    busy = parents.where(F.col("n_children") * BUSY_SHARE > nodes.count()).drop("n_children")
    marked = nodes.join(F.broadcast(busy), F.col("above") == F.col("parent"), "left").drop("parent")
    open_ = (F.col("parent_conv_id").isNull()) & (F.col("at") > 0)
    rest = marked.where(open_).drop("parent_conv_id").join(parents.drop("n_children"), F.col("above") == F.col("parent")).drop("parent")
    return marked.where(~open_).unionByName(rest)


def _with_totals(nodes: DataFrame, turns: DataFrame, rounds: int, folder: str) -> DataFrame:
    """``nodes`` with ``n_leaves`` and ``saved_tokens`` summed over their subtrees."""
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    nodes = nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": saved})
    for k in range(rounds):
        nodes = _kept(nodes, f"{folder}/totals_{k}")
        # First nodes of the second halves, and the turns of the first halves above them.
        width, key = 2**k, min(k, STRETCH_BITS)
        start = F.shiftright(F.col("at") - width, key)
        tops = nodes.where(F.col("at") % (2 * width) == width).select(
            F.col("conv_id").alias("top_id"), "n_leaves", "saved_tokens", F.explode(F.sequence(start, start + (width >> key) - 1)).alias("stretch")
        )
        above = turns.where(F.shiftright("at", k) % 2 == 0).select("conv_id", "node", F.shiftright("at", key).alias("place"))
        found = above.join(tops, (F.col("conv_id") == F.col("top_id")) & (F.col("place") == F.col("stretch")))
        grafts = found.groupBy(F.col("node").alias("grafted")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        sums = {"n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)), "saved_tokens": F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))}
        nodes = nodes.join(grafts, F.col("node") == F.col("grafted"), "left").withColumns(sums).select(*nodes.columns)
    return _kept(nodes, f"{folder}/totals")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's texts, which arrive in order; only the digest's state is held."""
    node, state = None, None
    for batch in batches:
        done = []
        for name, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name != node:
                if state is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256(text.encode())
            else:
                state.update(f",{text}".encode())
        yield _digest_rows(done)
    if state is not None:
        yield _digest_rows([(node, state.hexdigest())])


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], ["ending", "ends_sha256"])


def _ends(ends: DataFrame, folder: str) -> DataFrame:
    """Digest of the ascending ids of the conversations that end at each node."""
    placed = ranked(ends, "node", ["conv_id"], folder)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    texts = placed.groupBy("node", F.floor(F.col("rank") / IDS_IN_TEXT).alias("part")).agg(ids.alias("ids"))
    return texts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(_digests, "ending string, ends_sha256 string")


def prefix_trie(turns: DataFrame, folder: str, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that starts with the node, ``saved_tokens`` the bytes of
    text that its subtree saves by storing shared turns once, ``ends_sha256`` the digest of the
    conversations that end there. ``conversations`` (conv_id) lists more, which may have no turns.
    ``folder`` is a new one that all executors share.
    """
    numbered = _numbered(turns, f"{folder}/turns")
    longest = numbered.agg(F.max("n_turns")).first()[0] or 0
    rounds = longest.bit_length()
    named = _kept(_named(numbered, rounds, folder), f"{folder}/named")
    nodes = named.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("at").alias("at"), F.max("above").alias("above"), F.max("bytes").alias("bytes"), F.count(F.lit(1)).alias("n_convs")
    )
    nodes = _with_totals(_with_parents(nodes, folder), named, rounds, folder)

    ids = named.where("at = 0").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select("conv_id")).distinct()
    ids = _kept(ids, f"{folder}/ids")
    everyone = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    first = nodes.where("at = 0").agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")).first()
    root = everyone.select(
        "conv_id", F.lit(-1).alias("at"), F.lit(ROOT).alias("node"), "n_convs", F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(first.n_children).alias("n_children"), F.lit(first.n_leaves or 1).alias("n_leaves"), F.lit(first.saved_tokens or 0).alias("saved_tokens"),
    )
    smallest = everyone.select(F.col("conv_id").alias("first_id"))
    upper = F.when(F.col("at") == 0, smallest.scalar()).otherwise(F.col("parent_conv_id"))
    found = nodes.withColumn("parent_conv_id", upper).select(*root.columns).unionByName(root)

    last = named.where("at = n_turns - 1").select("node", "conv_id")
    turnless = ids.join(named.where("at = 0").select("conv_id"), "conv_id", "left_anti").select(F.lit(ROOT).alias("node"), "conv_id")
    ends = _ends(last.unionByName(turnless), f"{folder}/ends")
    return found.join(ends, F.col("node") == F.col("ending"), "left").select(
        "conv_id", (F.col("at") + 1).cast("long").alias("depth"), "parent_conv_id", "n_convs", F.col("n_children").cast("long").alias("n_children"),
        F.col("n_leaves").cast("long").alias("n_leaves"), F.col("saved_tokens").cast("long").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
