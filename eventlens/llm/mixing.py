"""Mix the sources of a corpus to target weights, in blocks of equal length.

Sizes are in words (runs of characters other than ASCII white space). The
documents of a source are packed into one stream and cut into blocks of
``block_words``; the last one may be shorter. A source's target fixes how many
slots it fills: whole passes over its blocks first, then part of another pass.
A keyed permutation of the source's block numbers, another one for each pass, says which
block fills which slot, and slots and blocks are joined by that number.

A hash of id and text deals the documents of all sources to groups, and each group has
``GROUP_SHARDS`` output shards. A block goes to a random shard of the group in which it begins,
and to the next one in its next pass. So each shard is a random part of the mix, and a text
moves only once, to its group, however often it is taken. ``write_blocks`` writes the
shards with their blocks in random order, ready to be read from end to end.

Offsets inside a source come in two steps, from sums over about the square root of
the number of documents and from running sums inside each such part, so that a
source that holds most documents is still spread over many tasks.

Rules for odd input: null text has no words and nothing is taken from it; null is
a source of its own, after all others; rows that repeat an id are documents of
their own; an empty table gives an empty mix; other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.joins import broadcast_if_small
from eventlens.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"[\x20\x09-\x0D]*" + WORD
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
GROUP_SHARDS = 2
# So many texts that blocks of another group need too are found by a broadcast; more by a shuffle of the texts.
BROADCAST_IDS = 4_000_000
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2.0
# Rounds of the permutation. Each halves what is left of a block's former place.
ROUNDS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(index: Column, count: Column, *key: Column, rounds: int = ROUNDS) -> Column:
    """Where a keyed permutation of the numbers below ``count`` takes ``index``.

    Each round pairs every number with its mirror image around a random point and swaps
    the two or not, by a hash that both share. That is a permutation for any ``count``.
    """

    def one_round(x: Column, step: Column) -> Column:
        image = F.pmod(F.pmod(F.xxhash64(step, *key), count) - x, count)
        return F.when(F.xxhash64(F.greatest(x, image), step, F.lit("swap"), *key) % 2 == 0, image).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, one_round)


def _kept(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _part(doc_id: Column, text_hash: Column, seed: Column, parts: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id, text_hash, seed), parts).cast("int")


def _group(part: Column, parts: Column, groups: Column) -> Column:
    """Parts in a row make a group."""
    return F.floor(part.cast("long") * groups / parts)


def source_targets(sizes: DataFrame, share: float = SHARE, most: float = MOST_REPEATS, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Number, size and target of each source: by weight, at most ``most`` times its size, the excess shared anew.

    Sources by code point, null last, take the weights in turn. Ordered by the
    ratio of limit to weight, those up to some place stop at their limit and the
    rest divide what remains by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    sources = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size")).withColumn("number", F.row_number().over(by_name))
    place = F.pmod(F.col("number") - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")).cast("double")
    total = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        sources.withColumn("weight", weight)
        .withColumn("limit", F.lit(most) * F.col("source_size"))
        .withColumn("rest", F.lit(share) * F.sum("source_size").over(total) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("rest_weight", F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("rest") / F.col("rest_weight"))
        .withColumn("full", F.col("limit") < F.col("level") * F.col("weight"))
    )
    free_level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "number", "level"))).over(total)["level"]
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", free_level * F.col("weight")))
    return ranked.select("source", "number", F.col("source_size").cast("long").alias("source_size"), target.alias("target"))


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 11, **targets) -> tuple[DataFrame, DataFrame]:
    """Documents with what the mix takes of each, and the takings one by one, of ``docs`` (doc_id, text, source).

    The first table holds ``key``, ``doc_id``, ``text_hash``, ``size``, ``source_size``,
    ``target`` and ``taken``. The second holds ``key``, ``pass``, the ``shard``, the ``place`` of
    the block in it, the word ``at`` which the document's part begins there, and the words
    ``first`` to ``last`` of the document that the block takes. Its ``layout`` is the same in all
    rows and tells ``write_blocks`` how documents were dealt to groups.
    """
    folder = run_folder(docs.sparkSession, "mix_sources")
    sizes = _kept(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")), f"{folder}/sizes")
    sources = _kept(source_targets(sizes, **targets), f"{folder}/sources")
    words = sources.agg(F.sum(F.round("target"))).first()[0] or 0
    groups = max(1, math.ceil(words / (block_words * SHARD_BLOCKS * GROUP_SHARDS)))
    parts = max(groups, int(sizes.count() ** 0.5))
    layout = F.struct(F.lit(seed).alias("seed"), F.lit(parts).alias("parts"), F.lit(groups).alias("groups")).alias("layout")
    spread = _part(F.col("doc_id"), F.col("text_hash"), F.lit(seed), F.lit(parts))
    placed = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select("doc_id", "text_hash", "size", "number", spread.alias("part"))
    sums = placed.groupBy("number", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("number", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("number", "part").orderBy("doc_id", "text_hash")
    packed = (
        placed.withColumn("row", F.row_number().over(inside))
        .withColumn("ahead", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(bases, ["number", "part"])
        .withColumn("begin", F.col("base") + F.col("ahead"))
        .withColumn("key", F.struct("number", "part", "row"))
        .select("key", "number", "doc_id", "text_hash", "size", "begin")
    )
    packed = _kept(packed, f"{folder}/packed")
    slots = _slots(sums.join(bases, ["number", "part"]), sources, _group(F.col("part"), F.lit(parts), F.lit(groups)), block_words, seed)
    n = F.lit(block_words)
    pieces = (
        packed.where("size > 0")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / n), F.floor((F.col("begin") + F.col("size") - 1) / n))))
        .withColumn("from", F.greatest(F.col("begin"), F.col("block") * n))
        .withColumn("to", F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * n))
    )
    takings = (
        pieces.join(slots, ["number", "block"])
        .withColumn("to", F.least("to", F.col("block") * n + F.col("words")))
        .where(F.col("to") > F.col("from"))
        .select("key", "pass", "shard", "place", (F.col("from") - F.col("block") * n).alias("at"), (F.col("from") - F.col("begin")).alias("first"), (F.col("to") - F.col("begin") - 1).alias("last"), layout)
    )
    takings = _kept(takings, f"{folder}/takings")
    taken = takings.groupBy("key").agg(F.sum(F.col("last") - F.col("first") + 1).alias("taken"))
    result = (
        packed.join(taken, "key", "left")
        .join(sources.select("number", "source_size", "target"), "number")
        .select("key", "doc_id", "text_hash", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
    return result, takings


def _slots(parts: DataFrame, sources: DataFrame, group: Column, block_words: int, seed: int) -> DataFrame:
    """Slots of each source: pass, the block that fills it, its output shard and how many of its words count.

    A part of a source brings as many slots as whole blocks end in it, so no row
    makes all slots of a large source. The short last block has the last slot.
    """
    n = F.lit(block_words)
    total = F.round("target").cast("long")
    whole = F.floor(F.col("source_size") / n)
    blocks = F.ceil(F.col("source_size") / n)
    ends = F.col("base") + F.col("part_size")
    last = F.when(ends == F.col("source_size"), blocks).otherwise(F.floor(ends / n))
    mapped = permuted(F.col("slot"), whole, F.col("number"), F.col("pass"), F.lit(seed))
    slots = (
        parts.join(sources, "number")
        .where("source_size > 0 and part_size > 0")
        .withColumn("slots", F.when(last > F.floor(F.col("base") / n), F.sequence(F.floor(F.col("base") / n), last - 1)))
        .withColumn("slot", F.explode("slots"))
        .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(total / F.col("source_size")))))
        .withColumn("left", total - F.col("pass") * F.col("source_size") - F.col("slot") * n)
        .where("left > 0")
        .select("number", "pass", "slot", F.when(F.col("slot") < whole, mapped).otherwise(F.col("slot")).alias("block"), F.least("left", n).alias("words"))
    )
    begun = F.ceil(F.col("base") / n)
    begins = parts.where(F.ceil(ends / n) > begun).select("number", group.alias("group"), F.explode(F.sequence(begun, F.ceil(ends / n) - 1)).alias("block"))
    draw = F.pmod(F.xxhash64("number", "block", F.lit(seed + 1)) % GROUP_SHARDS + F.col("pass"), F.lit(GROUP_SHARDS))
    # A shard has about SHARD_BLOCKS blocks, whatever the size of the corpus, so this window stays small.
    in_shard = Window.partitionBy("shard").orderBy(F.xxhash64("number", "pass", "slot", F.lit(seed + 2)), "number", "pass", "slot")
    return (
        slots.join(begins, ["number", "block"])
        .select("number", "pass", "slot", "block", "words", (F.col("group") * GROUP_SHARDS + draw).alias("shard"))
        .withColumn("place", F.row_number().over(in_shard))
    )


def write_blocks(docs: DataFrame, documents: DataFrame, takings: DataFrame, path: str) -> DataFrame:
    """Write the mix as Parquet, one row per block, and return it as read back.

    A block has its ``shard``, its ``place`` in it (from 1), its ``text`` with one line feed
    between documents, and ``parts``: whose words ``first`` to ``last`` these are. A shard lies
    in one file in the order of its places. Blocks are of equal length but for the last
    ones of a source and of its target.
    """
    row_id = F.coalesce(F.col("doc_id").cast("string"), F.lit("none")).alias("row_id")
    seed, n_parts, groups = [F.lit(x) for x in takings.select("layout.*").first() or (0, 1, 1)]
    ranges = (
        takings.groupBy("key", F.floor(F.col("shard") / GROUP_SHARDS).alias("group"))
        .agg(F.collect_list(F.struct("shard", "place", "at", "first", "last")).alias("ranges"))
    )
    wanted = documents.join(ranges, "key").select("group", row_id, "text_hash", F.struct("key", "doc_id", "ranges").alias("wanted"))
    # A block that begins in one group and ends in another needs texts of both.
    outside = wanted.where(F.col("group") != _group(F.col("wanted.key.part"), n_parts, groups))
    guests = broadcast_if_small(outside.groupBy("row_id", "text_hash").agg(F.collect_set("group").alias("guest_of")), BROADCAST_IDS)
    home = _group(_part(F.col("doc_id"), F.col("text_hash"), seed, n_parts), n_parts, groups)
    texts = (
        docs.where("text is not null").select("doc_id", row_id, F.xxhash64("text").alias("text_hash"), "text")
        .join(guests, ["row_id", "text_hash"], "left")
        .select(F.explode(F.concat(F.array(home), F.coalesce("guest_of", F.array().cast("array<bigint>")))).alias("group"), "row_id", "text_hash", "text")
    )
    # Texts and what is wanted of them meet in their group, which also holds all of its blocks: one shuffle does for both.
    met = texts.unionByName(wanted, allowMissingColumns=True).repartition("group")
    same = Window.partitionBy("group", "row_id", "text_hash").orderBy(F.col("wanted").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    joined = met.withColumn("text", F.last("text", ignorenulls=True).over(same)).where("wanted is not null").select("group", "wanted.*", "text")
    # The words are found once for each document, before its ranges are unfolded.
    words = joined.select("group", "key", "doc_id", "ranges", F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0)).alias("words"))
    cut = words.select("group", "key", "doc_id", "words", F.explode("ranges").alias("r")).select(
        "group", "r.shard", "r.place", "r.at", "key", "doc_id", "r.first", "r.last",
        F.array_join(F.slice("words", (F.col("r.first") + 1).cast("int"), (F.col("r.last") - F.col("r.first") + 1).cast("int")), "").alias("text"),
    )
    parts = F.sort_array(F.collect_list(F.struct("at", "key", "doc_id", "first", "last", "text")))
    blocks = cut.groupBy("group", "shard", "place").agg(parts.alias("parts")).select(
        "shard", "place", F.array_join("parts.text", "\n").alias("text"),
        F.transform("parts", lambda p: F.struct(p["key"].alias("key"), p["doc_id"].alias("doc_id"), p["first"].alias("first"), p["last"].alias("last"))).alias("parts"),
    )
    blocks = blocks.sortWithinPartitions("shard", "place")
    blocks.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(blocks.schema).parquet(path)


def taken_words(documents: DataFrame, blocks: DataFrame) -> DataFrame:
    """``documents`` with ``taken`` as counted in the written ``blocks``."""
    parts = blocks.select(F.explode("parts").alias("p")).groupBy("p.key").agg(F.sum(F.col("p.last") - F.col("p.first") + 1).alias("in_blocks"))
    return documents.join(parts, "key", "left").withColumn("taken", F.coalesce("in_blocks", F.lit(0))).drop("in_blocks")


def mixed_texts(docs: DataFrame, documents: DataFrame, takings: DataFrame) -> DataFrame:
    """``docs`` once for each pass that takes from them, with the taken words as text, whole documents unchanged."""
    passes = takings.groupBy("key", "pass").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"), F.sum(F.col("last") - F.col("first") + 1).alias("words")
    )
    chosen = documents.join(passes, "key").select(
        F.col("doc_id").alias("taken_id"), "text_hash", F.when(F.col("words") < F.col("size"), F.col("ranges")).alias("ranges")
    )
    numbered = chosen.groupBy("taken_id", "text_hash").agg(
        F.collect_list("ranges").alias("cut"), F.count_if(F.col("ranges").isNull()).alias("whole")
    )
    tokens = F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))
    once = docs.withColumn("text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "text_key"])
    joined = once.join(numbered, once["doc_id"].eqNullSafe(numbered["taken_id"]) & (once["text_key"] == numbered["text_hash"]))
    copies = F.concat(F.array_repeat(F.lit(None).cast("array<struct<first:bigint,last:bigint>>"), F.col("whole").cast("int")), "cut")
    part = F.array_join(F.flatten(F.transform("piece", lambda r: F.slice(tokens, (r["first"] + 1).cast("int"), (r["last"] - r["first"] + 1).cast("int")))), "")
    made = joined.withColumn("piece", F.explode(copies)).withColumn("text", F.when(F.col("piece").isNull(), F.col("text")).otherwise(part))
    return made.select(*docs.columns)
