"""A Bloom-filter membership summary built and probed with Spark column expressions.

The summary is a table of ``(word, bits)`` rows: bit ``p`` of the filter is bit
``p % 64`` of word ``p // 64``. Its size is bounded by ``bits / 64`` rows
whatever the number of keys, so it can be broadcast safely. ``k`` bit
positions per key come from seeded 64-bit xxHash values.

Where the number of keys is not known beforehand, a chain of filters takes them: each
``Link`` holds four times the keys of the one before and errs less often, so that the
whole chain takes an unseen key for a seen one in fewer than two of a hundred cases.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.joins import broadcast_if_small

GROWTH = 4
# A filter of this many words takes 16 MB; a larger one is joined by a shuffle.
BROADCAST_WORDS = 1 << 20


@dataclass(frozen=True)
class Link:
    """One filter of a chain: its number, size in bits and hashes per key."""

    number: int
    bits: int
    hashes: int


def link(number: int, first_keys: int) -> Link:
    """Filter ``number`` of a chain whose first one holds ``first_keys`` keys."""
    bits_per_key = 10 + 2 * number
    return Link(number, bits_per_key * first_keys * GROWTH**number, round(bits_per_key * math.log(2)))


def link_for(total_keys: int, first_keys: int) -> Link:
    """The filter that takes new keys when there are ``total_keys`` with them."""
    number = 0
    while first_keys * GROWTH**number < total_keys:
        number += 1
    return link(number, first_keys)


def positions(key: Column, bits: int, hashes: int) -> Column:
    """Array of the ``hashes`` bit positions of ``key`` in a filter of ``bits`` bits."""
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(bits)) for seed in range(1, hashes + 1)])


def summary(keys: DataFrame, key: str, bits: int, hashes: int) -> DataFrame:
    """The filter of all ``key`` values as ``(word, bits)`` rows (one per non-empty word)."""
    pos = keys.select(F.explode(positions(F.col(key), bits, hashes)).alias("p"))
    return pos.groupBy((F.col("p") / 64).cast("long").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), CAST(p % 64 AS INT))")).alias("bits")
    )


def maybe_contains(rows: DataFrame, key: str, filt: DataFrame, bits: int, hashes: int) -> DataFrame:
    """``rows`` with ``maybe_seen``: true when every bit of the key is set (false positives possible)."""
    probes = rows.select(key, F.posexplode(positions(F.col(key), bits, hashes)).alias("_i", "p")).select(
        key, (F.col("p") / 64).cast("long").alias("word"), (F.col("p") % 64).cast("int").alias("_bit")
    )
    hit = probes.join(F.broadcast(filt), "word", "left").select(
        key, F.coalesce(F.col("bits").bitwiseAND(F.expr("shiftleft(CAST(1 AS BIGINT), _bit)")) != 0, F.lit(False)).alias("_set")
    )
    found = hit.groupBy(key).agg(F.bool_and("_set").alias("maybe_seen"))
    return rows.join(found, key, "left").withColumn("maybe_seen", F.coalesce("maybe_seen", F.lit(False)))


def chain_contains(rows: DataFrame, key: str, filters: DataFrame, links: Sequence[Link]) -> DataFrame:
    """``rows`` with ``maybe_seen``: true when all bits of the key are set in one of the ``links``.

    ``filters`` holds ``(link, word, bits)``. All links are probed in one pass.
    """

    def places(at: Link) -> Column:
        return F.transform(positions(F.col(key), at.bits, at.hashes), lambda p: F.struct(F.lit(at.number).alias("link"), p.alias("p")))

    wanted = F.flatten(F.array(*map(places, links)))
    probes = rows.select(key, F.explode(wanted).alias("_w")).select(
        key, "_w.link", F.floor(F.col("_w.p") / 64).alias("word"), (F.col("_w.p") % 64).cast("int").alias("_bit")
    )
    hit = probes.join(broadcast_if_small(filters, BROADCAST_WORDS), ["link", "word"], "left").select(
        key, "link", F.coalesce(F.col("bits").bitwiseAND(F.expr("shiftleft(CAST(1 AS BIGINT), _bit)")) != 0, F.lit(False)).alias("_set")
    )
    found = hit.groupBy(key, "link").agg(F.bool_and("_set").alias("_all")).groupBy(key).agg(F.bool_or("_all").alias("maybe_seen"))
    return rows.join(found, key, "left").withColumn("maybe_seen", F.coalesce("maybe_seen", F.lit(False)))
