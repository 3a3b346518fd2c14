"""Word trigrams of trusted text under interpolated modified Kneser-Ney, fitted and applied by joins.

Words that make up at least one in ``SYMBOL_SHARE`` of all words are symbols; all rarer ones share a
symbol, and each of them then has its share of that by its count. Three symbols make one integer, so
only distinct trigrams are ever shuffled: shorter n-grams, contexts and suffixes are bit operations.

The logarithm of a text's probability is a sum over its n-grams and rare words: each seen one adds
what it gains over backing off, each seen context the cost of backing off from it, and each
rare word first counts as unknown. So one table of integers and one join score texts of any order.

Counts of n-grams and words grow with the corpus and stay in tables. Only those that make up more than
one in ``BUSY`` of all words, at most ``BUSY`` for each order, go to every task;
as keys of the join they would gather in single tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrow_text import text_bytes, text_slices, words

SYMBOL_SHARE = 4000
BUSY = 1_000_000
_PIECE = 1 << 16  # n-grams that are hashed at a time
_BITS = 12
_BEGIN, _END, _RARE, _FIRST = 1, 2, 3, 4
# Rare words are negative in the table of values, n-grams positive.
_WORD = np.int64(-(1 << 63))


class GramTable:
    """Looks up the logarithms of n-grams: one probe of a hash table, then binary search for the rest.

    Arrays that are sorted by n-gram are used as they are, so a task holds a large table once.
    """

    def __init__(self, gram: np.ndarray, log_p: np.ndarray):
        if (gram[1:] < gram[:-1]).any():
            order = np.argsort(gram)
            gram, log_p = gram[order], log_p[order]
        self.gram, self.log_p = gram, log_p
        self.bits = max(10, int(2 * len(gram)).bit_length())
        self.slot = np.zeros(1 << self.bits, np.int32)
        for first in range(0, len(gram), _PIECE):
            some = gram[first : first + _PIECE]
            self.slot[self._hash(some)] = np.arange(first, first + len(some))

    def _hash(self, gram: np.ndarray) -> np.ndarray:
        return (gram.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def logs(self, gram: np.ndarray) -> np.ndarray:
        if not len(self.gram):
            return np.zeros(len(gram))
        at = self.slot[self._hash(gram)]
        missed = np.flatnonzero(self.gram[at] != gram)
        found = np.minimum(np.searchsorted(self.gram, gram[missed]), len(self.gram) - 1)
        at[missed] = found
        out = self.log_p[at].astype(np.float64)
        out[missed[self.gram[found] != gram[missed]]] = 0
        return out


class WordModel(NamedTuple):
    """``values`` (gram, value, busy), the sorted hashes of words with a symbol of their own, and the logarithm
    of an unknown word's share of the rare ones."""

    values: DataFrame
    own: np.ndarray
    unknown: float


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and place of each word, and its hash.

    Two marks stand before a text's words and one after them; texts without words have none.
    """
    _, _, row, word = words(*text_bytes(column))
    count = np.bincount(row, minlength=len(column)).astype(np.int64)
    length = np.where(count > 0, count + 3, 0)
    first = np.cumsum(length) - length
    rows = np.repeat(np.arange(len(column)), length)
    place = np.arange(len(rows)) - first[rows]
    code = np.full(len(rows), _BEGIN, np.int64)
    code[(place > 1) & (place < length[rows] - 1)] = word.view(np.int64)
    code[place == length[rows] - 1] = _END
    return rows, place, code


def _grams(place: np.ndarray, code: np.ndarray, own: np.ndarray) -> list[np.ndarray]:
    """The 1-, 2- and 3-gram of symbols that end at each place."""
    at = np.searchsorted(own, code)
    one = np.where(np.r_[own, 0][at] == code, at + _FIRST, _RARE)
    one[place < 2] = _BEGIN
    one[code == _END] = _END
    two, three = one.copy(), one.copy()
    two[1:] |= one[:-1] << _BITS
    three[1:] |= two[:-1] << _BITS
    return [one, two, three & ((1 << 3 * _BITS) - 1)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in text_slices(batch, "text"):
            _, place, code = _sequences(some.column("text"))
            found = np.unique(code[(place > 1) & (code != _END)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["gram", "n"])


def _discounted(counts: DataFrame) -> DataFrame:
    """``counts`` with the discount ``d`` of n-grams seen once, twice and more often."""
    n1, n2, n3, n4 = counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    d = [0.5, 0.5, 0.5]
    if n1 and n2:
        y = n1 / (n1 + 2 * n2)
        raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.0]
        d = [min(max(x, 0.05), k + 0.95) for k, x in enumerate(raw)]
    return counts.withColumn("d", F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2]))


def fit(texts: DataFrame, folder: str) -> WordModel | None:
    """The model of ``texts`` (text), with its tables under ``folder``; None if they hold no word."""
    spark = texts.sparkSession

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    def counted(count, name: str) -> DataFrame:
        return kept(texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), name)

    seen = counted(_count_words, "words")
    n_seen = seen.agg(F.sum("n")).first()[0]
    if not n_seen:
        return None
    often = F.col("n") * SYMBOL_SHARE >= n_seen
    own = seen.where(often).select("gram").orderBy("gram").toArrow().column("gram").to_numpy()
    shared = spark.sparkContext.broadcast(own)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "text"):
                _, place, code = _sequences(some.column("text"))
                found = np.unique(_grams(place, code, shared.value)[2][place > 1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["gram", "n"])

    # Lower orders count the distinct n-grams above them that end alike.
    counts = [counted(count_grams, "trigrams").withColumn("seen", F.col("n"))]
    for order in (2, 1):
        suffix = F.col("gram").bitwiseAND((1 << order * _BITS) - 1).alias("gram")
        counts.insert(0, kept(counts[0].groupBy(suffix).agg(F.count(F.lit(1)).alias("n"), F.sum("seen").alias("seen")), f"grams_{order}"))
    one = _discounted(counts[0])
    # The symbol of rare words is there even if trusted text has none.
    has_rare, total, freed = one.agg(F.count_if(F.col("gram") == _RARE), F.sum("n"), F.sum("d")).first()
    n_symbols = len(own) + 2
    p = one.select("gram", "seen", ((F.col("n") - F.col("d")) / total + freed / total / n_symbols).alias("p"))
    if not has_rare:
        p = p.unionByName(spark.range(1).select(F.lit(_RARE).cast("long").alias("gram"), F.lit(0).cast("long").alias("seen"), F.lit(freed / total / n_symbols).alias("p")))
    values = [p.select("gram", "seen", F.log("p").alias("value"))]
    for order in (2, 3):
        grams = _discounted(counts[order - 1]).withColumns({"context": F.shiftright("gram", _BITS), "suffix": F.col("gram").bitwiseAND((1 << (order - 1) * _BITS) - 1)})
        contexts = grams.groupBy("context").agg(F.sum("n").alias("total"), F.sum("d").alias("freed"), F.sum("seen").alias("context_seen"))
        backing = F.col("freed") / F.col("total")
        below = p.select(F.col("gram").alias("suffix"), F.col("p").alias("below"))
        p = grams.join(contexts, "context").join(below, "suffix").select(
            "gram", "seen", ((F.col("n") - F.col("d")) / F.col("total") + backing * F.col("below")).alias("p"), (backing * F.col("below")).alias("backed")
        )
        p = kept(p, f"p_{order}")
        values += [p.select("gram", "seen", F.log(F.col("p") / F.col("backed")).alias("value"))]
        values += [contexts.select(F.col("context").alias("gram"), F.col("context_seen").alias("seen"), F.log(backing).alias("value"))]

    rare = _discounted(seen.where(~often))
    n_rare, freed, types = rare.agg(F.coalesce(F.sum("n"), F.lit(1)), F.coalesce(F.sum("d"), F.lit(1.0)), F.count(F.lit(1))).first()
    # An unknown word is one more among the known ones, so it is never likelier than they are.
    unknown = float(np.log(freed / n_rare / (types + 1)))
    share = F.log((F.col("n") - F.col("d")) / n_rare + float(np.exp(unknown))) - unknown
    values += [rare.select(F.col("gram").bitwiseOR(int(_WORD)).alias("gram"), F.col("n").alias("seen"), share.alias("value"))]
    table = values[0]
    for more in values[1:]:
        table = table.unionByName(more)
    table = table.groupBy("gram").agg(F.sum("value").alias("value"), (F.max("seen") > n_seen / BUSY).alias("busy"))
    return WordModel(kept(table, "word_values"), own, unknown)


def text_logs(texts: DataFrame, model: WordModel, folder: str) -> DataFrame:
    """``text_key`` and ``word_perplexity`` of each distinct text of ``texts`` (text_key, text) that has words."""
    busy = model.values.where("busy").select("gram", "value").toArrow()
    shared = texts.sparkSession.sparkContext.broadcast((busy.column("gram").to_numpy(), busy.column("value").to_numpy()))
    own, unknown = model.own, model.unknown

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = GramTable(*shared.value)
        for batch in batches:
            for some in text_slices(batch, "text"):
                key = some.column("text_key").to_numpy()
                rows, place, code = _sequences(some.column("text"))
                grams = _grams(place, code, own)
                rare = np.flatnonzero(grams[0] == _RARE)
                n = np.bincount(rows[place > 1], minlength=len(key))
                logs = np.bincount(rows[rare], minlength=len(key)) * unknown
                found = [(np.flatnonzero(place > (order == 3)), gram) for order, gram in enumerate(grams, 1)]
                for at, gram in [*found, (rare, code | _WORD)]:
                    value = table.logs(gram[at])
                    logs += np.bincount(rows[at], value, len(key))
                    at = at[value == 0]
                    yield pa.RecordBatch.from_arrays([pa.array(key[rows[at]]), pa.array(gram[at]), pa.nulls(len(at), pa.float64()), pa.nulls(len(at), pa.int64())], names)
                some_words = np.flatnonzero(n)
                # A text's own row has its key as n-gram, so that these rows spread evenly.
                yield pa.RecordBatch.from_arrays([pa.array(x[some_words]) for x in (key, key, logs, n)], names)

    names = ["text_key", "gram", "logs", "n"]
    parts = texts.mapInArrow(split, "text_key long, gram long, logs double, n long")
    rest = model.values.where("not busy").select("gram", "value")
    value = F.when(F.col("n").isNull(), F.col("value")).otherwise(F.col("logs"))
    # Copies of a text multiply both sums alike.
    found = parts.join(rest, "gram", "left").where("n is not null or value is not null").groupBy("text_key").agg(F.exp(-F.sum(value) / F.sum("n")).alias("word_perplexity"))
    found.write.parquet(f"{folder}/text_logs")
    return texts.sparkSession.read.schema(found.schema).parquet(f"{folder}/text_logs")
