"""Language model that is a probabilistic suffix tree: contexts of up to four words, as long as they pay.

A text is a series of tokens: its words and one end. Words that make up at least one in
``SYMBOL_SHARE`` of all tokens are symbols of their own; all rarer ones share a symbol, and
the word is then drawn from them by its count. What follows a context is counted over the
whole training text. A context becomes a state if its own distribution explains what follows
it better than its suffix's does, by more than ``COST`` for each follower that it keeps
(a divergence test). States are smoothed: every count gives up ``DISCOUNT``, and the mass
that this and the followers below the threshold leave goes to the suffix's distribution.
The longest state that ends at each place of the text decides what follows.

Up to five symbols of 12 bits make one integer, so contexts, suffixes and followers are bit
operations on it. The logarithm of a text's probability is a sum over these: each state adds
the cost of falling back to its suffix, and each follower that it keeps what it gains over
that. So one table of integers holds the tree, and the order of the sum does not matter.

The table and the counts of words grow with the corpus. Runs of symbols with at least one in
``GRAM_SHARE`` of all tokens, and words with one in ``WORD_SHARE``, go to every task; all others
meet the texts in a join. A filter of at most ``FILTER_BITS`` bits keeps most runs that the table
lacks out of that join. Once it is full, more rows are joined, with the same result.

Like words, all words that training lacks are one outcome, the unknown word, so that
probabilities sum to one.

Rules for odd input: a null or empty text has one token, its end; rows are scored by
themselves, so repeated rows give repeated results; a null id is an id; other columns are
ignored; without training text there is no model, and scoring raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrow_text import text_bytes, text_slices, words
from eventlens.llm.word_model import GramTable

SYMBOL_SHARE = 4000
GRAM_SHARE = 2_000_000
WORD_SHARE = 1_000_000
LEAST_SEEN = 10  # of a follower of a context
DEPTH = 4  # symbols in the longest context
DISCOUNT = 0.75
COST = 4.0  # natural logarithm
FILTER_BITS = 27  # binary logarithm
_BITS = 12
_BEGIN, _RARE, _FIRST = 1, 2, 3
# Hashes of words are negative, runs of symbols positive, so that one join can look up both.
_WORD = np.int64(-(1 << 63))
_END_WORD = _WORD | 2  # stands for the end

TOKEN_BYTES = np.ones(256, bool)
TOKEN_BYTES[[0x20, *range(0x09, 0x0E)]] = False


class SuffixTree(NamedTuple):
    """Counts of all words (``words``: word, n), their totals, the ``values`` (gram, value, busy) of runs of
    symbols, and what every task gets (``shared``)."""

    words: DataFrame
    values: DataFrame
    n_tokens: int
    n_words: int
    rare_tokens: int
    rare_words: int
    rare_discount: float
    shared: dict


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and hash of each token; place 0 is a mark before the text."""
    _, _, row, word = words(*text_bytes(column), TOKEN_BYTES)
    length = np.bincount(row, minlength=len(column)).astype(np.int64) + 2
    first = np.cumsum(length) - length
    rows = np.repeat(np.arange(len(column)), length)
    place = np.arange(len(rows)) - first[rows]
    code = np.full(len(rows), _END_WORD, np.int64)
    code[(place > 0) & (place < length[rows] - 1)] = word.view(np.int64) | _WORD
    return rows, place, code


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in text_slices(batch, "text"):
            _, place, code = _tokens(some.column("text"))
            found = np.unique(code[place > 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["word", "n"])


def _symbols(place: np.ndarray, code: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The symbol of each token; ``own`` has the sorted hashes of words with one of their own."""
    at = np.minimum(np.searchsorted(own, code), len(own) - 1)
    symbol = np.where(own[at] == code, at + _FIRST, _RARE)
    symbol[place == 0] = _BEGIN
    return symbol


def _grams(place: np.ndarray, symbol: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For contexts of 1 to ``DEPTH`` symbols: places that have one, and the context with the symbol there."""
    gram = symbol
    for k in range(1, DEPTH + 1):
        before = np.zeros_like(symbol)
        before[k:] = symbol[:-k]
        gram = gram | (before << (_BITS * k))
        at = np.flatnonzero(place >= k)
        yield at, gram[at]


def _kept(table: DataFrame, folder: str) -> DataFrame:
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _columns(table: DataFrame) -> list[np.ndarray]:
    return [c.to_numpy() for c in table.toArrow().columns]


def _slot(gram: np.ndarray, bits: int) -> np.ndarray:
    return ((gram.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def _filter(grams: DataFrame) -> np.ndarray:
    """Bits, 64 to an integer, of which each of ``grams`` (gram) sets one; their number is a power of two."""
    bits = min(FILTER_BITS, max(10, (8 * grams.count()).bit_length()))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(_slot(batch.column("gram").to_numpy(), bits))
            if len(at):
                first = np.flatnonzero(np.r_[True, at[1:] >> 6 != at[:-1] >> 6])
                some = np.bitwise_or.reduceat(np.uint64(1) << (at & 63).astype(np.uint64), first)
                yield pa.RecordBatch.from_arrays([pa.array(at[first] >> 6), pa.array(some.view(np.int64))], ["at", "bits"])

    at, some = _columns(grams.select("gram").mapInArrow(set_bits, "at long, bits long").groupBy("at").agg(F.bit_or("bits")))
    found = np.zeros(1 << (bits - 6), np.int64)
    found[at] = some
    return found


def _may_hold(found: np.ndarray, gram: np.ndarray) -> np.ndarray:
    at = _slot(gram, len(found).bit_length() + 5)
    return (found[at >> 6] >> (at & 63)) & 1 == 1


def fit(texts: DataFrame, folder: str) -> SuffixTree:
    """The model of ``texts`` (text), with its tables under ``folder``, a new one that all executors share."""
    spark = texts.sparkSession
    counts = _kept(texts.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), f"{folder}/words")
    n_tokens, n_words = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    if not n_tokens:
        raise ValueError("there is no text to learn from")
    own, own_seen = _columns(counts.where(F.col("n") * SYMBOL_SHARE >= n_tokens).orderBy("word"))
    rare = counts.where(F.col("n") * SYMBOL_SHARE < n_tokens)
    rare_tokens, rare_words, once, twice = rare.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    shared_own = spark.sparkContext.broadcast(own)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "text"):
                _, place, code = _tokens(some.column("text"))
                for _, gram in _grams(place, _symbols(place, code, shared_own.value)):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(gram, return_counts=True)], ["gram", "n"])

    grams = _kept(texts.select("text").mapInArrow(count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), f"{folder}/grams")
    n_outcomes = n_tokens + len(own) + 1
    root = np.log(np.r_[0.5, 0.5, rare_tokens + 1, own_seen + 1] / n_outcomes)
    below = spark.createDataFrame([(int(s), float(p)) for s, p in enumerate(np.exp(root))], "suffix long, below double")
    values = []
    for k in range(1, DEPTH + 1):
        length = grams.where((F.col("gram") >= 1 << (_BITS * k)) & (F.shiftright("gram", _BITS * (k + 1)) == 0))
        length = length.withColumn("context", F.shiftright("gram", _BITS))
        seen = length.groupBy("context").agg(F.sum("n").alias("seen"), F.max("n").alias("most"))
        often = length.where(F.col("n") >= LEAST_SEEN).join(seen.where(F.col("most") >= LEAST_SEEN).drop("most"), "context")
        often = often.withColumn("suffix", F.col("gram").bitwiseAND((1 << (_BITS * k)) - 1)).join(below, "suffix")
        # A context's own share of a follower, and what it leaves to its suffix.
        own_share = (F.col("n") - DISCOUNT) / F.col("seen")
        left = often.groupBy("context").agg((1 - F.sum(own_share)).alias("left"))
        p = F.col("share") + F.col("left") * F.col("below")
        found = often.withColumn("share", own_share).join(left, "context").withColumn("p", p)
        gain = F.sum(F.col("n") * F.log(F.col("p") / F.col("below"))) + (F.max("seen") - F.sum("n")) * F.log(F.max("left"))
        tested = found.groupBy("context").agg((gain > COST * F.count(F.lit(1))).alias("is_state"))
        found = _kept(found.join(tested, "context").select("gram", "context", "n", "seen", "left", "below", "p", "is_state"), f"{folder}/contexts_{k}")
        states = found.where("is_state")
        values.append(states.groupBy(F.col("context").alias("gram")).agg(F.max("seen").alias("n"), F.log(F.max("left")).alias("value")))
        values.append(states.select("gram", "n", (F.log(F.col("p") / F.col("below")) - F.log("left")).alias("value")))
        below = found.select(F.col("gram").alias("suffix"), F.when(F.col("is_state"), F.col("p")).otherwise(F.col("below")).alias("below"))
    table = reduce(DataFrame.unionByName, values).groupBy("gram").agg(F.sum("value").alias("value"), (F.max("n") * GRAM_SHARE >= n_tokens).alias("busy"))
    table = _kept(table, f"{folder}/values")
    busy = _columns(table.where("busy").select("gram", "value"))
    frequent = _columns(counts.where(F.col("n") * WORD_SHARE >= n_tokens).select("word", F.col("n").cast("double")))
    shared = {"own": own, "root": root, "busy": busy, "seldom": _filter(table.where("not busy")), "frequent": frequent}
    discount = once / (once + 2 * twice) if once and twice else 0.5
    return SuffixTree(counts, table, n_tokens, n_words, rare_tokens, rare_words, discount, shared)


def score(texts: DataFrame, model: SuffixTree) -> DataFrame:
    """One row for each of ``texts`` (doc_id, text) with the logarithms (base 10) of its probability.

    ``score`` is the model's; ``base_score`` that of single tokens by their counts plus one. ``n_tokens``
    counts the text's tokens, ``n_known`` those that training has.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model.shared)
    outcomes = model.n_tokens + model.n_words + 1
    discount, rare_tokens = model.rare_discount, max(1, model.rare_tokens)
    unknown = float(np.log(max(discount * model.rare_words, 1) / rare_tokens))
    names = ["doc_id", "text_key", "word", "times", "own"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        busy, frequent = GramTable(*tree["busy"]), GramTable(*tree["frequent"])
        for batch in batches:
            for some in text_slices(batch, "text"):
                rows, place, code = _tokens(some.column("text"))
                symbol = _symbols(place, code, tree["own"])
                logs = np.where(place > 0, tree["root"][symbol], 0)
                open_rows, open_keys = [], []
                for at, gram in [(np.arange(len(symbol)), symbol), *_grams(place, symbol)]:
                    value = busy.logs(gram)
                    logs[at] += value
                    missed = np.flatnonzero(value == 0)
                    missed = missed[_may_hold(tree["seldom"], gram[missed])]
                    open_rows.append(rows[at[missed]])
                    open_keys.append(gram[missed])
                n = len(some)
                count = np.where(place > 0, frequent.logs(code), -1)
                known = count > 0
                within = known & (symbol == _RARE)
                logs[within] += np.log((count[within] - discount) / rare_tokens)
                base = np.zeros(len(rows))
                base[known] = np.log((count[known] + 1) / outcomes)
                sums = [np.bincount(rows, x, n) for x in (logs, base, place > 0, known)]
                doc_id, key = some.column("doc_id"), some.column("text_key")
                each = pa.ListArray.from_arrays(pa.array(np.arange(0, 4 * n + 1, 4, np.int32)), pa.array(np.stack(sums, 1).ravel()))
                # A text's own row has its key as word, so that these rows spread evenly.
                yield pa.RecordBatch.from_arrays([doc_id, key, key, pa.nulls(n, pa.int32()), each], names)
                open_ = np.flatnonzero(count == 0)
                row, word = np.concatenate([*open_rows, rows[open_]]), np.concatenate([*open_keys, code[open_]])
                order = np.lexsort((word, row))
                row, word = row[order], word[order]
                new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (word[1:] != word[:-1])][: len(row)])
                times = np.diff(np.r_[new, len(row)]).astype(np.int32)
                at = pa.array(row[new])
                yield pa.RecordBatch.from_arrays([doc_id.take(at), key.take(at), pa.array(word[new]), pa.array(times), pa.nulls(len(new), each.type)], names)

    keyed = texts.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    parts = keyed.mapInArrow(split, "doc_id long, text_key long, word long, times int, own array<double>")
    seldom_words = model.words.where(F.col("n") * WORD_SHARE < model.n_tokens)
    seldom_grams = model.values.where("not busy").select(F.col("gram").alias("word"), "value")
    seldom = seldom_words.unionByName(seldom_grams, allowMissingColumns=True)
    n, times, is_gram = F.col("n"), F.col("times"), F.col("word") >= 0
    logs = times * F.when(is_gram, F.coalesce("value", F.lit(0.0))).when(n.isNull(), unknown).otherwise(F.log((n - discount) / rare_tokens))
    base = F.when(~is_gram, times * F.log((F.coalesce(n, F.lit(0)) + 1) / outcomes))
    sums = {"score": logs, "base_score": base, "n_tokens": F.lit(None), "n_known": F.when(n.isNotNull(), times)}
    joined = parts.join(seldom, "word", "left")
    totals = [F.sum(F.coalesce(F.get("own", F.lit(k)), e)).alias(name) for k, (name, e) in enumerate(sums.items())]
    found = joined.groupBy("doc_id", "text_key").agg(*totals, F.count("own").alias("copies"))
    # Repeated rows have one key: their sums are the same multiple of each one's.
    each = found.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    share = {name: F.col(name) / F.col("copies") for name in sums}
    return each.select(
        "doc_id", share["n_tokens"].cast("long").alias("n_tokens"), share["n_known"].cast("long").alias("n_known"), F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (share["base_score"] / np.log(10)).alias("base_score"), (share["score"] / np.log(10)).alias("score"),
    )
