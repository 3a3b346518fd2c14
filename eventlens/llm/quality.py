"""Quality filter: perplexity under interpolated modified Kneser-Ney models of trusted text.

``perplexity`` judges words and their order (``word_model``), ``spelling`` the text
as written. The second model works on runs of five UTF-8 bytes, so it needs no
vocabulary and covers every script and mark. Trusted documents are counted, but for a fifth. Counts, continuation counts,
discounts and back-off weights are joined by n-gram, spread over the cluster, and
give the probability of each n-gram that occurs anywhere in the corpus. Documents
then add up the logarithms of theirs; the table reaches the tasks in shards of
bounded size, each adding its part.

A document is kept when both perplexities and the spelling of its worst passage of
``PASSAGE`` bytes lie within limits, which are outer quantiles of the trusted
documents of its language and of similar length. Very regular text (one word again
and again) lies below, noise above; a few foul words in fluent text show in the
worst passage only.

Rules for odd input: texts without a word, null ones included, are kept; so are
documents of a language without trusted text; null is a language of its own; a document id counts as trusted if any of its
labels says so; other columns pass through, and columns named like the results
are replaced.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm import word_model
from eventlens.llm.arrow_text import text_bytes, text_slices, words
from eventlens.llm.word_model import GramTable
from eventlens.operators.joins import broadcast_if_small
from eventlens.session import run_folder

ORDER = 5
SHARD_GRAMS = 4_000_000
PASSAGE = 8
QUANTILES = (0.01, 0.99)
# Limits come from at least so many trusted texts, the nearest in length, where a language has them.
ENOUGH = 100
# Trusted texts under so many bytes add little to the model; all of them set limits instead.
SHORT_BYTES = 256
SIZES = 32
# One in so many trusted documents is held out of the model and only sets the limits.
HELD_OUT = 5
# So many trusted ids go to every task; more are joined by a shuffle of the texts.
BROADCAST_IDS = 4_000_000
ADDED = {"spelling": "double", "worst_passage": "double", "n_bytes": "long", "n_words": "long"}
MEASURES = ["spelling", "worst_passage", "perplexity"]
LIMITS = ["least_spelling", "greatest_spelling", "greatest_passage", "greatest"]


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, as an integer, and the byte offsets of the rows; zeros stand before a text."""
    data, offsets = text_bytes(column)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    padded = np.zeros(len(data) + (ORDER - 1) * len(column), np.int64)
    at = np.arange(len(data)) + (ORDER - 1) * (row + 1)
    padded[at] = data
    code = padded.copy()
    for k in range(1, ORDER):
        code[k:] |= padded[:-k] << (8 * k)
    return code[at], offsets


def _counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct n-grams of a task's documents with the number of times that trusted ones hold them."""
    grams, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def merged() -> tuple[np.ndarray, np.ndarray]:
        gram, n = np.concatenate(grams), np.concatenate(counts)
        grams.clear()
        counts.clear()
        order = np.argsort(gram, kind="stable")
        gram, n = gram[order], n[order]
        first = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]]) if len(gram) else np.zeros(0, np.int64)
        return gram[first], np.add.reduceat(n, first) if len(first) else n

    for batch in batches:
        for some in text_slices(batch, "text"):
            code, offsets = _grams(some.column("text"))
            trusted = np.repeat(some.column("trusted").to_numpy(zero_copy_only=False).astype(bool), np.diff(offsets))
            for flag in (True, False):
                gram, n = np.unique(code[trusted == flag], return_counts=True)
                grams.append(gram)
                counts.append(n * flag)
        if sum(map(len, grams)) > SHARD_GRAMS:
            gram, n = merged()
            grams, counts = [gram], [n]
            if len(gram) > SHARD_GRAMS // 2:
                yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n)], ["gram", "n"])
                grams, counts = [gram[:0]], [n[:0]]
    gram, n = merged()
    yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n)], ["gram", "n"])


def _discounts(counts: DataFrame) -> list[float]:
    """The discounts of n-grams seen once, twice and more often."""
    n1, n2, n3, n4 = counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    if not n1 or not n2:
        return [0.5, 0.5, 0.5]
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.0]
    return [min(max(d, 0.05), k + 0.95) for k, d in enumerate(raw)]


def ngram_probabilities(grams: DataFrame, folder: str) -> DataFrame:
    """``gram`` and ``p`` for all rows of ``grams`` (gram, n), from the counts ``n`` of trusted text."""
    counts = {ORDER: grams.where("n > 0")}
    for k in range(ORDER - 1, 0, -1):
        lower = counts[k + 1].groupBy((F.col("gram") % (1 << 8 * k)).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        lower.write.parquet(f"{folder}/counts{k}")
        counts[k] = grams.sparkSession.read.schema(lower.schema).parquet(f"{folder}/counts{k}")
    p = None
    for k in range(1, ORDER + 1):
        d = _discounts(counts[k])
        discount = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        context = F.shiftright("gram", 8)
        own = counts[k].select("gram", "n", discount.alias("d"))
        contexts = own.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum("d").alias("freed"))
        here = grams.select((F.col("gram") % (1 << 8 * k)).alias("gram")).distinct() if k < ORDER else grams.select("gram")
        joined = (
            here.join(own, "gram", "left")
            .withColumn("context", context)
            .join(contexts, "context", "left")
            .withColumn("suffix", F.col("gram") % (1 << 8 * (k - 1)))
        )
        if p is None:
            joined = joined.withColumn("below", F.lit(1 / 256))
        else:
            joined = joined.join(p.select(F.col("gram").alias("suffix"), F.col("p").alias("below")), "suffix")
        seen = F.coalesce((F.col("n") - F.col("d")) / F.col("total"), F.lit(0.0))
        p = joined.select("gram", (seen + F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0)) * F.col("below")).alias("p"))
        p.write.parquet(f"{folder}/p{k}")
        p = grams.sparkSession.read.schema(p.schema).parquet(f"{folder}/p{k}")
    return p


_tables: dict[str, GramTable] = {}


def _worst(total: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The least sum of logarithms over ``PASSAGE`` bytes in a row of each text, from the running ``total``."""
    worst = np.zeros(len(offsets) - 1)
    lengths = np.diff(offsets)
    if offsets[-1]:
        begin = np.maximum(np.arange(1, offsets[-1] + 1) - PASSAGE, np.repeat(offsets[:-1], lengths))
        worst[lengths > 0] = np.minimum.reduceat(total[1:] - total[begin], offsets[:-1][lengths > 0])
    return worst


def _scorer(shard, name: str, names: list[str], first: bool, last: bool):
    """Adds a shard's logarithms byte by byte; they pass from shard to shard in the column ``logs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _tables:
            _tables.clear()
            _tables[name] = GramTable(*shard.value)
        for batch in batches:
            for some in text_slices(batch, "text"):
                code, offsets = _grams(some.column("text"))
                logs = _tables[name].logs(code)
                if not first:
                    logs += np.frombuffer(b"".join(some.column("logs").to_pylist()), np.float64)
                if last:
                    total, n = np.r_[0, np.cumsum(logs)], np.diff(offsets)
                    n_words = np.bincount(words(*text_bytes(some.column("text")))[2], minlength=len(n))
                    columns = {
                        "spelling": pa.array(np.exp((total[offsets[:-1]] - total[offsets[1:]]) / np.maximum(n, 1))),
                        "worst_passage": pa.array(np.exp(-_worst(total, offsets) / PASSAGE)),
                        "n_bytes": pa.array(n),
                        "n_words": pa.array(n_words),
                    }
                else:
                    columns = {"logs": pa.array([logs[i:j].tobytes() for i, j in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())}
                yield pa.RecordBatch.from_arrays([columns[c] if c in columns else some.column(c) for c in names], names)

    return score


def spellings(docs: DataFrame, trusted: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the columns ``ADDED``, under a model of the documents with ids in ``trusted`` but for short ones."""
    folder = run_folder(docs.sparkSession, "quality")
    ids = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(True))
    flagged = docs.select("doc_id", "text").join(broadcast_if_small(ids, BROADCAST_IDS), "doc_id", "left").select("text", (F.coalesce("trusted", F.lit(False)) & (F.octet_length("text") >= SHORT_BYTES)).alias("trusted"))
    grams = flagged.mapInArrow(_counter, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    grams.write.parquet(f"{folder}/grams")
    p = ngram_probabilities(docs.sparkSession.read.schema(grams.schema).parquet(f"{folder}/grams"), folder)
    shards = 1 + p.count() // SHARD_GRAMS
    rest = [c for c in docs.columns if c not in (*ADDED, "logs")]
    out = docs.select(*rest)
    for k in range(shards):
        table = p.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == k).select("gram", F.log("p").cast("float").alias("log_p")).toArrow()
        gram, log_p = table.column("gram").to_numpy(), table.column("log_p").to_numpy()
        order = np.argsort(gram)
        shard = docs.sparkSession.sparkContext.broadcast((gram[order], log_p[order]))
        last = k == shards - 1
        fields = [f for f in docs.select(*rest).schema.fields if keep_text or not last or f.name != "text"]
        added = ADDED if last else {"logs": "binary"}
        schema = T.StructType([*fields, *[T.StructField(c, T._parse_datatype_string(t)) for c, t in added.items()]])
        out = out.mapInArrow(_scorer(shard, f"{folder}/{k}", schema.names, k == 0, last), schema)
    return out


def _held_out() -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(HELD_OUT)) == 0


def _size() -> Column:
    """Texts of one size differ in length by less than a factor of two."""
    return F.floor(F.log2("n_bytes")).cast("int")


def _quantile(by_size: dict[int, dict[int, int]], size: int, share: float) -> float | None:
    """A quantile of counted hundredths, over the sizes next to ``size`` that together hold ``ENOUGH`` texts."""
    near: Counter = Counter()
    for distance in range(SIZES):
        for at in {size - distance, size + distance}:
            near.update(by_size.get(at, {}))
        if near.total() >= ENOUGH:
            break
    before = 0
    for value in sorted(near):
        before += near[value]
        if before >= share * near.total():
            return value / 100
    return None


def text_limits(scores: DataFrame, trusted: DataFrame) -> DataFrame:
    """``lang`` and ``size`` with the columns ``LIMITS``, from quantiles of trusted documents.

    The model knows the texts that it has counted, so the upper limits come from
    the trusted documents that were held out of it, where a language has any. Only
    counts of rounded logarithms for each language and size reach the driver.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    own = scores.where("n_words > 0").join(ids, "doc_id", "left_semi")
    held_out = _held_out() | (F.col("n_bytes") < SHORT_BYTES)
    measures = F.explode(F.create_map(*[x for c in MEASURES for x in (F.lit(c), F.round(100 * F.log(c)).cast("int"))]))
    counts = own.select("lang", _size().alias("size"), held_out.alias("new"), measures.alias("measure", "value")).groupBy("lang", "size", "new", "measure", "value").count().where("value is not null")
    seen: dict = defaultdict(lambda: defaultdict(Counter))
    for lang, size, new, measure, value, n in counts.collect():
        seen[lang, measure, "all"][size][value] += n
        if new:
            seen[lang, measure, "new"][size][value] += n
    rows = []
    for lang in {key[0] for key in seen}:
        above = {m: seen.get((lang, m, "new")) or seen[lang, m, "all"] for m in MEASURES}
        for size in range(SIZES):
            logs = [_quantile(seen[lang, "spelling", "all"], size, QUANTILES[0]), *[_quantile(above[m], size, QUANTILES[1]) for m in above]]
            # Half a hundredth more on either side makes up for the rounding.
            rows.append((lang, size, *[None if x is None else math.exp(x + y) for x, y in zip(logs, (-0.005, 0.005, 0.005, 0.005), strict=True)]))
    return scores.sparkSession.createDataFrame(rows, f"lang string, size int, {', '.join(f'{c} double' for c in LIMITS)}")


def _word_perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``text_key`` and ``word_perplexity`` of the texts of ``docs``."""
    folder = run_folder(docs.sparkSession, "word_model")
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    model = word_model.fit(docs.where(F.octet_length("text") >= SHORT_BYTES).join(broadcast_if_small(ids, BROADCAST_IDS), "doc_id", "left_semi"), folder)
    if not model:
        return docs.sparkSession.createDataFrame([], "text_key long, word_perplexity double")
    return word_model.text_logs(docs.select(F.xxhash64("text").alias("text_key"), "text"), model, folder)


def judge_quality(docs: DataFrame, trusted: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``perplexity``, the columns ``ADDED``, the limits that hold for each text, and ``kept``."""
    docs = docs.drop(*LIMITS, "perplexity", "text_key", "word_perplexity", "kept")
    counted = trusted.where(~_held_out())
    by_words = _word_perplexities(docs, counted)
    scored = spellings(docs.withColumn("text_key", F.xxhash64("text")), counted, keep_text)
    folder = run_folder(docs.sparkSession, "quality_scores")
    scored.write.parquet(folder)
    scored = docs.sparkSession.read.schema(scored.schema).parquet(folder)
    scored = scored.join(broadcast_if_small(by_words, BROADCAST_IDS), "text_key", "left").drop("text_key").withColumnRenamed("word_perplexity", "perplexity")
    limits = text_limits(scored, trusted).withColumnsRenamed({"lang": "of_lang", "size": "of_size"})
    joined = scored.join(F.broadcast(limits), scored["lang"].eqNullSafe(limits["of_lang"]) & (_size() == limits["of_size"]), "left").drop("of_lang", "of_size")
    tests = [
        F.col("spelling").between(F.col("least_spelling"), F.col("greatest_spelling")),
        F.col("worst_passage") <= F.col("greatest_passage"),
        F.col("perplexity") <= F.col("greatest"),
    ]
    inside = [F.coalesce(test, F.lit(True)) for test in tests]
    return joined.withColumn("kept", (F.col("n_words") == 0) | (inside[0] & inside[1] & inside[2]))
