"""Find benchmark passages inside documents with an FM-index per shard, and cut them out.

A word is a run of digits, letters and non-ASCII characters; A-Z count as a-z.
Every ``window`` consecutive words of a benchmark item form a phrase; an item
with fewer words, but not none, is one phrase. Each shard of documents (a few
megabytes of text) is indexed: the words that benchmark items use become numbers,
all others break the text, and runs too short for any phrase are left out, as
they can match nothing. The phrases are looked up together by backward search
through the ranks of a wavelet matrix, and their places come from sampled suffix
positions. The places of a document merge into spans.

Rules for odd input: a null text has no words; a null item text has no phrases;
rows that repeat an item id are items of the same name; an item
without an id marks words, but is not listed; an empty benchmark marks
nothing. Other columns pass through unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.arrow_text import gather, text_bytes, text_slices, words

WINDOW = 10
PHRASE_BLOCK_BYTES = 32 << 20
SAMPLE_EVERY = 16
FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<first:int,last:int>>, clean_text string"


class WaveletMatrix:
    """Ranks and values of a sequence of small integers, one bit level at a time."""

    def __init__(self, values: np.ndarray, bits: int):
        self.zeros, self.ones, self.bits = [], [], bits
        for level in range(bits - 1, -1, -1):
            bit = (values >> level) & 1
            self.ones.append(np.r_[0, np.cumsum(bit)].astype(np.int32))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.concatenate([values[bit == 0], values[bit == 1]])

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before position ``at``, for arrays of both."""
        first = np.zeros_like(at)
        for k in range(self.bits):
            one = ((value >> (self.bits - 1 - k)) & 1).astype(bool)
            a, f = self.ones[k][at], self.ones[k][first]
            at, first = np.where(one, self.zeros[k] + a, at - a), np.where(one, self.zeros[k] + f, first - f)
        return at - first

    def value(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros_like(at)
        for k in range(self.bits):
            one = self.ones[k][at + 1] - self.ones[k][at]
            out = 2 * out + one
            at = np.where(one == 1, self.zeros[k] + self.ones[k][at], at - self.ones[k][at])
        return out


class FmIndex:
    """Backward search over a sequence of integers of at least 1; 0 is kept for its end."""

    def __init__(self, sequence: np.ndarray):
        text = np.r_[sequence, 0].astype(np.int64)
        order = _suffix_order(text)
        self._bwt = WaveletMatrix(text[order - 1], max(1, int(text.max()).bit_length()))
        self._before = np.r_[0, np.cumsum(np.bincount(text))]
        self._sampled = order % SAMPLE_EVERY == 0
        self._order = order

    def find(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the phrases (right-aligned in ``phrases``) that occur, and where, one pair for each occurrence."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self._before[-1])
        live = np.arange(len(phrases))
        for k in range(1, phrases.shape[1] + 1):
            live = live[high[live] > low[live]]
            on = live[length[live] >= k]
            if not len(on):
                break
            word = phrases[on, -k]
            seen = word < len(self._before) - 1
            high[on[~seen]] = low[on[~seen]]
            on, word = on[seen], word[seen]
            low[on], high[on] = (self._before[word] + self._bwt.rank(word, x[on]) for x in (low, high))
        count = np.maximum(high - low, 0)
        at, steps = gather(low, count), np.zeros(int(count.sum()), np.int64)
        moving = np.flatnonzero(~self._sampled[at])
        while len(moving):
            word = self._bwt.value(at[moving])
            at[moving] = self._before[word] + self._bwt.rank(word, at[moving])
            steps[moving] += 1
            moving = moving[~self._sampled[at[moving]]]
        return np.repeat(np.arange(len(phrases)), count), self._order[at] + steps


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array, by doubling the compared length until all ranks differ."""
    rank, step, n = text, 1, len(text)
    while True:
        later = np.zeros(n, np.int64)
        later[: max(n - step, 0)] = rank[step:] + 1
        key = rank * (int(later.max()) + 1) + later
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
        if new[order[-1]] == n - 1:
            return order
        rank, step = new, 2 * step


class Phrases:
    """The phrases of benchmark items as numbered words, distinct, with the items that hold each."""

    def __init__(self, items: pa.Table, window: int):
        data, offsets = text_bytes(items.column("text").combine_chunks())
        _, _, row, word = words(data, offsets)
        self.words, number = np.unique(word, return_inverse=True)
        number = number + 2
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else np.zeros(0, np.int64)
        length = np.diff(np.r_[first, len(row)])
        count = np.maximum(length - window + 1, 1)
        start = gather(first, count)
        size = np.repeat(np.minimum(length, window), count)
        rows = np.zeros((len(start), window), np.int64)
        for k in range(window):
            has = size > k
            rows[has, window - 1 - k] = number[start[has] + size[has] - 1 - k]
        self.phrases, which = np.unique(rows, axis=0, return_inverse=True)
        which = which.reshape(-1)
        self.length = (self.phrases > 0).sum(axis=1)
        names = np.array(items.column("item_id").to_pylist(), object)
        pairs = np.unique(np.c_[which, np.repeat(row[first], count)], axis=0) if len(which) else np.zeros((0, 2), np.int64)
        self.item_start = np.searchsorted(pairs[:, 0], np.arange(len(self.phrases) + 1))
        self.item = pairs[:, 1]
        self.names = names

    def search(self, row: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last word of each occurrence in the words of a shard, then pairs of row and item."""
        none = np.zeros(0, np.int64)
        if not len(word) or not len(self.phrases):
            return none, none, none, none
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        number = np.where(self.words[at] == word, at + 2, 1)
        breaks = np.r_[True, (number[1:] == 1) | (number[:-1] == 1) | (row[1:] != row[:-1])]
        first = np.flatnonzero(breaks)
        length = np.diff(np.r_[first, len(number)])
        kept = (number[first] > 1) & (length >= self.length.min())
        first, length = first[kept], length[kept]
        if not len(first):
            return none, none, none, none
        place = gather(first, length + 1)  # one more for the break after each run
        sequence = number[np.minimum(place, len(number) - 1)]
        sequence[np.cumsum(length + 1) - 1] = 1
        phrase, found = FmIndex(sequence).find(self.phrases, self.length)
        begin = place[found]
        owners = self.item_start[phrase + 1] - self.item_start[phrase]
        item = self.item[gather(self.item_start[phrase], owners)]
        return begin, begin + self.length[phrase] - 1, np.repeat(row[begin], owners), item


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep_text: bool = True) -> DataFrame:
    """``docs`` with the benchmark passages of each text.

    Adds ``n_words``, ``n_hit`` (words inside a passage), ``items`` (sorted ids as
    strings), ``spans`` (first and last word of each merged passage) and
    ``clean_text`` (the text without them; null unless ``keep_text``). Existing
    columns of these names are replaced. The benchmark is read in blocks of at most
    ``PHRASE_BLOCK_BYTES`` of text, each a pass over the documents.
    """
    names = [f.split()[0] for f in FOUND.split(", ")]
    rest = [c for c in docs.columns if c not in names]
    blocks = _benchmark_blocks(benchmark)
    schema = T.StructType([*docs.select(*rest).schema.fields, *T._parse_datatype_string(FOUND).fields])
    out = docs.select(*rest)
    for k, block in enumerate(blocks):
        out = out.mapInArrow(_marker(out, block, window, first=k == 0, last=k == len(blocks) - 1, keep=keep_text), schema)
    return out


def _benchmark_blocks(benchmark: DataFrame) -> list:
    """Broadcasts of the items, each of at most a block of text (a longer item is a block of its own)."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + 2 * (total // PHRASE_BLOCK_BYTES)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [spark.sparkContext.broadcast(items.where(part == k).toArrow()) for k in range(int(n))]


_built: dict[str, Phrases] = {}


def _marker(docs: DataFrame, block, window: int, first: bool, last: bool, keep: bool):
    rest, name = [c for c in docs.columns if c not in {f.split()[0] for f in FOUND.split(", ")}], uuid.uuid4().hex

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _built:
            _built.clear()
            _built[name] = Phrases(block.value, window)
        phrases = _built[name]
        for batch in batches:
            for some in text_slices(batch, "text"):
                yield _marked(some, phrases, rest, first, last, keep)

    return mark


def _marked(some: pa.RecordBatch, phrases: Phrases, rest: list[str], first: bool, last: bool, keep: bool) -> pa.RecordBatch:
    data, offsets = text_bytes(some.column("text"))
    start, end, row, word = words(data, offsets)
    begin, final, hit_row, item = phrases.search(row, word)
    n = some.num_rows
    change = np.bincount(begin, minlength=len(row) + 1) - np.bincount(final + 1, minlength=len(row) + 1)
    hit = np.cumsum(change[: len(row)]) > 0
    base = np.searchsorted(row, np.arange(n))
    pairs = np.unique(np.c_[hit_row, item], axis=0) if len(item) else np.zeros((0, 2), np.int64)
    items: list[list[str]] = [[] for _ in range(n)]
    for r, i in pairs.tolist():
        items[r].append(phrases.names[i])
    if not first:
        for r, (spans, names) in enumerate(zip(some.column("spans").to_pylist(), some.column("items").to_pylist(), strict=True)):
            items[r] += names
            for s in spans:
                hit[base[r] + s["first"] : base[r] + s["last"] + 1] = True
    opens = np.flatnonzero(hit & np.r_[True, ~hit[:-1] | (row[1:] != row[:-1])]) if len(hit) else np.zeros(0, np.int64)
    closes = np.flatnonzero(hit & np.r_[~hit[1:] | (row[1:] != row[:-1]), True]) if len(hit) else np.zeros(0, np.int64)
    spans: list[list[dict]] = [[] for _ in range(n)]
    for r, a, b in zip(row[opens].tolist(), opens.tolist(), closes.tolist(), strict=True):
        spans[r].append({"first": a - int(base[r]), "last": b - int(base[r])})
    clean = pa.nulls(n, pa.string())
    if last and keep:
        clean = _without(some.column("text"), data, offsets, start[opens], end[closes])
    found = [
        pa.array(np.bincount(row, minlength=n)),
        pa.array(np.bincount(row[hit], minlength=n)),
        pa.array([sorted(set(x) - {None}) for x in items], pa.list_(pa.string())),
        pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        clean,
    ]
    return pa.RecordBatch.from_arrays([*map(some.column, rest), *found], [*rest, "n_words", "n_hit", "items", "spans", "clean_text"])


def _without(column: pa.Array, data: np.ndarray, offsets: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts without the byte ranges ``begin .. end``; a line break stands where a passage was."""
    if not len(begin):
        return column.cast(pa.string())
    keep = np.ones(len(data), bool)
    for a, b in zip(begin.tolist(), end.tolist(), strict=True):
        keep[a + 1 : b] = False
    data = data.copy()
    data[begin] = 10
    bounds = np.r_[0, np.cumsum(keep)][offsets].astype(np.int32)
    return pa.StringArray.from_buffers(
        len(column), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data[keep])), _validity(column), column.null_count
    )


def _validity(column: pa.Array):
    if not column.null_count:
        return None
    return pa.py_buffer(np.packbits(column.is_valid().to_numpy(zero_copy_only=False), bitorder="little"))
