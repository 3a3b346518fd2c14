"""Token ids of documents in ORC files, ordered by document id.

ORC keeps each document's ids as run-length encoded integers in stripes. Row
indexes and Bloom filters on ``doc_id`` let a reader skip stripes that hold none
of the documents it asks for, and stripes are read in parallel.

Rules for odd input: a null or empty text holds the end id alone; null document
ids come first; rows that repeat a document id are kept, ordered by their text's
hash; an empty table gives an empty file set. Other columns are not stored.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.arrow_text import gather, text_bytes, text_slices

STRIPE_BYTES = 16 << 20
FILE_TEXT_BYTES = 32 << 20
CACHED_PIECES = 400_000
ENCODED_AT_ONCE = 4 << 20
FILE_SCHEMA = "doc_id long, file_part int, start_in_part long, n_tokens long, ids array<int>"


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces it has met.

    Byte-level BPE splits a text into pretokens first. Texts are cut where one
    surely begins, each distinct piece is encoded once, and the ids of a text are
    those of its pieces. When too many pieces are known, those met only once go.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # A normalizer, or an added token that is a word, is known to the whole tokenizer only.
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._plain = self._tokenizer.normalizer is None and not any(map(_ONE_WORD, added))
        # How the vocabulary spells the bytes of a letter or space.
        self._spelling = {ord(c): self._tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in " " + _LATIN} if self._plain else {}
        self._known = pa.array([], pa.large_string())
        self._length, self._ids, self._met_again = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, bool)

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece; one word is one pretoken, so it goes straight to the BPE model."""
        merge, spelling = self._tokenizer.model.tokenize, self._spelling
        ids = [[t.id for t in merge(p.translate(spelling))] if self._plain and _ONE_WORD(p) else None for p in pieces]
        rest = [k for k, found in enumerate(ids) if found is None]
        for k, e in zip(rest, self._tokenizer.encode_batch_fast([pieces[k] for k in rest], add_special_tokens=False), strict=True):
            ids[k] = e.ids
        return ids

    def _learn(self, pieces: pa.Array) -> None:
        encoded = self._encode_pieces(pieces.to_pylist())
        length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self._known = pa.concat_arrays([self._known, pieces])
        self._length = np.r_[self._length, length]
        self._ids = np.r_[self._ids, np.fromiter(chain.from_iterable(encoded), np.int32, int(length.sum()))]
        self._met_again = np.r_[self._met_again, np.zeros(len(pieces), bool)]

    def _forget(self) -> None:
        """Keep the pieces met again since the last time, or none if they alone take half of the room."""
        keep = self._met_again
        if 2 * np.count_nonzero(keep) > CACHED_PIECES:
            keep = np.zeros(len(keep), bool)
        self._ids = self._ids[np.repeat(keep, self._length)]
        self._known, self._length = self._known.filter(pa.array(keep)), self._length[keep]
        self._met_again = np.zeros(len(self._length), bool)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, one after another, and the number of ids in each row."""
        data, offsets = text_bytes(column)
        if len(data) == 0:
            return np.zeros(0, np.int32), np.zeros(len(column), np.int64)
        starts = _piece_starts(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.r_[starts, len(data)].astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))
        ).dictionary_encode()
        if len(self._known) > CACHED_PIECES:
            self._forget()
        found = pc.index_in(pieces.dictionary, value_set=self._known)
        known = found.fill_null(-1).to_numpy()
        self._met_again[known[known >= 0]] = True
        if found.null_count:
            known = known.copy()
            known[known < 0] = len(self._known) + np.arange(found.null_count)
            self._learn(pieces.dictionary.filter(found.is_null()))
        number = known[pieces.indices.to_numpy()]
        length = self._length[number]
        ids = self._ids[gather((np.cumsum(self._length) - self._length)[number], length)]
        before = np.r_[0, np.cumsum(length)]
        bounds = before[np.searchsorted(starts, offsets)]
        return ids, np.diff(bounds)


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, and places where a pretoken surely begins.

    These are a space that follows no white space, a sign or line break after an
    ASCII letter, a line break after any visible ASCII character, and an ASCII
    letter after such a line break.
    """
    pair = data.astype(np.uint16)
    pair[1:] |= pair[:-1] << 8
    kind = _CUTS[pair]
    cut = kind == _SURE
    at = np.flatnonzero(kind > _SURE)
    at = at[at > 1]
    lead = data[at - 2]
    cut[at] = np.where(kind[at] == _AFTER_TWO_BYTES, (lead > 0xC2) & (lead < 0xE0), (lead > 32) & (lead < 127))
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def _cuts() -> np.ndarray:
    """For each byte and the one before it: whether a pretoken begins there, or what the byte before both decides."""
    letter, sign, seen = np.zeros((3, 256), bool)
    letter[65:91] = letter[97:123] = True
    sign[33:48] = sign[58:65] = sign[91:97] = sign[123:127] = True
    # Added tokens are matched before pretokens are; their text stays in one piece.
    sign[[60, 62, 124]] = False
    seen[33:127] = True
    cuts = np.zeros((256, 256), np.uint8)
    cuts[np.ix_(letter, sign)] = cuts[seen, 32] = cuts[seen, 10] = _SURE
    cuts[128:, 32] = _AFTER_TWO_BYTES
    cuts[10, letter] = _AFTER_SEEN
    return cuts.ravel()


_SURE, _AFTER_TWO_BYTES, _AFTER_SEEN = 1, 2, 3
_CUTS = _cuts()
_LATIN = "".join(c for c in map(chr, range(0x250)) if c.isalpha())
_ONE_WORD = re.compile(f" ?[{_LATIN}]+").fullmatch


_encoders: dict[str, PieceEncoder] = {}


def _encoder(tokenizer_file: str) -> PieceEncoder:
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write ``docs`` (doc_id, text) as token ids with ``end_id`` after each document to new ORC files in ``path``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, done = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for some in text_slices(batch, "text", ENCODED_AT_ONCE):
                ids, length = encoder.encode(some.column("text"))
                bounds = np.r_[0, np.cumsum(length + 1)]
                with_end = np.full(int(bounds[-1]), end_id, np.int32)
                keep = np.ones(len(with_end), bool)
                keep[bounds[1:] - 1] = False
                with_end[keep] = ids
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id").cast(pa.int64()),
                        pa.array(np.full(some.num_rows, part, np.int32)),
                        pa.array(done + bounds[:-1]),
                        pa.array(length + 1),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(with_end)),
                    ],
                    ["doc_id", "file_part", "start_in_part", "n_tokens", "ids"],
                )
                done += int(bounds[-1])

    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = 1 + total // FILE_TEXT_BYTES
    (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .repartitionByRange(int(files), "doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
        .select("doc_id", "text")
        .mapInArrow(encode, FILE_SCHEMA)
        .write.option("compression", "zstd")
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", 1000)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", 0.01)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path`` with their ids and ``start``, the number of ids in all documents before each."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    sizes = rows.groupBy("file_part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("file_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("file_part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("base"))
    # One row for each file of about FILE_TEXT_BYTES, so a petabyte of text has some hundred megabytes of them.
    return rows.join(F.broadcast(bases), "file_part").select(
        "doc_id", (F.col("base") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``: the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<u4")).cast("B")
            at = ids.offsets.to_numpy() * 4
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            names = ["doc_id", "start", "n_tokens"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(crc, pa.int64())], [*names, "ids_crc32"])

    return tokens.mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
