"""Encode and decode a corpus with a SentencePiece model.

Texts are split into words at boundaries that no piece can span, so a word's encoding is independent
of its context. Each distinct word is segmented once by the relational lattice. Token ids are then
broadcast for a bounded number of the most frequent words and joined for the rest. That join is the
only time the texts are shuffled, and they are compressed beforehand.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    collect_set,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from wharfline.llm import arrays, lattice
from wharfline.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_with_key, unpack_row
from wharfline.llm.frequent import is_frequent
from wharfline.llm.piece_table import NORMAL, SPACE_MARKER, PieceTable
from wharfline.llm.words import span_hashes
from wharfline.llm.workspace import CheckpointWorkspace, store
from wharfline.operators.joins import lookup

# Longer words are never broadcast, so capping the word count also caps the broadcast size.
_BROADCAST_WORD_BYTES = 64
# A word's lattice is stored in a single row and takes up to a few kilobytes per character.
MAX_WORD_LENGTH = 2**17
_SLICE_BYTES = 2 * arrays.SLICE_BYTES
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class _WordSplitter:
    breaks: np.ndarray
    leading_space: bool

    def __call__(
        self, texts: pa.Array
    ) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
        """Return the distinct words, each occurrence's dictionary index, and per-text offsets."""
        texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), SPACE_MARKER, " "
        )
        if self.leading_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        data, offsets = arrays.text_bytes(texts)
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = self.breaks[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        oversized = np.flatnonzero(np.diff(boundaries) > MAX_WORD_LENGTH)
        for start, end in zip(boundaries[oversized], boundaries[oversized + 1]):
            char_starts = start + np.flatnonzero((data[start:end] & 0xC0) != 0x80)
            boundaries = np.union1d(boundaries, char_starts[::MAX_WORD_LENGTH])
        words = arrays.to_texts(data, boundaries).dictionary_encode()
        return (
            words.dictionary,
            words.indices.to_numpy(),
            boundaries.searchsorted(offsets),
        )


class _CommonWords(NamedTuple):
    """A broadcast lookup table of frequent words and their token ids, sorted by word hash."""

    hashes: np.ndarray
    words: pa.StringArray
    ids: pa.ListArray

    @classmethod
    def collect(cls, segmented: DataFrame) -> Self:
        words, ids = (
            col.combine_chunks() for col in segmented.select("word", "ids").toArrow()
        )
        hashes = _hash_words(words)
        order = hashes.argsort()
        return cls(
            hashes[order], words.take(order), ids.take(order).cast(_TOKEN_IDS_TYPE)
        )

    def find(self, words: pa.StringArray) -> pa.Array:
        """Return each word's index in the table, or null if it is missing."""
        # Search in sorted order for CPU cache locality.
        query_hashes, inverse = np.unique(_hash_words(words), return_inverse=True)
        indices = self.hashes.searchsorted(query_hashes)[inverse]
        indices = pa.array(indices, mask=indices == len(self.hashes))
        return pc.if_else(pc.equal(self.words.take(indices), words), indices, None)


class _Decoder:
    def __init__(self, table: PieceTable) -> None:
        self._invalid = len(table.pieces)
        self._spellings = pa.concat_arrays(
            [table.spellings(), pa.array(["\ufffd".encode()])]
        )
        starts_with_space = [
            kind == NORMAL and text[0] == " " for text, _, kind in table.pieces
        ]
        self._has_added_space = (
            np.array([*starts_with_space, False]) & table.leading_space
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids, offsets = arrays.from_lists(id_lists)
        ids = ids.fill_null(self._invalid).to_numpy()
        ids = np.where((ids < 0) | (ids > self._invalid), self._invalid, ids)
        data, bounds = arrays.text_bytes(self._spellings.take(ids))
        starts = bounds[offsets[:-1]]
        ends = bounds[offsets[1:]]
        non_empty = starts < ends
        starts[non_empty] += self._has_added_space[
            ids[arrays.row_indices_at(bounds, starts[non_empty])]
        ]
        texts = [
            str(data[start:end], "utf-8", "replace") for start, end in zip(starts, ends)
        ]
        return arrays.propagate_nulls(id_lists, pa.array(texts, pa.string()))


def encode(
    docs: DataFrame,
    table: PieceTable,
    verify: bool = False,
    broadcast_words: int = 2**19,
) -> DataFrame:
    """Encode each row's text, adding ``token_ids`` and ``n_tokens`` columns.

    With ``verify``, a ``round_trip`` column reports whether the ids decode to the original text.
    Existing columns with these names are overwritten. Empty text yields an empty array and null
    text yields null. Unigram models break ties in favour of the path with the longer last piece.
    Duplicate rows and null ids are encoded normally, and empty input yields an empty result.
    ``broadcast_words`` caps the number of words broadcast and does not affect the results.

    Texts are never truncated. A word longer than ``MAX_WORD_LENGTH`` characters is encoded in
    chunks of that length, so no piece spans a chunk boundary. It still decodes losslessly.
    """
    splitter = _WordSplitter(table.breaks(), table.leading_space)
    decoder = _Decoder(table)
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        words = workspace.keep(_count_words(docs, splitter)).orderBy("word")
        words = workspace.keep(
            words.withColumn("word_id", monotonically_increasing_id())
        )
        segmented = workspace.keep(
            words.join(lattice.segment(words, table, workspace), "word_id")
        )
        is_short = octet_length("word") <= _BROADCAST_WORD_BYTES
        common = _CommonWords.collect(
            segmented.filter(is_frequent(words, broadcast_words) & is_short)
        )
        common = docs.sparkSession.sparkContext.broadcast(tuple(common))
        occurrences = lookup(
            _find_rare_words(docs, splitter, common), segmented, ["word"]
        )
        ordered_ids = sort_array(collect_set(struct("place", "ids")))["ids"]
        rare_by_doc = store(
            occurrences.groupBy(*DOC_KEY).agg(ordered_ids.alias("rare"))
        )

    @arrow_udf("text string, token_ids array<int>, round_trip boolean")
    def encode_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for compressed, sizes, rare_ids in batches:
            for rows in arrays.slices_by_size(sizes, _SLICE_BYTES):
                texts = _map_to_binary(zlib.decompress, compressed[rows]).view(
                    pa.string()
                )
                ids = _assemble_token_ids(
                    texts, rare_ids[rows], splitter, _CommonWords(*common.value)
                )
                matches = pc.equal(decoder(ids), texts) if verify else ids.is_valid()
                yield arrays.struct(
                    text=texts, token_ids=ids, round_trip=matches.fill_null(True)
                )

    @arrow_udf("binary")
    def compress_texts(texts: pa.Array) -> pa.Array:
        return _map_to_binary(partial(zlib.compress, level=1), texts)

    row = struct("*").withField("text", compress_texts("text")).alias("row")
    joined = lookup(
        select_with_key(docs, row, octet_length("text").alias("size")),
        rare_by_doc,
        DOC_KEY,
        "left",
    )
    joined = joined.withColumn("encoded", encode_batches("row.text", "size", "rare"))
    output_cols = {name: F.col("encoded")[name] for name in ("text", "token_ids")}
    output_cols["n_tokens"] = array_size("encoded.token_ids").cast("long")
    return unpack_row(
        joined,
        output_cols | ({"round_trip": F.col("encoded.round_trip")} if verify else {}),
    )


def decode(token_ids: Column, table: PieceTable) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    The result matches the original text, except that U+2581, the model's space marker, decodes to
    a space. Control pieces produce no output. Invalid UTF-8 bytes, null ids and out-of-vocabulary
    ids decode to U+FFFD.
    """
    decoder = _Decoder(table)

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    return decode_batch(token_ids)


def _assemble_token_ids(
    texts: pa.Array,
    rare_ids: pa.ListArray,
    splitter: _WordSplitter,
    common: _CommonWords,
) -> pa.ListArray:
    """Merge the broadcast ids of common words and the joined ids of rare words in text order."""
    distinct_words, indices, offsets = splitter(texts)
    common_ids = common.ids.take(common.find(distinct_words))
    indices = indices.copy()
    is_rare = common_ids.is_null().to_numpy(zero_copy_only=False)[indices]
    encodings = pa.concat_arrays([common_ids, rare_ids.flatten().cast(_TOKEN_IDS_TYPE)])
    indices[is_rare] = np.arange(len(common_ids), len(encodings))
    ids, bounds = arrays.from_lists(encodings.take(indices))
    return arrays.propagate_nulls(texts, arrays.to_lists(ids, bounds[offsets]))


def _map_to_binary(
    convert: Callable[[bytes], bytes], values: pa.Array
) -> pa.BinaryArray:
    raw_values = values.cast(pa.binary()).to_pylist()
    return pa.array(
        [None if value is None else convert(value) for value in raw_values], pa.binary()
    )


def _hash_words(words: pa.StringArray) -> np.ndarray:
    data, offsets = arrays.text_bytes(words)
    return span_hashes(data, offsets[:-1], offsets[1:], seed=0)


def _count_words(docs: DataFrame, splitter: _WordSplitter) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, _SLICE_BYTES):
            distinct_words, indices, _ = splitter(batch["text"])
            yield pa.record_batch(
                {"word": distinct_words, "count": np.bincount(indices)}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _find_rare_words(
    docs: DataFrame, splitter: _WordSplitter, common: Broadcast
) -> DataFrame:
    """Return each occurrence of a non-broadcast word, with ``DOC_KEY`` and position (``place``)."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, _SLICE_BYTES):
            distinct_words, indices, offsets = splitter(batch["text"])
            is_rare = _CommonWords(*common.value).find(distinct_words).is_null()
            positions = np.flatnonzero(is_rare.to_numpy(zero_copy_only=False)[indices])
            rows = arrays.row_indices_at(offsets, positions)
            occurrences = {
                "place": positions - offsets[rows],
                "word": distinct_words.take(indices[positions]),
            }
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in DOC_KEY} | occurrences
            )

    return select_with_key(docs, "text").mapInArrow(
        extract_rare_words, f"{DOC_KEY_SCHEMA}, place long, word string"
    )
