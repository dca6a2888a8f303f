"""Exact substring deduplication: use recompression to find and remove long repeated passages.

Recompression assigns each window of words a high-level symbol as its anchor, and identical windows
get the same anchor. If an anchor occurs only once in the corpus, all of its windows are unique.
Passages with shared anchors are extracted and deduplicated, and only their windows are verified
individually, using a 128-bit fingerprint of their words.

Both stages identify unique windows rather than duplicates. This needs only a count and no join, so
map-side aggregation emits one row per task for a passage, however many copies it has.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    flatten,
    lit,
    md5,
    struct,
)

from wharfline.llm import arrays
from wharfline.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_with_key,
    unpack_row,
    join_results,
)
from wharfline.llm.recompression import NO_ANCHOR, window_anchors
from wharfline.llm.words import Words
from wharfline.llm.workspace import CheckpointWorkspace, store
from wharfline.operators.joins import lookup

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including repeats within a document, so no tie-breaking is needed and duplicate rows
    lose their entire text. Each word is removed along with its trailing whitespace. Texts are
    searched in full, regardless of length.

    Returns every row with its deduplicated ``text``, plus ``n_words``, ``n_removed`` and
    ``removed_spans`` (half-open ranges of word indices). Existing columns with these names are
    overwritten. Null text has no words and stays null. Null ids are processed normally, and empty
    input yields an empty result.
    """
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        texts = select_with_key(docs, "text")
        anchors = _find_anchors(texts, window).withColumn("copies", lit(1))
        known_unique = workspace.keep(
            _collect_ranges_by_document(_filter_singletons(anchors, "name"))
        )
        candidates = workspace.keep(
            _find_candidate_passages(
                lookup(texts, known_unique, DOC_KEY, "left"), window
            )
        )
        verified = _filter_singletons(
            _fingerprint_windows(candidates, window), "digest", "check"
        )
        grouped = known_unique.union(
            _collect_ranges_by_document(verified.withColumn("windows", lit(1)))
        ).groupBy(*DOC_KEY)
        unique_ranges = store(
            grouped.agg(flatten(collect_list("unique")).alias("unique"))
        )

    @arrow_udf(_RESULT_SCHEMA)
    def dedup_batch(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        slices = arrays.text_slices(texts)
        return pa.concat_arrays(
            [
                _remove_duplicate_spans(texts[rows], ranges[rows], window)
                for rows in slices
            ]
        )

    deduped = join_results(docs, unique_ranges).withColumn(
        "cut", dedup_batch("row.text", "unique")
    )
    return unpack_row(
        deduped, {name: col("cut")[name] for name in dedup_batch.returnType.names}
    )


def _filter_singletons(df: DataFrame, *key_cols: str) -> DataFrame:
    """Keep rows whose ``copies`` sum to 1 per key, dropping ``copies`` and the key columns."""
    value_aggs = [
        F.max(name).alias(name) for name in df.drop("copies", *key_cols).columns
    ]
    counts = df.groupBy(*key_cols).agg(F.sum("copies").alias("copies"), *value_aggs)
    return counts.filter("copies = 1").drop("copies", *key_cols)


def _collect_ranges_by_document(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(*DOC_KEY).agg(
        collect_list(struct("start", "windows")).alias("unique")
    )


def _find_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per range of consecutive windows that share the same anchor occurrence."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = Words.between_spaces(batch["text"])
            # Recompressing the concatenated texts is safe: an anchor depends only on its window.
            hashes, anchors = window_anchors(words.hashes(), window)
            positions = np.flatnonzero(_window_start_mask(words, window))
            positions = positions[anchors[positions] != NO_ANCHOR]
            anchors = anchors[positions]
            rows = arrays.row_indices(words.offsets)[positions]
            is_start = (np.diff(anchors, prepend=NO_ANCHOR) != 0) | (
                np.diff(positions, prepend=0) > 1
            )
            starts = np.flatnonzero(is_start)
            ranges = {
                "name": hashes[anchors[starts]].view(np.int64),
                "windows": np.diff(starts, append=len(positions)).astype(np.int32),
            }
            yield pa.record_batch(
                _location_columns(batch, words, rows[starts], positions[starts])
                | ranges
            )

    return texts.mapInArrow(
        extract_anchors, f"{DOC_KEY_SCHEMA}, start int, name long, windows int"
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Extract the passages formed by runs of windows not yet known to be ``unique``.

    Returns one row per distinct ``text``, with its occurrence count in ``copies``.
    """

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = Words.between_spaces(batch["text"])
            is_candidate = _uncovered_window_mask(words, batch["unique"], window)
            starts, ends = arrays.find_runs(is_candidate, words.offsets)
            bounds = zip(words.starts[starts], words.ends[ends + window - 2])
            passages = pa.array(
                [words.data[low:high].tobytes() for low, high in bounds], "string"
            )
            rows = arrays.row_indices_at(words.offsets, starts)
            yield pa.record_batch(
                _location_columns(batch, words, rows, starts) | {"text": passages}
            )

    passages = texts.mapInArrow(
        extract_passages, f"{DOC_KEY_SCHEMA}, start int, text string"
    )
    first = F.min(struct(*passages.columns)).alias("first")
    deduped = passages.groupBy(md5("text")).agg(first, count("*").alias("copies"))
    return deduped.select("first.*", "copies")


def _fingerprint_windows(passages: DataFrame, window: int) -> DataFrame:
    """Return one fingerprint row per passage window, with ``start`` relative to the document."""

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = Words.between_spaces(batch["text"])
            positions = np.flatnonzero(_window_start_mask(words, window))
            rows = arrays.row_indices_at(words.offsets, positions)
            columns = _location_columns(batch, words, rows, positions) | {
                "copies": batch["copies"].take(rows)
            }
            columns["start"] += batch["start"].to_numpy()[rows]
            for seed, name in enumerate(("digest", "check")):
                hashes = arrays.window_hashes(words.hashes(seed), window)
                columns[name] = hashes[positions].view(np.int64)
            yield pa.record_batch(columns)

    schema = f"{DOC_KEY_SCHEMA}, start int, copies long, digest long, check long"
    return passages.mapInArrow(fingerprint_partition, schema)


def _location_columns(
    batch: pa.RecordBatch, words: Words, rows: np.ndarray, positions: np.ndarray
) -> dict:
    starts = (positions - words.offsets[rows]).astype(np.int32)
    return {name: batch[name].take(rows) for name in DOC_KEY} | {"start": starts}


def _window_start_mask(words: Words, window: int) -> np.ndarray:
    """Return a mask of the words that start a full window within their own text."""
    return (
        np.repeat(words.offsets[1:], words.counts) - np.arange(len(words.starts))
        >= window
    )


def _uncovered_window_mask(
    words: Words, unique_ranges: pa.ListArray, window: int
) -> np.ndarray:
    """Return a mask of the window starts not covered by their text's ``unique_ranges``."""
    ranges, offsets = arrays.from_lists(unique_ranges)
    starts = (
        ranges.field("start").to_numpy() + words.offsets[arrays.row_indices(offsets)]
    )
    ends = starts + ranges.field("windows").to_numpy()
    is_covered = arrays.coverage_mask(starts, ends, len(words.starts))
    return _window_start_mask(words, window) & ~is_covered


def _remove_duplicate_spans(
    texts: pa.Array, unique_ranges: pa.ListArray, window: int
) -> pa.StructArray:
    words = Words.between_spaces(texts)
    duplicate_starts = np.flatnonzero(
        _uncovered_window_mask(words, unique_ranges, window)
    )
    is_removed = arrays.coverage_mask(
        duplicate_starts, duplicate_starts + window, len(words.starts)
    )
    starts, ends = arrays.find_runs(is_removed, words.offsets)
    rows = arrays.row_indices_at(words.offsets, starts)
    span_offsets = np.searchsorted(starts, words.offsets)

    text_ends = words.text_offsets[1:] - 1
    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_lengths = np.minimum(next_word_starts, text_ends[rows]) - byte_starts
    remaining = np.delete(
        words.data,
        np.append(arrays.concat_ranges(byte_starts, byte_lengths), text_ends),
    )
    lengths = (
        np.diff(words.text_offsets) - 1 - arrays.row_sums(byte_lengths, span_offsets)
    )
    spans = arrays.struct(
        start=(starts - words.offsets[rows]).astype(np.int32),
        end=(ends - words.offsets[rows]).astype(np.int32),
    )
    return arrays.struct(
        text=arrays.propagate_nulls(
            texts, arrays.to_texts(remaining, arrays.lengths_to_offsets(lengths))
        ),
        n_words=words.counts,
        n_removed=arrays.row_sums(ends - starts, span_offsets),
        removed_spans=arrays.to_lists(spans, span_offsets),
    )
