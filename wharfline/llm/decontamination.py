"""Benchmark decontamination using spaced seeds, which tolerate word substitutions.

A document overlaps a benchmark item if, once aligned, 13 words match within a window of at most 17.
This covers every shared 13-gram, as well as passages with every fourth word substituted. A spaced
seed is a mask that selects six words from a short window and ignores the rest. Documents are joined
to the benchmark on seed hashes, and each candidate match is verified against the surrounding words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
)

from wharfline.functions.evaluation import evaluate_once
from wharfline.llm import arrays
from wharfline.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_with_key,
    unpack_row,
    join_results,
)
from wharfline.llm.words import Words
from wharfline.llm.workspace import CheckpointWorkspace, store
from wharfline.operators.joins import lookup

MIN_MATCHES = 13
SPAN_WORDS = 17
# Shorter items are common phrases rather than test questions.
MIN_ITEM_WORDS = 8

# For any four mismatches in 17 words, at least one mask can be placed to select only matching words.
SEED_MASKS = ("111111", "11010111", "11101011", "111001101", "110110101")

# Cap the Bloom filter of benchmark seeds at 32 MB. Saturation only adds false positives.
_MAX_FILTER_WORDS = 2**22
_FILTER_PROBE_SHIFTS = (58, 52, 46, 40)

_SEEDS_SCHEMA = "words array<long>, seeds array<struct<seed: long, place: long>>"
_EXCERPT_KEY = (*DOC_KEY, "origin")


def mark_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add a ``contaminated`` flag and an array of benchmark ``overlaps`` to every row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased alphanumeric
    runs, so punctuation and formatting are ignored. Items under 13 words must match in full, and
    items under 8 are skipped. Each overlap contains the ``item_id``, the half-open word range
    ``start`` to ``end`` in the document, the number of ``matched`` words, and the item length
    ``item_words``. Existing ``contaminated`` and ``overlaps`` columns are overwritten.

    Texts are never truncated. Null and empty texts match nothing, and null ids are treated like
    any other id. Duplicate documents are all flagged. A duplicate item is reported once, while
    identical items with different ids are reported separately. An empty benchmark flags nothing.
    """
    overlaps = coalesce("overlaps", array())
    joined = join_results(docs, _find_overlaps(docs, benchmark))
    return unpack_row(
        joined, {"contaminated": isnotnull("overlaps"), "overlaps": overlaps}
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that ``mark_contaminated`` would flag and return the rest unchanged."""
    return (
        join_results(docs, _find_overlaps(docs, benchmark))
        .filter("overlaps IS NULL")
        .select("row.*")
    )


def _find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        items = workspace.keep(_prepare_items(benchmark))
        item_seeds = items.selectExpr(
            "item", "size(words) AS item_words", "inline(seeds) AS (seed, item_place)"
        )
        excerpts = workspace.keep(
            _extract_excerpts(docs, _build_bloom_filter(item_seeds))
        )
        alignments = (
            excerpts.select(*_EXCERPT_KEY, inline("seeds"))
            .join(item_seeds, "seed")
            .selectExpr(
                *_EXCERPT_KEY, "item", "item_words", "int(place - item_place) AS shift"
            )
            .distinct()
        )
        # An excerpt may contain an entire benchmark, so slice out only the words each alignment needs.
        aligned = lookup(alignments, excerpts.drop("seeds"), _EXCERPT_KEY).selectExpr(
            *DOC_KEY,
            "item",
            "slice(words, greatest(shift, 0) + 1, item_words) AS words",
            "origin + greatest(shift, 0) AS origin",
            "least(shift, 0) AS shift",
        )
        aligned = lookup(
            aligned, items.selectExpr("item", "item_id", "words AS wanted"), ["item"]
        )
        overlaps = sort_array(collect_list("overlap")).alias("overlaps")
        return store(_verify_alignments(aligned).groupBy(*DOC_KEY).agg(overlaps))


def _verify_alignments(aligned: DataFrame) -> DataFrame:
    """Return overlaps between item words (``wanted``) and excerpt ``words`` at offset ``shift``."""
    match_positions = """filter(
        sequence(greatest(0, -shift), least(size(wanted), size(words) - shift) - 1),
        place -> wanted[place] = words[place + shift])"""
    dense_window_starts = """array_compact(transform(
        agreeing,
        (place, rank) -> if(get(agreeing, rank + needed - 1) - place < span, rank, NULL)))"""
    overlap = """struct(
        item_id,
        origin + shift + agreeing[first] AS start,
        origin + shift + agreeing[last] + 1 AS `end`,
        last - first + 1 AS matched,
        size(wanted) AS item_words) AS overlap"""
    return (
        aligned.withColumn("agreeing", expr(match_positions))
        .withColumn("needed", least(F.size("wanted"), lit(MIN_MATCHES)))
        .withColumn(
            "span",
            when(col("needed") == MIN_MATCHES, SPAN_WORDS).otherwise(col("needed")),
        )
        .withColumn("dense", evaluate_once(expr(dense_window_starts)))
        .filter("size(dense) > 0")
        .selectExpr(
            "*", "array_min(dense) AS first", "array_max(dense) + needed - 1 AS last"
        )
        .selectExpr(*DOC_KEY, overlap)
    )


def _prepare_items(benchmark: DataFrame) -> DataFrame:
    """Return deduplicated benchmark items with a surrogate key, word hashes and seeds."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = Words.normalised(batch["text"])
            hashes = words.hashes()
            seeds, positions = _compute_seeds(hashes, words.offsets, seed_filter=None)
            columns = _build_span_columns(
                hashes, seeds, positions, words.offsets[:-1], words.offsets[1:]
            )
            yield pa.record_batch({"item_id": batch["item_id"]} | columns)

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .mapInArrow(hash_items, f"item_id {id_type}, {_SEEDS_SCHEMA}")
        .filter(F.size("words") >= MIN_ITEM_WORDS)
        .withColumn("item", monotonically_increasing_id())
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of the benchmark seeds.

    A seed's low bits select a 64-bit word, and its high bits select four bits within that word.
    """
    size = min(1 << (4 * item_seeds.count()).bit_length(), _MAX_FILTER_WORDS)
    bits = " | ".join(
        f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in _FILTER_PROBE_SHIFTS
    )
    by_word = item_seeds.groupBy(col("seed").bitwiseAND(size - 1).alias("word"))
    nonzero_words = by_word.agg(expr(f"bit_or({bits}) AS bits")).toArrow()
    filter_words = np.zeros(size, dtype=np.int64)
    filter_words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return filter_words


def _extract_excerpts(docs: DataFrame, seed_filter: np.ndarray) -> DataFrame:
    """Extract the document spans around Bloom filter hits, so only those spans are shuffled."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = Words.normalised(batch["text"])
            hashes, offsets = words.hashes(), words.offsets
            seeds, positions = _compute_seeds(hashes, offsets, broadcast_filter.value)
            rows = arrays.row_indices_at(offsets, positions)
            window_starts = np.maximum(positions - SPAN_WORDS, offsets[rows])
            window_ends = np.minimum(positions + SPAN_WORDS, offsets[rows + 1])
            starts, ends = arrays.find_runs(
                arrays.coverage_mask(window_starts, window_ends, len(hashes)), offsets
            )
            rows = arrays.row_indices_at(offsets, starts)
            key_columns = {name: batch[name].take(rows) for name in DOC_KEY}
            key_columns["origin"] = starts - offsets[rows]
            yield pa.record_batch(
                key_columns
                | _build_span_columns(hashes, seeds, positions, starts, ends)
            )

    excerpts = select_with_key(docs, "text").mapInArrow(
        extract_spans, f"{DOC_KEY_SCHEMA}, origin long, {_SEEDS_SCHEMA}"
    )
    return excerpts.dropDuplicates(list(_EXCERPT_KEY))


def _compute_seeds(
    hashes: np.ndarray, offsets: np.ndarray, seed_filter: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return seed hashes and their positions, sorted by position.

    Seeds that cross a text boundary or fail the optional Bloom filter are dropped.
    """
    all_seeds, all_positions = [], []
    for mask_index, mask in enumerate(SEED_MASKS):
        seeds = np.full(
            max(len(hashes) - len(mask) + 1, 0), mask_index, dtype=np.uint64
        )
        for offset in (offset for offset, digit in enumerate(mask) if digit == "1"):
            seeds *= arrays.GOLDEN_GAMMA
            seeds += hashes[offset : offset + len(seeds)]
        seeds = seeds.view(np.int64)
        positions = (
            np.arange(len(seeds))
            if seed_filter is None
            else _probe_bloom_filter(seeds, seed_filter)
        )
        positions = positions[
            positions + len(mask)
            <= offsets[arrays.row_indices_at(offsets, positions) + 1]
        ]
        all_seeds.append(seeds[positions])
        all_positions.append(positions)
    order = np.argsort(np.concatenate(all_positions), kind="stable")
    return np.concatenate(all_seeds)[order], np.concatenate(all_positions)[order]


def _probe_bloom_filter(seeds: np.ndarray, seed_filter: np.ndarray) -> np.ndarray:
    filter_words = seed_filter[seeds & (len(seed_filter) - 1)]
    positions = np.flatnonzero(filter_words != 0)
    for shift in _FILTER_PROBE_SHIFTS:
        positions = positions[
            (filter_words[positions] >> ((seeds[positions] >> shift) & 63)) & 1 == 1
        ]
    return positions


def _build_span_columns(
    hashes: np.ndarray,
    seeds: np.ndarray,
    positions: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict[str, pa.Array]:
    """Build the ``words`` and ``seeds`` columns, with seed positions relative to each span's start."""
    words = hashes[arrays.concat_ranges(starts, ends - starts)].view(np.int64)
    seed_offsets = np.append(positions.searchsorted(starts), len(positions))
    seed_structs = arrays.struct(
        seed=seeds, place=positions - starts[arrays.row_indices(seed_offsets)]
    )
    return {
        "words": arrays.to_lists(words, arrays.lengths_to_offsets(ends - starts)),
        "seeds": arrays.to_lists(seed_structs, seed_offsets),
    }
