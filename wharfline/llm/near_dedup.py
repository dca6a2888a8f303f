"""Near-duplicate document detection using MinHash LSH and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which every MinHash sample flips
one bit. Samples shared by two documents cancel in the XOR of their sketches, so its population
count estimates the symmetric difference, most accurately when that is small. Here 512 samples are
compressed into 128 bytes. A second sketch, built from the shingles, gives a guaranteed bound on
the difference that is tight for short texts. Both sketches prefilter the LSH candidate pairs, and
only pairs that pass are verified against their full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    first,
    greatest,
    isnull,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from wharfline.llm import arrays, buckets, union_find
from wharfline.llm.buckets import BITMAP_WORDS
from wharfline.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_with_key,
    join_results,
)
from wharfline.llm.words import Words
from wharfline.llm.workspace import CheckpointWorkspace, store
from wharfline.operators.joins import lookup

_NUM_PERMUTATIONS = 512
_NUM_BANDS = 36
_SKETCH_BITS = 64 * BITMAP_WORDS

# LSH misses a pair exactly at the threshold at less than this rate, and the prefilter rejects it
# only if its similarity estimate is off by this many standard deviations.
_FALSE_NEGATIVE_RATE = 1e-6
_MARGIN = 5.0

# Texts are verified in blocks limited to roughly this many shingles and 1,000 documents.
_BLOCK_WEIGHT = 1_000_000
_DOCUMENT_WEIGHT = 1000
_SHINGLE_BATCH_SIZE = 256

_SKETCH_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, doc_id long, n_shingles long, set_digest long, set_check long, "
    "bands array<long>, sketch array<long>, parity array<long>"
)
_SET_KEY = ("set_digest", "set_check")


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and shingling parameters for MinHash LSH."""

    threshold: float = 0.8
    shingle_size: int = 5

    @property
    def rows_per_band(self) -> int:
        """The largest band width that meets the target false negative rate at the threshold."""
        widths = range(1, _NUM_PERMUTATIONS // _NUM_BANDS + 1)
        valid_widths = (
            width
            for width in widths
            if (1 - self.threshold**width) ** _NUM_BANDS <= _FALSE_NEGATIVE_RATE
        )
        return max(valid_widths, default=1)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of each text's distinct shingles, and the row offsets."""
        words = Words.between_spaces(pc.ascii_lower(texts))
        # Zero-pad each text so that one with too few words still yields a single shingle.
        padding = self.shingle_size - 1
        text_starts = words.offsets[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(len(words.starts) + padding * len(texts), dtype=np.uint64)
        padded[arrays.concat_ranges(text_starts, words.counts)] = words.hashes()
        shingle_counts = np.maximum(words.counts - padding, words.counts > 0)
        shingles = arrays.window_hashes(padded, self.shingle_size)[
            arrays.concat_ranges(text_starts, shingle_counts)
        ]
        return arrays.distinct_per_row(
            shingles, arrays.lengths_to_offsets(shingle_counts)
        )


def compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set digest, band hashes and sketches."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            signatures = _minhash_signatures(shingles, offsets)
            band_samples = signatures[:, : _NUM_BANDS * minhash.rows_per_band]
            sketch_columns = {
                "n_shingles": np.diff(offsets),
                "set_digest": arrays.row_sums(shingles, offsets).view(np.int64),
                "set_check": arrays.row_sums(arrays.mix64(shingles), offsets).view(
                    np.int64
                ),
                "bands": _rows(
                    band_samples.reshape(-1, _NUM_BANDS, minhash.rows_per_band).sum(
                        axis=2
                    )
                ),
                "sketch": _odd_sketches(
                    signatures.ravel(), _NUM_PERMUTATIONS * np.arange(len(offsets))
                ),
                "parity": _odd_sketches(shingles, offsets),
            }
            yield pa.record_batch(
                {name: batch[name] for name in (*DOC_KEY, "doc_id")} | sketch_columns
            )

    return select_with_key(docs, col("doc_id").cast("long"), "text").mapInArrow(
        sketch_batches, _SKETCH_SCHEMA
    )


def plausible(profile_a: Column, profile_b: Column, threshold: float) -> Column:
    """Check from their odd sketches whether two documents could meet the similarity threshold."""
    expected_flips = 2 * _NUM_PERMUTATIONS * (1 - threshold)
    sampling_variance = threshold * (1 - threshold) / _NUM_PERMUTATIONS
    collision_variance = (
        _SKETCH_BITS / 4 * math.expm1(4 * expected_flips / _SKETCH_BITS)
        - expected_flips
    ) / 4
    stddev = math.sqrt(sampling_variance + collision_variance / _NUM_PERMUTATIONS**2)
    estimate = estimated_similarity(profile_a["sketch"], profile_b["sketch"])
    is_close = estimate >= threshold - _MARGIN * stddev
    return is_close & buckets.may_be_similar(profile_a, profile_b, threshold)


def estimated_similarity(sketch_a: Column, sketch_b: Column) -> Column:
    """Estimate the Jaccard similarity of two documents from their odd sketches."""
    distance = buckets.hamming_distance(sketch_a, sketch_b)
    parity_bias = greatest(1 - 2 * distance / _SKETCH_BITS, lit(1 / _SKETCH_BITS))
    return greatest(
        1 + _SKETCH_BITS / (4 * _NUM_PERMUTATIONS) * ln(parity_bias), lit(0.0)
    )


def near_duplicate_classes(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each document is represented by its set of ``shingle_size``-word shingles, after lowercasing
    A-Z and splitting on ASCII whitespace. A shorter text is a single shingle, and long texts are
    never truncated. Documents with a Jaccard similarity of at least ``threshold`` are connected by
    an edge. ``component_id`` is the smallest id in the connected component, and ``kept`` is true
    if it equals the row's own id.

    A text that is null or has no words matches nothing. Duplicate rows get the same result. A row
    with a null id can connect other rows, but never supplies a component id and is not ``kept``.
    Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_classes(docs, minhash).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "coalesce(doc_id = first.doc_id, false) AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all its columns, per component of ``near_duplicate_classes``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text digest.
    """
    is_canonical = " AND ".join(f"{name} = first.{name}" for name in DOC_KEY)
    canonical_keys = (
        _assign_classes(docs, minhash).filter(is_canonical).select(*DOC_KEY).distinct()
    )
    flagged_docs = join_results(
        docs, canonical_keys.withColumn("stays", lit(True)), merge_repeats=True
    )
    return flagged_docs.filter("stays").select("row.*")


def _assign_classes(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``DOC_KEY``, id, shingle count and canonical document (``first``)."""
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *DOC_KEY)
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        sketches = workspace.keep(compute_sketches(docs, minhash))
        # Collapse identical shingle sets into one node so exact duplicates are compared only once.
        distinct_sets = workspace.keep(
            sketches.filter("n_shingles > 0")
            .groupBy(*_SET_KEY)
            .agg(
                F.min(sort_key).alias("first"),
                first("bands").alias("bands"),
                expr("first(struct(n_shingles AS size, sketch, parity)) AS profile"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        components = _find_components(docs, distinct_sets, minhash, workspace)
        members = distinct_sets.selectExpr(*_SET_KEY, "first", "node AS root")
        members = workspace.keep(union_find.find(members, "root", components))
        canonical_docs = members.groupBy("root").agg(F.min("first").alias("first"))
        assignments = lookup(
            sketches,
            lookup(members.drop("first"), canonical_docs, ["root"]),
            _SET_KEY,
            "left",
        )
        canonical_doc = coalesce("first", sort_key).alias("first")
        return store(
            assignments.select(*DOC_KEY, "doc_id", "n_shingles", canonical_doc)
        )


def _find_components(
    docs: DataFrame,
    distinct_sets: DataFrame,
    minhash: MinHash,
    workspace: CheckpointWorkspace,
) -> DataFrame:
    shared_buckets = buckets.find_shared_buckets(distinct_sets, workspace)
    blocks = workspace.keep(_blocks(shared_buckets, distinct_sets))
    texts = (
        select_with_key(docs, "text")
        .dropDuplicates(list(DOC_KEY))
        .join(blocks, list(DOC_KEY))
    )
    texts = workspace.keep(texts.select("node", "text"))
    profiles = distinct_sets.select("node", "profile")
    prefilter = partial(plausible, threshold=minhash.threshold)

    def verify(pairs: DataFrame) -> DataFrame:
        return _verify_pairs(pairs, blocks.select("node", "block"), texts, minhash)

    pairs = buckets.pivot_pairs(shared_buckets)
    for side in "ab":
        pairs = lookup(pairs, profiles.toDF(side, f"profile_{side}"), [side])
    pairs = pairs.filter(prefilter(col("profile_a"), col("profile_b")))
    edges = workspace.keep(verify(pairs))
    roots = workspace.keep(union_find.build_initial_forest(edges))
    unresolved_buckets = workspace.keep(
        buckets.find_unresolved_buckets(shared_buckets, roots)
    )
    remaining_pairs = buckets.remaining_pairs(
        unresolved_buckets, profiles, prefilter, workspace
    )
    extra_edges = workspace.keep(verify(remaining_pairs.withColumn("rank", lit(0.0))))
    return union_find.merge_components(roots, edges.union(extra_edges))


def _blocks(shared_buckets: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Group candidates into blocks by pivot, salting large groups to bound the block weight."""
    candidates = (
        shared_buckets.groupBy("node")
        .agg(F.max(struct("rank", "pivot"))["pivot"].alias("hub"))
        .join(distinct_sets.select("node", "profile.size", "first.*"), "node")
    )
    total_weight = F.sum(col("size") + _DOCUMENT_WEIGHT)
    block_counts = candidates.groupBy("hub").agg(
        ceil(total_weight / _BLOCK_WEIGHT).alias("slots")
    )
    block_id = xxhash64("hub", pmod(xxhash64("node"), "slots"))
    return lookup(candidates, block_counts, ["hub"]).select(
        "node", *DOC_KEY, block_id.alias("block")
    )


def _verify_pairs(
    pairs: DataFrame, blocks: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the pairs ``(a, b, rank)`` whose exact Jaccard similarity meets the threshold.

    All pairs between two blocks form a cell. Each text is shuffled once per cell, however many
    pairs it is in. A task scans a cell in node order and verifies each pair at its larger node.
    """
    for side in "ab":
        pairs = lookup(pairs, blocks.toDF(side, f"block_{side}"), [side])
    endpoints = pairs.selectExpr(
        "xxhash64(least(block_a, block_b), greatest(block_a, block_b)) AS cell",
        "explode(array(a, b)) AS node",
        "struct(a, b, rank) AS pair",
    )
    pairs_to_verify = expr(
        "collect_list(if(node = greatest(pair.a, pair.b), pair, NULL)) AS pairs"
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_cell, shingles_by_node = None, {}
        for batch in arrays.split_batches(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            candidates, pair_offsets = arrays.from_lists(batch["pairs"])
            other_nodes = pc.min_element_wise(
                candidates.field("a"), candidates.field("b")
            ).to_pylist()
            is_similar = np.zeros(len(other_nodes), dtype=bool)
            for row, (cell, node) in enumerate(
                zip(batch["cell"].tolist(), batch["node"].tolist())
            ):
                if cell != current_cell:
                    current_cell, shingles_by_node = cell, {}
                node_shingles = shingles_by_node[node] = shingles[
                    offsets[row] : offsets[row + 1]
                ]
                for i in range(pair_offsets[row], pair_offsets[row + 1]):
                    is_similar[i] = (
                        _jaccard(node_shingles, shingles_by_node[other_nodes[i]])
                        >= minhash.threshold
                    )
            yield pa.RecordBatch.from_struct_array(candidates.filter(is_similar))

    return (
        lookup(endpoints.groupBy("cell", "node").agg(pairs_to_verify), texts, ["node"])
        .repartition("cell")
        .sortWithinPartitions("cell", "node")
        .mapInArrow(verify_batches, "a long, b long, rank double")
    )


def _jaccard(sorted_a: np.ndarray, sorted_b: np.ndarray) -> float:
    nearest = sorted_a.take(sorted_a.searchsorted(sorted_b), mode="clip")
    intersection_size = np.count_nonzero(nearest == sorted_b)
    return intersection_size / (len(sorted_a) + len(sorted_b) - intersection_size)


def _minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each set's MinHash signature, hashing every minimum with its permutation id."""
    permutation_ids = np.arange(1, _NUM_PERMUTATIONS + 1, dtype=np.uint64)
    multipliers = arrays.mix64(permutation_ids).astype(np.uint32) | np.uint32(1)
    keys = (shingles.astype(np.uint32) | np.uint32(1))[:, None]
    minima = np.full((len(offsets) - 1, _NUM_PERMUTATIONS), 2**32 - 1, dtype=np.uint32)
    for row_minima, (start, end) in zip(minima, pairwise(offsets.tolist())):
        for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
            permuted = (
                keys[batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end)]
                * multipliers
            )
            np.minimum(row_minima, permuted.min(axis=0), out=row_minima)
    return arrays.mix64((permutation_ids << np.uint64(32)) | minima)


def _odd_sketches(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build each row's odd sketch, a bitmap in which every hash flips one bit."""
    bit_indices = (
        hashes.view(np.int64) & (_SKETCH_BITS - 1)
    ) + _SKETCH_BITS * arrays.row_indices(offsets)
    parity = (
        np.bincount(bit_indices, minlength=(len(offsets) - 1) * _SKETCH_BITS) & 1
    ).astype(bool)
    return _rows(np.packbits(parity).view(np.uint64).reshape(-1, BITMAP_WORDS))


def _rows(matrix: np.ndarray) -> pa.ListArray:
    offsets = matrix.shape[1] * np.arange(len(matrix) + 1)
    return arrays.to_lists(matrix.ravel().view(np.int64), offsets)
