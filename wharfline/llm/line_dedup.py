"""Corpus-wide removal of exact and near-duplicate lines, using only built-in Spark functions.

Exact duplicates are removed first. Each distinct line gets a MinHash signature of its character
shingles, lines that share an LSH bucket are verified by exact Jaccard similarity, and union-find
groups the matches into connected components. The first line of each component is kept.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    encode,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from wharfline.functions.evaluation import evaluate_once
from wharfline.llm import buckets, union_find
from wharfline.llm.buckets import BITMAP_WORDS
from wharfline.llm.documents import DOC_KEY, select_with_key, unpack_row, join_results
from wharfline.llm.workspace import CheckpointWorkspace, store
from wharfline.operators.joins import lookup
from wharfline.session import changed_settings, get_shuffle_partitions

# With 12 bands of 4 rows, lines with similarity 0.8 match on a band 99.8% of the time, and only
# 1 in 360,000 pairs with similarity 0.9 is missed. The bands are computed in sections.
_NUM_SECTIONS = 3
_BAND_BITS = 2
_BANDS_PER_SECTION = 2**_BAND_BITS
_ROWS_PER_BAND = 4
_SHINGLES_PER_ROW = 16

_CELL_COLUMNS = [
    f"cell_{i}" for i in range(_NUM_SECTIONS * _BANDS_PER_SECTION * _ROWS_PER_BAND)
]
_VALUE_BITS = 63 - len(_CELL_COLUMNS).bit_length()
_ENTRIES_PER_ROW = 4

_LINE_KEY = ("doc_number", "doc_digest", "line_number")

_SIGNATURE_SETTINGS = {
    # Tasks aggregate one group per line. Spark's first-level fast hash map holds 65,536 by default.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
    # Bucket hashes rarely repeat, so dictionary encoding does not help.
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class _LineSimilarity:
    """Parameters and Spark expressions for detecting near-duplicate lines."""

    threshold: float
    shingle_size: int

    def starts(self, lines: DataFrame, stride: int = 1) -> DataFrame:
        """Explode each ``line`` into one row per ``stride`` shingles, as input to ``shingle``."""
        # UTF-32 is fixed-width, so a shingle can be sliced by offset without scanning the line.
        last_start = greatest(length("characters") - 4 * self.shingle_size, lit(0)) + 1
        return (
            lines.withColumn("characters", encode("line", "UTF-32"))
            .withColumn("last", last_start)
            .withColumn("start", explode(sequence(lit(1), "last", lit(4 * stride))))
        )

    def shingle(self, offset: int = 0) -> Column:
        """Hash the shingle ``offset`` characters after ``start``, clamped to the last shingle."""
        start = least(col("start") + 4 * offset, "last") if offset else col("start")
        return xxhash64(substring("characters", start, 4 * self.shingle_size))

    def plausible(self, profile_a: Column, profile_b: Column) -> Column:
        return buckets.may_be_similar(profile_a, profile_b, self.threshold)


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 8
) -> DataFrame:
    """Deduplicate lines, keeping the first of each connected component by ``doc_id`` and position.

    Lines are split on ``\\n`` and trimmed of spaces for comparison. Two lines match if their sets
    of ``shingle_size``-character shingles have a Jaccard similarity of at least ``threshold``; a
    shorter line is a single shingle. The LSH bands are tuned for thresholds of 0.8 and above.

    Returns the input rows with duplicate lines removed from ``text``, plus ``n_lines`` and
    ``n_removed``, which overwrite existing columns of those names. Blank lines are always kept and
    are not counted, so null and empty texts are unchanged. Rows with the same id and text are
    deduplicated. A null id sorts as 0, and different texts with the same id sort by digest. Lines
    are never truncated for comparison, and empty input gives an empty result.
    """
    rewritten = _rewrite_documents(docs, _LineSimilarity(threshold, shingle_size))
    return unpack_row(
        rewritten, {name: col(name) for name in ("text", "n_lines", "n_removed")}
    )


def drop_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 8
) -> DataFrame:
    """Like ``dedup_lines``, but add no columns and drop documents whose lines are all removed."""
    rewritten = _rewrite_documents(docs, _LineSimilarity(threshold, shingle_size))
    all_lines_removed = isnull("kept") & coalesce(
        _is_non_blank(col("row.text")), lit(False)
    )
    return unpack_row(rewritten.filter(~all_lines_removed), {"text": col("text")})


def _find_first_lines(
    docs: DataFrame, similarity: _LineSimilarity, workspace: CheckpointWorkspace
) -> DataFrame:
    """Return the key of the first line in each connected component."""
    with changed_settings(docs.sparkSession, _SIGNATURE_SETTINGS):
        lines = workspace.keep(_assign_lsh_buckets(_distinct_lines(docs), similarity))
    line_keys = lines.select("node", *_LINE_KEY)
    shared_buckets = buckets.find_shared_buckets(lines, workspace)
    texts = workspace.keep(
        _texts(docs, line_keys.join(shared_buckets.select("node").distinct(), "node"))
    )

    edges = workspace.keep(
        _verify_pairs(buckets.pivot_pairs(shared_buckets), texts, similarity)
    )
    roots = workspace.keep(union_find.build_initial_forest(edges))
    unresolved_buckets = workspace.keep(
        buckets.find_unresolved_buckets(shared_buckets, roots)
    )
    unresolved_texts = texts.join(unresolved_buckets.select("node").distinct(), "node")
    profiles = workspace.keep(_compute_profiles(unresolved_texts, similarity))
    remaining_pairs = buckets.remaining_pairs(
        unresolved_buckets, profiles, similarity.plausible, workspace
    )
    extra_edges = workspace.keep(
        _verify_pairs_by_sets(remaining_pairs, texts, similarity)
    )

    components = union_find.merge_components(
        roots, edges.select("a", "b").union(extra_edges)
    )
    members = workspace.keep(components.join(line_keys, "node"))
    first_lines = members.groupBy("root").agg(F.min(struct(*_LINE_KEY)).alias("first"))
    return (
        line_keys.join(members, "node", "left_anti")
        .select(*_LINE_KEY)
        .union(first_lines.select("first.*"))
    )


def _is_non_blank(text: Column) -> Column:
    # The first-character check nearly always short-circuits, avoiding a decode for the regex.
    return (F.ascii(text) > ord(" ")) | text.rlike(r"\S")


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct line with a 96-bit digest and the key of its first occurrence."""
    occurrences = (
        select_with_key(docs, "text")
        .select(*DOC_KEY, posexplode(split("text", "\n")).alias("line_number", "line"))
        .filter(_is_non_blank(col("line")))
        .withColumn("line", trim("line"))
    )
    return (
        occurrences.groupBy(
            xxhash64("line").alias("digest"), F.hash("line").alias("check")
        )
        .agg(F.min(struct(*_LINE_KEY, "line")).alias("first"))
        .select("digest", "check", "first.*")
    )


def _assign_lsh_buckets(lines: DataFrame, similarity: _LineSimilarity) -> DataFrame:
    """Assign each line a ``node`` id and an LSH bucket for every non-empty band.

    Signatures are densified first: an empty cell is filled from the nearest band in its section.
    """
    signatures = _compute_signatures(lines, similarity)
    for bit in range(_BAND_BITS):
        signatures = signatures.withColumns(
            {
                name: coalesce(name, _CELL_COLUMNS[i ^ (1 << bit)])
                for i, name in enumerate(_CELL_COLUMNS)
            }
        )
    num_bands = _NUM_SECTIONS * _BANDS_PER_SECTION
    band_hashes = (
        xxhash64(lit(band), *_CELL_COLUMNS[band::num_bands])
        for band in range(num_bands)
    )
    empty_band_hashes = (xxhash64(lit(band)) for band in range(num_bands))
    bands = array_except(array(*band_hashes), array(*empty_band_hashes)).alias("bands")
    # The inline generator makes codegen put the hashing in a separate method. Fused with the
    # densification, the method would be too large for Java to compile.
    bucketed_lines = signatures.select(inline(array(struct(*_LINE_KEY, bands))))
    return bucketed_lines.withColumn("node", monotonically_increasing_id())


def _compute_signatures(lines: DataFrame, similarity: _LineSimilarity) -> DataFrame:
    """Return each line's key and the minimum hash, or null, for each of the ``_CELL_COLUMNS``.

    Uses one-permutation hashing, so each shingle is hashed once. The low bits select a section and
    a signature row, the high bits select a band in that section, and the middle bits are the value
    minimised in that cell. The cells are aggregate columns with one group per line. The grouping
    key is the one used for exact deduplication, so no extra shuffle is needed.

    Group lookups and per-cell filters cost more than hashing, so each row batches several entries.
    An entry packs its cell index into the bits above its value. XOR with a cell index leaves only
    the value for that cell's entries and makes all other entries larger.
    """
    num_rows = _NUM_SECTIONS * _ROWS_PER_BAND
    row_shift = _VALUE_BITS + _BAND_BITS
    entry_columns = [f"entry_{offset}" for offset in range(_ENTRIES_PER_ROW)]
    hashes = {
        name: shiftrightunsigned(similarity.shingle(offset), 1)
        for offset, name in enumerate(entry_columns)
    }
    packed_entries = {
        name: expr(
            f"ifnull({name} % {num_rows}, 0) << {row_shift} | {name} >> {63 - row_shift}"
        )
        for name in entry_columns
    }
    cell_mask_sql = " | ".join(
        f"shiftleft(1L, int({name} >> {_VALUE_BITS}))" for name in entry_columns
    )

    def build_cell_min_sql(cell: int) -> str:
        values = ", ".join(f"{name} ^ {cell << _VALUE_BITS}L" for name in entry_columns)
        return f"min(least({values})) FILTER (WHERE entered & {1 << cell}L <> 0) {_CELL_COLUMNS[cell]}"

    line_key_aggs = (
        f"min({name}) FILTER (WHERE start = 1) {name}" for name in _LINE_KEY
    )
    return (
        similarity.starts(lines, _ENTRIES_PER_ROW)
        .withColumns(hashes)
        .withColumns(packed_entries)
        .withColumn("entered", expr(cell_mask_sql))
        .groupBy("digest", "check")
        .agg(
            *map(
                expr,
                (*map(build_cell_min_sql, range(len(_CELL_COLUMNS))), *line_key_aggs),
            )
        )
    )


def _texts(docs: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Look up the ``line`` text for each node in its source document."""
    lines_by_doc = line_keys.groupBy(*DOC_KEY).agg(
        collect_list(struct("node", "line_number")).alias("at")
    )
    return (
        lookup(
            select_with_key(docs, "text"),
            lines_by_doc,
            DOC_KEY,
            strategy="shuffle_hash",
        )
        .select(split("text", "\n").alias("lines"), "at")
        .select("lines", inline("at"))
        .selectExpr("node", "trim(lines[line_number]) AS line")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: _LineSimilarity
) -> DataFrame:
    """Filter pairs by exact Jaccard similarity, shuffling line text rather than shingle sets."""
    pairs_with_text = pairs
    for side in "ab":
        pairs_with_text = lookup(
            pairs_with_text, texts.toDF(side, f"line_{side}"), [side]
        )
    pair_lines = pairs_with_text.select(
        *pairs.columns, expr("posexplode(array(line_a, line_b)) AS (side, line)")
    )
    intersection_size = count_if(expr("shingle ^ previous = 1"))
    return (
        _distinct_shingles(pair_lines, pairs.columns, similarity)
        .groupBy(*pairs.columns)
        .agg((intersection_size / (count("*") - intersection_size)).alias("jaccard"))
        .filter(col("jaccard") >= similarity.threshold)
        .drop("jaccard")
    )


def _verify_pairs_by_sets(
    pairs: DataFrame, texts: DataFrame, similarity: _LineSimilarity
) -> DataFrame:
    """Like ``_verify_pairs``, but shingle each line once. Suits few lines with many pairs each."""
    nodes = pairs.select(explode(array("a", "b")).alias("node")).distinct()
    lines = texts.join(nodes, "node").withColumn("side", lit(0))
    shingle_sets = _sorted_shingles(lines, ["node"], similarity).select(
        "node", array_distinct("hashes")
    )
    for side in "ab":
        pairs = lookup(pairs, shingle_sets.toDF(side, f"set_{side}"), [side])
    jaccard = col("shared") / (size("set_a") + size("set_b") - col("shared"))
    pairs_with_overlap = pairs.withColumn(
        "shared", evaluate_once(size(array_intersect("set_a", "set_b")))
    )
    return pairs_with_overlap.filter(jaccard >= similarity.threshold).select("a", "b")


def _compute_profiles(texts: DataFrame, similarity: _LineSimilarity) -> DataFrame:
    """Compute each line's distinct shingle count and parity bitmap (one bit flip per shingle)."""
    bitmap_words = [
        expr(f"bit_or(if(word = {word}, flips, 0L))") for word in range(BITMAP_WORDS)
    ]
    profile = struct(F.sum("count").alias("size"), array(*bitmap_words).alias("parity"))
    return (
        _distinct_shingles(texts.withColumn("side", lit(0)), ["node"], similarity)
        .groupBy("node", expr(f"(shingle >> 7) & {BITMAP_WORDS - 1} AS word"))
        .agg(
            expr("bit_xor(shiftleft(1L, int((shingle >> 1) & 63))) AS flips"),
            count("*").alias("count"),
        )
        .groupBy("node")
        .agg(profile.alias("profile"))
    )


def _distinct_shingles(
    lines: DataFrame, group_keys: list[str], similarity: _LineSimilarity
) -> DataFrame:
    """Return each distinct ``shingle`` per line, with the ``previous`` one in its sorted group."""
    return (
        _sorted_shingles(lines, group_keys, similarity)
        .selectExpr(*group_keys, "hashes", "posexplode(hashes) AS (place, shingle)")
        .selectExpr(*group_keys, "shingle", "get(hashes, place - 1) AS previous")
        .filter("previous IS DISTINCT FROM shingle")
    )


def _sorted_shingles(
    lines: DataFrame, group_keys: list[str], similarity: _LineSimilarity
) -> DataFrame:
    """Collect the sorted shingle ``hashes`` of each group's one or two lines, keeping duplicates.

    The lowest bit of a hash holds its line's ``side``, so a shingle in both lines yields adjacent
    values. Hashing exploded rows and collecting them is many times faster than using a
    higher-order function, for which Spark has no codegen.
    """
    hashes = [
        shiftleft(similarity.shingle(offset), 1).bitwiseOR(col("side"))
        for offset in range(_SHINGLES_PER_ROW)
    ]
    repartitioned = lines.repartition(
        get_shuffle_partitions(lines.sparkSession), group_keys[0]
    )
    return (
        similarity.starts(repartitioned, _SHINGLES_PER_ROW)
        .select(*group_keys, evaluate_once(array(*hashes)).alias("hashes"))
        .groupBy(*group_keys)
        .agg(sort_array(flatten(collect_list("hashes"))).alias("hashes"))
    )


def _rewrite_documents(docs: DataFrame, similarity: _LineSimilarity) -> DataFrame:
    """Return each ``row`` with its ``kept`` line numbers, deduplicated ``text`` and line counts."""
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        first_lines = _find_first_lines(docs, similarity, workspace)
        first_lines = store(
            first_lines.groupBy(*DOC_KEY).agg(collect_list("line_number").alias("kept"))
        )
    lines = col("lines")
    kept_indices = coalesce("kept", array())
    blank_indices = transform(lines, lambda line, i: when(~_is_non_blank(line), i))
    output_lines = transform(
        sort_array(concat(kept_indices, "blank")), lambda i: lines[i]
    )
    return (
        join_results(docs, first_lines, merge_repeats=True)
        .withColumn("lines", split("row.text", "\n"))
        .withColumn("blank", array_compact(blank_indices))
        .withColumn("text", array_join(output_lines, "\n"))
        .withColumn(
            "n_lines", expr("coalesce(array_size(lines) - array_size(blank), 0L)")
        )
        .withColumn("n_removed", col("n_lines") - array_size(kept_indices))
    )
