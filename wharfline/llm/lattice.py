"""Subword segmentation using joins and folds that run entirely in the JVM.

Every substring of a word, up to the maximum piece length, is joined to the piece table. The matches
form the edges of the word's lattice, and a Viterbi fold selects the best path through it.

For a unigram model, the best path has the highest total score. BPE has no such score, but its
output is the unique path on which no merge could have crossed the boundary between adjacent pieces
(Berglund and van der Merwe, 2023). The fold allows only such steps, so it reproduces BPE exactly.

Edges and best paths depend only on the prefix up to their position. Words are therefore processed
in sorted chunks, and each word reuses the results for the prefix it shares with the previous word.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_repeat,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    decode,
    element_at,
    encode,
    exists,
    expr,
    flatten,
    get,
    inline,
    lag,
    least,
    length,
    lit,
    lpad,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from wharfline.llm.piece_table import PieceTable
from wharfline.llm.workspace import CheckpointWorkspace

# Limits a task to 200 MB of edges, even if no words share a prefix.
_CHARACTERS_PER_TASK = 400_000
_WORDS_PER_CHUNK = 32
_MAX_CHUNKED_WORD_LENGTH = 64
_FOLD_BLOCK = 512
# Far below any log probability, so byte fallback is only used as a last resort.
_FALLBACK_SCORE = -1e6


def segment(
    words: DataFrame, table: PieceTable, workspace: CheckpointWorkspace
) -> DataFrame:
    """Segment each distinct, non-empty ``word`` into piece ``ids``.

    ``word_id`` is expected to number the words in sorted order.
    """
    pieces = workspace.keep(table.frame(words.sparkSession))
    return (
        _build_edges(_assign_chunks(words), pieces, table.longest())
        .groupBy("run", "word_id", "shared")
        .agg(sort_array(collect_list("edge")).alias("edges"))
        .withColumn("firsts", _edge_offsets(col("edges")))
        .withColumn("ending", _group_edges_by_end(col("edges"), col("firsts")))
        .groupBy("run")
        .agg(
            sort_array(collect_list(struct("word_id", "shared", "ending"))).alias(
                "words"
            )
        )
        .select(inline(_best_paths(col("words"), table)))
        .select(
            "word_id", _apply_byte_fallback(col("path"), table.byte_ids()).alias("ids")
        )
    )


def _assign_chunks(words: DataFrame) -> DataFrame:
    """Add a chunk id (``run``) and the common prefix length with the previous word (``shared``)."""
    chunk_id = expr(
        f"if(length(word) > {_MAX_CHUNKED_WORD_LENGTH}, ~word_id, word_id DIV {_WORDS_PER_CHUNK})"
    )
    # Each word explodes into many edges, so use more partitions than the input size would suggest.
    total_chars = words.agg(zeroifnull(F.sum(length("word")))).first()[0]
    parallelism = words.sparkSession.sparkContext.defaultParallelism
    prefix_length = f"""size(filter(sequence(1, least(length(word), {_MAX_CHUNKED_WORD_LENGTH})),
                             count -> startswith(previous, left(word, count))))"""
    return (
        words.withColumn("run", chunk_id)
        .repartition(max(parallelism, total_chars // _CHARACTERS_PER_TASK), "run")
        .withColumn(
            "previous", lag("word").over(Window.partitionBy("run").orderBy("word_id"))
        )
        .withColumn("shared", least(expr(prefix_length), length("word") - 1))
    )


def _build_edges(
    words: DataFrame, pieces: DataFrame, max_piece_length: int
) -> DataFrame:
    """Build an edge for each substring that matches a piece and ends after the shared prefix.

    Out-of-vocabulary characters also get an edge, whose id is the code point's bitwise complement.
    """
    # UTF-32 is fixed-width, so a substring can be sliced by offset without scanning up to it.
    substrings = (
        words.withColumn("characters", encode("word", "UTF-32"))
        .withColumn(
            "end", expr("explode(sequence(shared + 1, int(length(characters) / 4)))")
        )
        .withColumn(
            "length", expr(f"explode(sequence(1, least(`end`, {max_piece_length:d})))")
        )
        .withColumn(
            "piece", expr("substring(characters, 4 * (`end` - length) + 1, 4 * length)")
        )
    )
    edge = struct(
        "end",
        "length",
        expr("coalesce(id, ~int(conv(hex(piece), 16, 10))) AS id"),
        coalesce("score", lit(_FALLBACK_SCORE)).alias("score"),
        *("rank", "tail", "prefix_until", "suffix_until"),
    )
    # The broadcast size is bounded by the model's vocabulary.
    vocabulary = broadcast(pieces.withColumn("piece", encode("piece", "UTF-32")))
    matches = substrings.join(vocabulary, "piece", "left").filter(
        "id IS NOT NULL OR length = 1"
    )
    return matches.select("run", "word_id", "shared", edge.alias("edge"))


def _edge_offsets(edges: Column) -> Column:
    """Return the offset of each position's first (single-character) edge, then the edge count."""
    num_edges = size(edges)
    indices = sequence(lit(0), num_edges)
    return F.filter(indices, lambda i: (i == num_edges) | (edges[i]["length"] == 1))


def _group_edges_by_end(edges: Column, offsets: Column) -> Column:
    """Group edges by end position, shortest first, for each character after the shared prefix."""
    return transform(
        F.slice(offsets, 2, size(offsets)),
        lambda end, i: F.slice(edges, offsets[i] + 1, end - offsets[i]),
    )


def _best_paths(words: Column, table: PieceTable) -> Column:
    """Return the ``word_id`` and best ``path`` for each word in a chunk.

    For each character, ``lattice`` holds the edges ending there and ``steps`` holds the Viterbi
    backpointer into them. ``steps`` is left-padded by the maximum piece length.
    """
    max_piece_length = table.longest()
    step_fn = _bpe_step if table.by_merges else _viterbi_step
    padding = lit(0) if table.by_merges else _scored_step(lit(0.0), lit(0))

    def build_state(lattice: Column, steps: Column, paths: Column) -> Column:
        return struct(
            lattice.alias("lattice"), steps.alias("steps"), paths.alias("paths")
        )

    def add_word(acc: Column, word: Column) -> Column:
        def search(lattice: Column) -> Column:
            prefix_steps = F.slice(acc["steps"], 1, word["shared"] + max_piece_length)
            steps = _scan(
                word["ending"],
                prefix_steps,
                max_piece_length,
                partial(step_fn, lattice=lattice),
            )
            return _let(steps, lambda steps: append_path(lattice, steps))

        def append_path(lattice: Column, steps: Column) -> Column:
            choices = steps if table.by_merges else steps["choice"]
            path = _backtrack_path(
                lattice, F.slice(choices, max_piece_length + 1, size(lattice))
            )
            word_path = struct(word["word_id"].alias("word_id"), path.alias("path"))
            return build_state(lattice, steps, array_append(acc["paths"], word_path))

        return _let(
            concat(F.slice(acc["lattice"], 1, word["shared"]), word["ending"]), search
        )

    empty_paths = array().cast("array<struct<word_id: long, path: array<int>>>")
    initial_state = build_state(
        F.slice(words[0]["ending"], 1, 0),
        array_repeat(padding, max_piece_length),
        empty_paths,
    )
    return aggregate(words, initial_state, add_word)["paths"]


def _scored_step(total: Column, choice: Column) -> Column:
    return struct(total.alias("total"), choice.alias("choice"))


def _viterbi_step(steps: Column, edges: Column, lattice: Column) -> Column:
    """Select the last edge of the best path to this character. Ties go to the longer edge."""

    def score_edge(edge: Column, edge_index: Column) -> Column:
        return _scored_step(
            element_at(steps, -edge["length"])["total"] + edge["score"], edge_index
        )

    return array_max(transform(edges, score_edge))


def _bpe_step(choices: Column, edges: Column, lattice: Column) -> Column:
    """Select the unique edge ending at this character that is compatible with the preceding path.

    The longest edge is the most likely, so it is tried first. The single-character edge is the
    default and needs no check.
    """

    def try_edge(best_index: Column, edge_index: Column) -> Column:
        edge = edges[edge_index]
        boundary = edge["end"] - edge["length"]
        previous_edge = lattice[boundary - 1][element_at(choices, -edge["length"])]
        is_compatible = (boundary == 0) | ~_would_merge(previous_edge, edge, lattice)
        return when((edge_index > best_index) & is_compatible, edge_index).otherwise(
            best_index
        )

    return aggregate(sequence(size(edges) - 1, lit(0)), lit(0), try_edge)


def _would_merge(previous_edge: Column, edge: Column, lattice: Column) -> Column:
    """Check whether BPE would merge across the boundary between two adjacent pieces.

    That happens if a suffix of the left piece merges with a prefix of the right piece before
    either is consumed by a merge within its own piece.
    """

    def merges_with_prefix(prefix_until: Column, prefix_index: Column) -> Column:
        def merge_applies(crossing_edge: Column) -> Column:
            suffix_until = get(
                previous_edge["suffix_until"],
                crossing_edge["length"] - crossing_edge["tail"] - 1,
            )
            rank = crossing_edge["rank"]
            return (
                (crossing_edge["tail"] == prefix_index + 1)
                & (rank <= prefix_until)
                & (rank < suffix_until)
            )

        return (prefix_until >= 0) & exists(
            lattice[edge["end"] - edge["length"] + prefix_index], merge_applies
        )

    return size(F.filter(edge["prefix_until"], merges_with_prefix)) > 0


def _backtrack_path(lattice: Column, choices: Column) -> Column:
    """Backtrack along the selected edges from the end of the word and return their ids in order."""

    def count_down(counts: Column, edge: Column) -> Column:
        remaining = element_at(counts, -1)
        return when(remaining > 0, remaining).otherwise(edge["length"]) - 1

    def select_path_edges(reversed_edges: Column) -> Column:
        # At each position, track how many characters of the current piece remain to be skipped.
        counts = _scan(reversed_edges, lit([0]), 1, count_down)
        return _let(
            counts,
            lambda remaining: F.filter(reversed_edges, lambda _, i: remaining[i] == 0),
        )

    last_edges = zip_with(lattice, choices, lambda edges, choice: edges[choice])
    return reverse(_let(reverse(last_edges), select_path_edges)["id"])


def _apply_byte_fallback(path: Column, byte_ids: list[int]) -> Column:
    """Replace each out-of-vocabulary character with the piece ids of its UTF-8 bytes."""

    def to_byte_ids(code_point: Column) -> Column:
        hex_with_bom = concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0"))
        hex_bytes = regexp_extract_all(
            F.hex(decode(unhex(hex_with_bom), "UTF-32")), lit("(..)")
        )
        return transform(
            hex_bytes,
            lambda hex_byte: lit(byte_ids)[conv(hex_byte, 16, 10).cast("int")],
        )

    def expand_id(piece_id: Column) -> Column:
        return when(piece_id < 0, to_byte_ids(bitwise_not(piece_id))).otherwise(
            array(piece_id)
        )

    return when(array_min(path) < 0, flatten(transform(path, expand_id))).otherwise(
        path
    )


def _scan(
    items: Column,
    initial: Column,
    lookback: int,
    step_fn: Callable[[Column, Column], Column],
) -> Column:
    """Append one result per item to ``initial``, using the item and the last ``lookback`` results.

    Spark copies the accumulator at every step of a fold. Results should therefore be small, and
    items are folded in blocks to avoid quadratic time on long words.
    """

    def append_result(recent: Column, item: Column) -> Column:
        return array_append(recent, step_fn(recent, item))

    def add_block(acc: Column, block_start: Column) -> Column:
        block = F.slice(items, block_start, _FOLD_BLOCK)
        recent = F.slice(acc, -lookback, lookback)
        return concat(
            acc,
            F.slice(aggregate(block, recent, append_result), lookback + 1, _FOLD_BLOCK),
        )

    return aggregate(
        sequence(lit(1), size(items), lit(_FOLD_BLOCK)), initial, add_block
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside a fold.
    """
    return transform(array(value), body)[0]
