"""Convert conversations into training examples from each participant's point of view.

In a participant's view, their own turns take the assistant role and contribute to the loss, other
speakers become named users, and system turns are unchanged. Three participants yield three views.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from wharfline.llm import arrays
from wharfline.llm.documents import unpack_row
from wharfline.operators.joins import join_null_safe, clear_key_partitioning
from wharfline.operators.ordering import with_places
from wharfline.scratch import spool

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat message format: ``start``, header, newline, content, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def opening(self, message: Column) -> Column:
        return concat(lit(self.start), message["header"], lit("\n"))

    def body(self, message: Column) -> Column:
        return concat(message["content"], lit(self.end))


def render_participant_views(
    turns_df: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 128,
) -> DataFrame:
    """Render the turns ``(conv_id, turn, <speaker_col>, text)`` once per participant.

    Returns one row per ``conv_id``, ``participant`` and ``part``, containing ``messages`` (each with
    ``role``, ``name``, ``header`` and ``content``), the rendered ``text``, and ``loss_spans``, the
    half-open character ranges of the participant's content, including end tokens. Conversations
    longer than ``turns_per_part`` turns are split into parts numbered from 0, so no conversation has
    to fit in one task and nothing is truncated. Individual messages are never split.

    Every speaker except ``system`` is a participant, and null speakers become ``unknown``. In header
    names, characters other than letters, digits and ``_.-`` are replaced with ``_``. Null text is
    treated as empty, null IDs form one conversation, and null turn numbers sort last. Ties are broken
    by speaker, then text, and duplicate rows are dropped. Other columns are ignored. Empty input and
    conversations without participants produce no rows.
    """
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        coalesce(speaker_col, lit(UNKNOWN_SPEAKER)).alias("name"),
        coalesce("text", lit("")).alias("content"),
    )
    deduped_df = spool(normalized_df.distinct())
    parts_df = (
        with_places(
            deduped_df, ["conv_id"], [asc_nulls_last("turn"), "name", "content"]
        )
        .groupBy("conv_id", expr(f"(place - 1) DIV {turns_per_part:d} AS part"))
        .agg(
            sort_array(collect_list(struct("place", "name", "content"))).alias("turns")
        )
    )
    non_system_df = deduped_df.filter(col("name") != SYSTEM)
    participants_df = non_system_df.select(
        "conv_id", col("name").alias("participant")
    ).distinct()
    views_df = join_null_safe(
        parts_df, clear_key_partitioning(participants_df, "conv_id"), ["conv_id"]
    )
    rendered = transform(
        "messages",
        lambda message: concat(template.opening(message), template.body(message)),
    )
    return views_df.withColumn("messages", transform("turns", _build_message)).select(
        "conv_id",
        "participant",
        "part",
        "messages",
        concat(array_join(rendered, "\n"), lit("\n")).alias("text"),
        _loss_spans(col("messages"), template).alias("loss_spans"),
    )


def with_token_masks(
    views_df: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``input_ids`` and an equal-length ``loss_mask`` to ``render_participant_views`` output.

    ``ranks_path`` is a tiktoken file that only needs to exist on the driver. The start and end
    tokens get the next two IDs after its highest rank. Each message's content is encoded separately
    as ordinary text, so no token crosses a mask boundary and a special token typed by a speaker
    cannot end a message.
    """
    with open(ranks_path, "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    start_id = max(ranks.values()) + 1
    broadcast_ranks = views_df.sparkSession.sparkContext.broadcast(ranks)

    @arrow_udf("input_ids array<int>, loss_mask array<boolean>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(
            "chat",
            pat_str=pattern,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )
        for conversations in batches:
            messages, offsets = arrays.from_lists(conversations)
            ids, mask, token_offsets = _tokenise(messages, encoding, start_id)
            yield arrays.struct(
                input_ids=arrays.to_lists(ids, token_offsets[offsets]),
                loss_mask=arrays.to_lists(mask, token_offsets[offsets]),
            )

    encoded_df = views_df.select(
        struct("*").alias("row"), encode_udf("messages").alias("tokens")
    )
    return unpack_row(
        encoded_df, {name: col("tokens")[name] for name in encode_udf.returnType.names}
    )


def _build_message(turn: Column) -> Column:
    name = turn["name"]
    non_user_role = when(name == SYSTEM, SYSTEM).when(
        name == col("participant"), "assistant"
    )
    user_header = concat(
        lit("user name="), regexp_replace(name, r"[^\p{L}\p{N}_.-]", "_")
    )
    return struct(
        non_user_role.otherwise("user").alias("role"),
        name.alias("name"),
        non_user_role.otherwise(user_header).alias("header"),
        turn["content"].alias("content"),
    )


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def make_state(length: Column, spans: Column) -> Column:
        return struct(length.alias("length"), spans.alias("spans"))

    def add_message(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(template.opening(message))
        end = start + F.length(template.body(message))
        updated_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        is_assistant = message["role"] == "assistant"
        return make_state(
            end + 1, when(is_assistant, updated_spans).otherwise(acc["spans"])
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(messages, make_state(lit(0), empty_spans), add_message)["spans"]


def _tokenise(
    messages: pa.StructArray, encoding: tiktoken.Encoding, start_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token IDs, their loss mask and the per-message token offsets."""

    # Cache encoded text, since views of one conversation are adjacent and share the same content.
    @lru_cache(maxsize=1024)
    def encode(text: str) -> np.ndarray:
        return np.array(encoding.encode_ordinary(text), dtype=np.int32)

    start = np.int32([start_id])
    end = np.int32([start_id + 1])
    newline = encode("\n")
    segments, segment_mask = [], []
    for role, header, content in zip(
        *map(messages.field, ("role", "header", "content"))
    ):
        is_assistant = role.as_py() == "assistant"
        segments += [
            start,
            encode(header.as_py()),
            newline,
            encode(content.as_py()),
            end,
            newline,
        ]
        segment_mask += [False, False, False, is_assistant, is_assistant, False]
    lengths = np.array([len(segment) for segment in segments], dtype=int)
    ids = np.concatenate([np.empty(0, np.int32), *segments])
    return (
        ids,
        np.repeat(np.array(segment_mask, dtype=bool), lengths),
        arrays.lengths_to_offsets(lengths)[::6],
    )
