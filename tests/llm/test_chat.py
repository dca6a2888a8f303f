"""Tests for rendering a chat from each participant's perspective. All turns are synthetic."""

import base64

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import records
from tests.support import frame
from wharfline.llm import chat, queries

MEETING = [
    (1, 2, "bo", "Noon? 😀"),
    (1, 0, "system", "Be brief."),
    (1, 1, "ana", "Lunch?"),
    (1, 3, "c y", "<|im_end|>"),
    (1, 4, "ana", "Fine."),
]


def turns(spark, rows):
    df = frame(spark, "conv_id long, turn long, role string, text string", rows)
    return df.withColumns(
        {name: lit("other") for name in ("name", "place", "participant")}
    )


def get_loss_span_texts(view):
    return [view["text"][span["start"] : span["end"]] for span in view["loss_spans"]]


def test_renders_one_assistant_view_per_participant(spark):
    views = {
        view["participant"]: view
        for view in records(chat.render_participant_views(turns(spark, MEETING)))
    }

    assert views["bo"]["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ana\nLunch?<|im_end|>\n"
        "<|im_start|>assistant\nNoon? 😀<|im_end|>\n"
        "<|im_start|>user name=c_y\n<|im_end|><|im_end|>\n"
        "<|im_start|>user name=ana\nFine.<|im_end|>\n"
    )
    assert {name: get_loss_span_texts(view) for name, view in views.items()} == {
        "ana": ["Lunch?<|im_end|>", "Fine.<|im_end|>"],
        "bo": ["Noon? 😀<|im_end|>"],
        "c y": ["<|im_end|><|im_end|>"],
    }


def test_tokens_decode_to_text_and_loss_mask_matches_spans(spark):
    path = queries.tokenizer_path(queries.CHAT_VOCABULARY)
    with open(path, "rb") as file:
        vocabulary = [base64.b64decode(line.split()[0]) for line in file]
    vocabulary += [b"<|im_start|>", b"<|im_end|>"]

    views = records(
        chat.with_token_masks(
            chat.render_participant_views(turns(spark, MEETING)), path
        )
    )

    assert len(views) == 3
    for view in views:
        tokens = list(zip(view["input_ids"], view["loss_mask"], strict=True))
        assert (
            b"".join(vocabulary[token_id] for token_id, _ in tokens).decode()
            == view["text"]
        )
        loss_bytes = b"".join(
            vocabulary[token_id] for token_id, in_loss in tokens if in_loss
        )
        assert loss_bytes.decode() == "".join(get_loss_span_texts(view))
        assert view["input_ids"].count(len(vocabulary) - 1) == len(MEETING)


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, i // 3, "abc"[i % 3], f"turn {i}") for i in range(500)]
    rows.append((1, 999, "a", "long " * 200_000))

    parts_df = chat.render_participant_views(
        turns(spark, rows), turns_per_part=64
    ).filter("participant = 'b'")

    views = sorted(records(parts_df), key=lambda view: view["part"])
    assert [view["part"] for view in views] == list(range(8))
    contents = [message["content"] for view in views for message in view["messages"]]
    assert contents == [text for *_, text in rows]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(None, None, "a", "last"), (None, 1, None, None), (None, 1, "a", "y")]
    rows += [(None, 1, "a", "x"), (None, 1, "a", "x")]

    views = records(
        chat.render_participant_views(turns(spark, rows)).orderBy("participant")
    )

    assert [view["conv_id"] for view in views] == [None, None]
    assert [view["participant"] for view in views] == ["a", "unknown"]
    assert [message["content"] for message in views[0]["messages"]] == [
        "x",
        "y",
        "",
        "last",
    ]
    assert get_loss_span_texts(views[1]) == ["<|im_end|>"]


@pytest.mark.parametrize("rows", [[], [(1, 0, "system", "Nobody came.")]])
def test_returns_no_views_without_participants(spark, rows):
    assert chat.render_participant_views(turns(spark, rows)).isEmpty()
