"""Compare the DataFrame lattice tokenizer with SentencePiece and with exhaustive path search."""

import pytest
import sentencepiece
from pyspark.sql.functions import col

from tests.llm.corpus import (
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    records,
)
from tests.support import frame, tuples
from wharfline.llm import queries, sentence_pieces
from wharfline.llm.piece_table import BYTE, Piece, PieceTable


@pytest.fixture(scope="module")
def table():
    return PieceTable.read(queries.tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        queries.tokenizer_path(queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def unigram():
    """A synthetic vocabulary with integer scores to force ties between paths."""
    scores = {
        "a": -2,
        "b": -3,
        "c": -2,
        "ab": -4,
        "bc": -4,
        "abc": -9,
        "ca": -4,
        "aaa": -3,
    }
    byte_fallback = (Piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256))
    pieces = (
        *(Piece(text, float(score)) for text, score in scores.items()),
        *byte_fallback,
    )
    return PieceTable(pieces, by_merges=False, leading_space=False)


def test_token_ids_match_sentencepiece_and_round_trip(spark, table, library):
    generator = TextGenerator(1)
    piece_texts = [piece.text for piece in table.pieces[259:]]
    joined_pieces = [
        "".join(generator.choices(piece_texts[:size], k=150))
        for size in (300, 3000, 32_000) * 4
    ]
    char_runs = [
        f"x{char * length}y"
        for char in " -a="
        for length in (1, 2, 3, 5, 15, 16, 17, 40)
    ]
    long_texts = [generator.text(300) * 200, "".join(generator.words(3000))]
    edge_cases = [
        "",
        " ",
        "\n",
        "  two\tcells \r\n",
        "日本語 😀 ﬁ\0\U0010ffff",
        "\ufeffmark",
        "<s> <0x41>",
    ]
    rows = [
        *enumerate(joined_pieces + char_runs + long_texts + edge_cases),
        (0, joined_pieces[0]),
        (0, "same id"),
        (None, "no id"),
    ]
    docs = documents(spark, [*rows, (-1, None)])

    encoded_df = sentence_pieces.encode(docs, table, verify=True, broadcast_words=400)
    result = records(
        encoded_df.withColumn("back", sentence_pieces.decode(col("token_ids"), table))
    )

    assert len(result) == len(rows) + 1 and preserves_conflicting_columns(result)
    for row in result:
        expected = None if row["text"] is None else library.encode(row["text"])
        assert row["token_ids"] == expected
        assert row["n_tokens"] == (None if expected is None else len(expected))
        assert row["back"] == row["text"] and row["round_trip"]


def test_unigram_model_selects_highest_scoring_path(spark, unigram):
    def enumerate_paths(text):
        if not text:
            yield []
        for token_id, piece in enumerate(unigram.pieces):
            if text.startswith(piece.text):
                yield from (
                    [token_id, *rest]
                    for rest in enumerate_paths(text[len(piece.text) :])
                )

    def path_sort_key(path):
        pieces = [unigram.pieces[token_id] for token_id in reversed(path)]
        return sum(piece.score for piece in pieces), [
            len(piece.text) for piece in pieces
        ]

    generator = TextGenerator(2)
    texts = [
        "".join(generator.choices("aabc", k=generator.randint(1, 11)))
        for _ in range(100)
    ]

    result = records(
        sentence_pieces.encode(documents(spark, enumerate(texts)), unigram)
    )

    assert len(result) == len(texts)
    assert all(
        row["token_ids"] == max(enumerate_paths(row["text"]), key=path_sort_key)
        for row in result
    )


def test_word_over_max_length_is_chunked_and_round_trips(spark, unigram):
    word = "a" * (sentence_pieces.MAX_WORD_LENGTH + 3)

    (row,) = records(
        sentence_pieces.encode(documents(spark, [(1, word)]), unigram, verify=True)
    )

    assert row["round_trip"] and row["n_tokens"] == sum(divmod(len(word), 3))


def test_decodes_special_and_invalid_token_ids(spark, table, library):
    hello_ids = library.encode("Hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        [1, *hello_ids, 2],
        [0],
        [*hello_ids, lead_byte_id],
        library.encode("a▁b"),
        [-1, None, 10**6],
    ]
    ids_df = frame(spark, "ids array<int>", [(row,) for row in rows])

    texts = [
        text
        for (text,) in tuples(ids_df.select(sentence_pieces.decode(col("ids"), table)))
    ]

    assert texts == [*map(library.decode, rows[:-1]), "���"]


def test_handles_empty_input(spark, unigram):
    assert sentence_pieces.encode(documents(spark, []), unigram).isEmpty()
