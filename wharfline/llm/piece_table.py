"""Load a SentencePiece model file into lookup tables for encoding and decoding."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACE_MARKER = "▁"

# Enum values for piece types and model types in the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_TEXT = " ⁇ "
_NO_MERGE_RANK = 2**31 - 1
_SCHEMA = (
    "piece string, id int, score double, "
    "rank int, tail int, prefix_until array<int>, suffix_until array<int>"
)


class Piece(NamedTuple):
    """A vocabulary entry, with space markers replaced by spaces. Its index is its token id."""

    text: str
    score: float
    kind: int = NORMAL


@dataclass(frozen=True)
class PieceTable:
    """The vocabulary of a unigram or BPE model with byte fallback and no input normalisation.

    In a unigram model, scores are log probabilities. In a BPE model (``by_merges``), they only
    define the merge order.
    """

    pieces: tuple[Piece, ...]
    by_merges: bool
    leading_space: bool = True

    @classmethod
    def read(cls, path: str) -> Self:
        """Read a ``.model`` file. The file only needs to exist on the driver."""
        with open(path, "rb") as file:
            model = _parse_protobuf_fields(file.read())
        # The integer keys are field numbers in the SentencePiece protobuf schema.
        pieces = tuple(
            Piece(
                piece[1].decode().replace(SPACE_MARKER, " "),
                struct.unpack("<f", piece.get(2, bytes(4)))[0],
                piece.get(3, NORMAL),
            )
            for piece in map(_parse_settings, model[1])
        )
        trainer = _parse_settings(b"".join(model[2]))
        normaliser = _parse_settings(b"".join(model[3]))
        model_type = trainer.get(3, _UNIGRAM)
        byte_fallback = trainer.get(35)
        whitespace_as_suffix = trainer.get(24)
        character_map = normaliser.get(2)
        remove_extra_whitespaces = normaliser.get(4, True)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or not byte_fallback
            or whitespace_as_suffix
        ):
            raise ValueError(f"{path} is no unigram or BPE model with byte fallback")
        if character_map or remove_extra_whitespaces:
            raise ValueError(f"{path} rewrites its input, which is not supported")
        if any(piece.kind in (USER_DEFINED, UNUSED) for piece in pieces):
            raise ValueError(
                f"{path} has user-defined or unused pieces, which are not supported"
            )
        return cls(
            pieces, model_type == _BPE, leading_space=bool(normaliser.get(3, True))
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per normal piece: ``piece``, ``id``, ``score`` and its merge history.

        ``rank`` is the rank of the BPE merge that forms the piece by appending its last ``tail``
        characters to the rest. For each length from 1, ``prefix_until`` and ``suffix_until`` give
        the rank until which that prefix or suffix remains a separate symbol while the piece is
        being merged, or -1 if it is never a separate symbol.
        """
        scores = sorted(
            {piece.score for piece in self._normal().values()}, reverse=True
        )
        rank_by_score = {score: rank for rank, score in enumerate(scores)}
        ranks = {
            piece.text: rank_by_score[piece.score] for piece in self._normal().values()
        }
        rows = [
            {
                "piece": piece.text,
                "id": piece_id,
                "score": piece.score,
                "rank": ranks[piece.text],
            }
            | (_merge_history(piece.text, ranks) if self.by_merges else {})
            for piece_id, piece in self._normal().items()
        ]
        schema = StructType.fromDDL(_SCHEMA)
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        )

    def longest(self) -> int:
        """Return the length of the longest piece, in characters."""
        return max((len(piece.text) for piece in self._normal().values()), default=1)

    def byte_ids(self) -> list[int]:
        """Return the ids of the 256 byte fallback pieces used for out-of-vocabulary characters."""
        id_by_text = {
            text: piece_id
            for piece_id, (text, _, kind) in enumerate(self.pieces)
            if kind == BYTE
        }
        return [id_by_text[f"<0x{byte:02X}>"] for byte in range(256)]

    def breaks(self) -> np.ndarray:
        """Return a mask of the byte pairs no piece can span, indexed by ``256 * first + second``."""
        is_boundary = np.ones((256, 256), dtype=bool)
        is_boundary[:, 0x80:0xC0] = False
        for piece in self._normal().values():
            for pair in pairwise(piece.text.encode()):
                is_boundary[pair] = False
        return is_boundary.ravel()

    def spellings(self) -> pa.BinaryArray:
        """Return the decoded bytes for each token id."""
        special_texts = {UNKNOWN: _UNKNOWN_TEXT, CONTROL: ""}
        return pa.array(
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_texts.get(kind, text).encode()
            )
            for text, _, kind in self.pieces
        )

    def _normal(self) -> dict[int, Piece]:
        return {
            piece_id: piece
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == NORMAL
        }


def _merge_history(text: str, ranks: dict[str, int]) -> dict[str, int | list[int]]:
    """Replay a piece's BPE merges, recording the rank at which each prefix and suffix is merged."""
    symbols = list(text)
    last_rank = -1
    tail_length = 0
    prefix_until = [-1] * (len(text) - 1) + [_NO_MERGE_RANK]
    suffix_until = prefix_until.copy()
    while len(symbols) > 1:
        rank, i = min(
            (ranks.get(a + b, _NO_MERGE_RANK), i)
            for i, (a, b) in enumerate(pairwise(symbols))
        )
        if not last_rank <= rank < _NO_MERGE_RANK:
            raise ValueError(
                f"the piece {text!r} does not come from merges in their order"
            )
        last_rank = prefix_until[len(symbols[0]) - 1] = suffix_until[
            len(symbols[-1]) - 1
        ] = rank
        tail_length, symbols[i : i + 2] = len(symbols[-1]), [
            symbols[i] + symbols[i + 1]
        ]
    return {
        "tail": tail_length,
        "prefix_until": prefix_until,
        "suffix_until": suffix_until,
    }


def _parse_settings(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(message).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        byte, offset = message[offset], offset + 1
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields
