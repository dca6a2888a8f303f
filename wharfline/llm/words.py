"""Vectorised tokenisation and hashing of text batches, without a Python object per word."""

import string
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wharfline.llm import arrays

_NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_ALPHANUMERIC = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * length) - 1 for length in range(9)], dtype=np.uint64
)


@dataclass(frozen=True)
class Words:
    """Tokenised texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` groups words by text.

    ``data`` holds each text followed by one space, and ``text_offsets`` marks where each starts.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Tokenise on ASCII whitespace. Null texts produce no words."""
        return cls._of(texts, _NOT_SPACE)

    @classmethod
    def normalised(cls, texts: pa.Array) -> Self:
        """Tokenise into lowercase Unicode alphanumeric words. Null texts produce no words."""
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
        )
        return cls._of(cleaned, _ALPHANUMERIC)

    @classmethod
    def _of(cls, texts: pa.Array, word_byte_table: bytes) -> Self:
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, text_offsets = arrays.text_bytes(padded)
        in_word = np.frombuffer(
            b"\0" + data.tobytes().translate(word_byte_table), dtype=bool
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def stems(self, length: int) -> Self:
        """Truncate each word to its first ``length`` bytes."""
        return replace(self, ends=np.minimum(self.ends, self.starts + length))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each full word. Different seeds give independent hashes."""
        return span_hashes(self.data, self.starts, self.ends, seed)

    def character_places(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to character offsets within the corresponding text."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.text_offsets[
            arrays.row_indices_at(self.text_offsets, byte_offsets)
        ]
        extra_bytes = continuations.searchsorted(
            byte_offsets
        ) - continuations.searchsorted(text_starts)
        return byte_offsets - text_starts - extra_bytes


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing it in 8-byte chunks."""
    uint64_view = arrays.sliding_uint64_view(data)
    lengths = ends - starts

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        salt = (remaining + (seed << 40)).view(np.uint64) * arrays.GOLDEN_GAMMA
        return arrays.mix64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]) ^ salt
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_chunks)
    chunk_offsets = 8 * arrays.concat_ranges(np.ones_like(long_spans), n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets
    )
    hashes[long_spans] += arrays.row_sums(
        tail_hashes, arrays.lengths_to_offsets(n_tail_chunks)
    )
    return hashes
