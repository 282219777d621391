"""Tokenize batches of UTF-8 texts into dictionary-encoded words, so expensive work runs once per distinct word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trendrank.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    find_true_runs,
    unpack_strings,
)

WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


@dataclass(frozen=True)
class TokenizedBatch:
    """The dictionary-encoded words of a batch of texts.

    The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``. ``starts`` holds each word's byte
    offset in the concatenated texts.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        distinct = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.codes]


def split_words(texts: pa.Array, separators: bytes) -> TokenizedBatch:
    """Split texts into words on any byte in ``separators`` and lowercase ASCII letters. A null text has no words."""
    delimited = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", separators[:1]
    )
    data, byte_offsets = unpack_strings(delimited)
    raw = data.tobytes()
    starts, ends = find_true_runs(~_byte_mask(raw, separators))
    words = pack_binary(
        raw.translate(None, separators).lower(), sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, byte_offsets)
    added_separators = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return TokenizedBatch(
        words.dictionary, words.indices.to_numpy(), offsets, starts - added_separators
    )


def split_chunks(texts: pa.Array) -> TokenizedBatch:
    """Split texts losslessly at boundaries where the byte-level BPE pre-tokenizer always splits.

    Boundaries fall before a space or line feed that follows non-whitespace, and before a comma or full stop that
    follows a letter. A text's tokens are therefore the concatenation of its chunks' tokens.
    """
    data, byte_offsets = unpack_strings(texts)
    candidates = np.flatnonzero(_byte_mask(data.tobytes(), b" \n,.")[2:]) + 2
    prev_bytes = data[candidates - 1]
    after_unicode_space = np.isin(
        data[candidates - 2].astype(np.int32) << 8 | prev_bytes, _UNICODE_SPACE_SUFFIXES
    )
    is_safe = np.where(
        data[candidates] <= ord(" "),
        (prev_bytes > ord(" ")) & ~after_unicode_space,
        _IS_LETTER[prev_bytes],
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[is_safe]] = is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pack_binary(data, boundaries).dictionary_encode()
    return TokenizedBatch(
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, byte_offsets),
        boundaries[:-1],
    )


def _byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )
