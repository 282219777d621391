"""Byte-level BPE encoding and decoding.

Token ids are stored as one binary value per text, four little-endian bytes per id, matching the training shard layout.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_runs,
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_strings,
)
from trendrank.llm.tasks import text_bytes, with_computed_columns
from trendrank.llm.words import split_chunks

# Pre-tokenizes text into independently encoded pieces: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MATRIX_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)

# Sentinel used as matrix padding and as the rank of pairs that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max


def encode(docs: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Tokenize each full text and add ``ids`` and ``n_tokens`` columns to ``docs``. No special tokens are used.

    Null or empty text produces no ids. Each row is encoded independently, regardless of its other columns. Letter
    classification follows the Unicode version of the ``regex`` package, which only affects recently added characters.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encoded_df = with_computed_columns(
        docs,
        lambda texts: [broadcast_vocab.value.encode(texts)],
        "ids BINARY",
        text_bytes(),
    )
    return encoded_df.withColumn("n_tokens", F.expr("octet_length(ids) div 4"))


def decode(docs: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null ids decode to empty bytes; unknown ids raise an error."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        docs,
        lambda ids: [broadcast_vocab.value.decode(ids)],
        "decoded BINARY",
        F.col("ids"),
    )


class MergeTable:
    """A linear-probing hash table that maps adjacent token pairs to merged tokens, with vectorized lookups."""

    def __init__(self, merges: Mapping[tuple[int, int], int]):
        bits = (4 * len(merges) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._keys = np.zeros(1 << bits, np.uint64)
        self._merged = np.full(1 << bits, NO_TOKEN, np.int32)
        keys, slots = self._hash(*np.array(list(merges), np.int32).reshape(-1, 2).T)
        merged = np.fromiter(merges.values(), np.int32)
        while len(keys):
            is_empty = self._merged[slots] == NO_TOKEN
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id, which is also its merge rank, or ``NO_TOKEN`` if there is none."""
        keys, slots = self._hash(left.ravel(), right.ravel())
        merged = self._merged[slots]
        pending = np.flatnonzero((self._keys[slots] != keys) & (merged != NO_TOKEN))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) % len(self._keys)
            merged[pending] = self._merged[next_slots]
            pending = pending[
                (self._keys[next_slots] != keys[pending])
                & (merged[pending] != NO_TOKEN)
            ]
        return merged.reshape(left.shape)

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        return keys, (keys * GOLDEN_RATIO_64 >> self._shift).view(np.int64)


class Vocabulary:
    """A BPE vocabulary of ranked byte strings. A token's rank is its id, and the lowest-ranked merge applies first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merges = {
            (ranks[token[:split_idx]], ranks[token[split_idx:]]): rank
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        }
        self._pairs = MergeTable(self._merges)

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Invalid UTF-8 is treated as punctuation, so it round-trips via ``decode``."""
        chunks = split_chunks(texts)
        matches = [
            SPLIT_PATTERN.findall(chunk.decode("utf-8", "surrogateescape"))
            for chunk in chunks.distinct.to_numpy(zero_copy_only=False)
        ]
        pieces = [
            piece.encode("utf-8", "surrogateescape")
            for chunk_pieces in matches
            for piece in chunk_pieces
        ]
        piece_ids = self._encode_pieces(pa.array(pieces, pa.binary()))
        chunk_ids = concat_runs(piece_ids, sizes_to_offsets(list(map(len, matches))))
        return concat_runs(chunk_ids.take(chunks.codes), chunks.offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of token ids to bytes."""
        data, offsets = unpack_strings(ids)
        tokens = self._tokens.take(data.view("<u4"))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return concat_runs(tokens, offsets // 4)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = unpack_strings(pieces)
        starts, sizes = offsets[:-1], np.diff(offsets)
        byte_ids = self._byte_ids[data]

        # A piece never has more tokens than bytes, so its tokens can be written starting at its byte offset.
        output_ids = np.full(len(data), NO_TOKEN, np.int32)
        output_ids[starts] = (
            pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()
        )
        to_merge = np.flatnonzero(output_ids[starts] == NO_TOKEN)
        buckets = np.searchsorted(MATRIX_WIDTHS, sizes[to_merge])

        for bucket, width in enumerate(MATRIX_WIDTHS):
            piece_indices = to_merge[buckets == bucket]
            matrix = np.full((len(piece_indices), width + 1), NO_TOKEN, np.int32)
            matrix[np.arange(width + 1) < sizes[piece_indices, None]] = byte_ids[
                concat_ranges(starts[piece_indices], sizes[piece_indices])
            ]
            for rows, tokens in self._merge_matrix(matrix):
                is_token = tokens != NO_TOKEN
                output_ids[
                    concat_ranges(starts[piece_indices[rows]], is_token.sum(axis=1))
                ] = tokens[is_token]
        for piece_idx in to_merge[buckets == len(MATRIX_WIDTHS)]:
            tokens = self._merge_long(
                byte_ids[offsets[piece_idx] : offsets[piece_idx + 1]].tolist()
            )
            output_ids[starts[piece_idx] : starts[piece_idx] + len(tokens)] = tokens

        is_token = output_ids != NO_TOKEN
        return pack_binary(
            output_ids[is_token].astype("<u4"), 4 * sizes_to_offsets(is_token)[offsets]
        )

    def _merge_matrix(
        self, tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Repeatedly merge each row's leftmost lowest-ranked pair, yielding rows once they are fully merged.

        The last column is padding and acts as a sentinel neighbour for both the first and last token of a row.
        """
        rows = np.arange(len(tokens))
        ranks = self._pairs.lookup(tokens, np.roll(tokens, -1, axis=1))
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_pos]
            active = merged != NO_TOKEN
            if not active.all():
                yield rows[~active], tokens[~active]
                rows, tokens, ranks, merge_pos, merged = (
                    array[active] for array in (rows, tokens, ranks, merge_pos, merged)
                )
            is_unshifted = np.arange(tokens.shape[1] - 1) <= merge_pos[:, None]
            tokens = np.where(is_unshifted, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(is_unshifted, ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            tokens[row_idx, merge_pos] = merged
            ranks[row_idx, merge_pos] = self._pairs.lookup(
                merged, tokens[row_idx, merge_pos + 1]
            )
            ranks[row_idx, merge_pos - 1] = self._pairs.lookup(
                tokens[row_idx, merge_pos - 1], merged
            )

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Apply BPE merges to a long piece using a heap, avoiding the quadratic cost of compacting after each merge."""
        tokens = [NO_TOKEN, *tokens, NO_TOKEN]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap: list[tuple[int, int]] = []

        def get_merge_rank(pos: int) -> int | None:
            return self._merges.get((tokens[pos], tokens[next_pos[pos]]))

        def enqueue_merge(pos: int) -> None:
            if (rank := get_merge_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(1, len(tokens) - 2):
            enqueue_merge(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_merge_rank(pos):
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = rank, NO_TOKEN
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                enqueue_merge(prev_pos[pos])
                enqueue_merge(pos)
        return [token for token in tokens if token != NO_TOKEN]
