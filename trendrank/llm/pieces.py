"""Tokenization of documents into pieces that fit a training sequence."""

import json
import os
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendrank.llm.arrays import (
    concat_runs,
    sizes_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    unpack_strings,
)
from trendrank.llm.tasks import Columns, map_texts, text_bytes
from trendrank.llm.words import split_chunks

# Each worker caches token ids for a limited number of short chunks and tokenizes cache misses in small batches.
MAX_CACHED_CHUNKS = 750_000
MAX_CACHED_CHUNK_BYTES = 32
TOKENIZER_BATCH_SIZE = 500


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into rows of ``doc_id, piece, start, length, ids``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file; the tokenizer adds no special tokens. Only documents with
    more than ``capacity`` tokens are split: the first piece takes the remainder, and the others are full. ``start`` is
    the piece's token offset in the document, and ``ids`` stores each token id as four little-endian bytes.

    A null or empty text yields one piece containing only ``end_id``. Rows with null or duplicate ids are included.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = docs.sparkSession.sparkContext.broadcast(
        _CachingEncoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        data, byte_offsets = unpack_strings(encoder.value.encode(batch["text"]))
        ids = np.insert(data.view("<u4"), byte_offsets[1:] // 4, end_id)
        token_counts = np.diff(byte_offsets) // 4 + 1
        piece_counts = -(-token_counts // capacity)
        rows = parent_indices(sizes_to_offsets(piece_counts))
        piece_indices = concat_ranges(0, piece_counts)
        ends = token_counts[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
        lengths = np.minimum(ends, capacity)
        return (
            batch["doc_id"].take(rows),
            piece_indices,
            ends - lengths,
            lengths,
            pack_binary(ids, 4 * sizes_to_offsets(lengths)),
        )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes())
    return map_texts(
        texts,
        tokenize_and_split,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids for recurring text chunks when the pre-tokenizer allows it."""

    def __init__(self, definition: str):
        self._definition = definition
        self._splits_at_chunks = _splits_at_chunks(json.loads(definition))
        self._known_chunks = self._known_ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._splits_at_chunks:
            return self._tokenize(texts)
        chunks = split_chunks(texts)
        positions = pc.index_in(self._known_chunks, chunks.distinct)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.flatnonzero(
            np.bincount(cache_hits, minlength=len(chunks.distinct)) == 0
        )
        new_chunks = chunks.distinct.take(cache_misses)
        ids = pa.concat_arrays(
            [self._known_ids.filter(positions.is_valid()), self._tokenize(new_chunks)]
        )
        self._remember(new_chunks, ids[len(cache_hits) :])
        return concat_runs(
            ids.take(np.argsort(np.append(cache_hits, cache_misses))[chunks.codes]),
            chunks.offsets,
        )

    def _remember(self, chunks: pa.Array, ids: pa.Array) -> None:
        if len(self._known_chunks) < MAX_CACHED_CHUNKS:
            is_short = pc.less_equal(pc.binary_length(chunks), MAX_CACHED_CHUNK_BYTES)
            self._known_chunks = pa.concat_arrays(
                [self._known_chunks, chunks.filter(is_short)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, ids.filter(is_short)])

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        ids = []
        for start in range(0, len(texts), TOKENIZER_BATCH_SIZE):
            batch = texts[start : start + TOKENIZER_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            decoded = [text.decode("utf-8", "replace") for text in batch]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            ids += [array("I", encoding.ids).tobytes() for encoding in encodings]
        return pa.array(ids, pa.binary())


def _splits_at_chunks(definition: dict) -> bool:
    """Return whether the tokenizer splits unmodified text by the byte-level regex and no added token spans a split."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    return (
        uses_byte_level_regex
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n,.")
            for token in added_tokens
        )
    )
