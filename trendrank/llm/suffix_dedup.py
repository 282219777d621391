"""Remove substrings that already occur in an earlier document, using suffix ranking over the corpus.

This is the exact substring deduplication of Lee et al., "Deduplicating Training Data Makes Language Models Better",
2022, except that the first document keeps its copy.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.llm.anchors import find_candidate_segments
from trendrank.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    pack_binary,
    segment_sums,
    unpack_list_array,
    unpack_strings,
)
from trendrank.llm.prefix_doubling import find_repeated_spans
from trendrank.llm.tables import has_duplicate_ids
from trendrank.llm.tasks import (
    Columns,
    coalesce_for_write,
    text_bytes,
    unique_column_name,
    with_computed_columns,
)
from trendrank.operators.joins import broadcast_if_small
from trendrank.storage import materialize, scratch_tables

MIN_WINDOW, MAX_WINDOW = 16, 1 << 16

# Limit each sort pass to one position per this many corpus bytes, with a floor to avoid inefficiently small passes.
BYTES_PER_SORTED_ROW = 10
MIN_SORT_ROWS = 10_000_000


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Full texts are compared as unmodified UTF-8. Repeats within a single document are kept. Adds to ``docs``:

    - ``removed_spans``: the maximal removed byte ranges, as ``start`` and exclusive ``end``;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining bytes as text, dropping partial characters left at span boundaries.

    A null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated against each other, and each gets
    its own result. Rows with a null id keep all their bytes and do not affect other rows.
    """
    if not MIN_WINDOW <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be between {MIN_WINDOW} and {MAX_WINDOW}")
    doc_id = F.col("doc_id").cast("long")
    digest = F.xxhash64(text_bytes())
    texts = docs.select(doc_id.alias("doc_id"), digest.alias("digest"), text_bytes())
    spans_df = _find_duplicate_spans(
        texts.filter(doc_id.isNotNull() & (F.octet_length("text") >= min_bytes)),
        min_bytes,
    )

    id_col, digest_col, spans_col = temp_cols = [
        unique_column_name() for _ in spans_df.columns
    ]
    join_condition = (doc_id == F.col(id_col)) & (digest == F.col(digest_col))
    return with_computed_columns(
        docs.join(spans_df.toDF(*temp_cols).hint("merge"), join_condition, "left"),
        _remove_spans,
        "removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept_bytes BINARY, kept_text STRING",
        text_bytes(),
        F.col(spans_col),
    ).drop(*temp_cols)


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id, digest, spans``. Exact duplicates of an earlier text skip suffix ranking and get one full span."""
    with scratch_tables(texts.sparkSession) as scratch:
        metadata_exprs = (
            "unhex(sha2(text, 256)) AS sha",
            "bigint(octet_length(text)) AS end",
        )
        metadata = scratch.table(
            coalesce_for_write(texts.selectExpr("doc_id", "digest", *metadata_exprs))
        )
        key_col = "doc_id"
        if has_duplicate_ids(metadata):
            # An id may have any number of rows. The digest distinguishes them, though it compresses less well.
            texts, metadata, key_col = (
                texts.distinct(),
                scratch.table(metadata.distinct()),
                "digest",
            )
        id_ranges = metadata.groupBy("sha").agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
        duplicates = metadata.join(
            scratch.table(id_ranges.filter("first_id < last_id")), "sha"
        ).filter("doc_id > first_id")
        duplicates = scratch.table(
            duplicates.selectExpr("doc_id", "digest", "0L AS start", "end")
        )
        deduplicated = texts.join(
            broadcast_if_small(duplicates, duplicates.count()),
            ["doc_id", "digest"],
            "left_anti",
        )

        n_bytes = metadata.agg(F.sum("end")).first()[0] or 0
        segments = scratch.table(
            coalesce_for_write(
                find_candidate_segments(deduplicated, key_col, n_bytes, window, scratch)
            )
        )
        max_sort_rows = max(n_bytes // BYTES_PER_SORTED_ROW, MIN_SORT_ROWS)
        spans = find_repeated_spans(
            segments, window, max_sort_rows, scratch
        ).unionByName(duplicates)
        return materialize(
            spans.groupBy("doc_id", "digest").agg(
                F.expr("collect_list(struct(start, end)) AS spans")
            )
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    data, offsets = unpack_strings(texts)
    rows, starts, ends = _merge_spans(spans, offsets)
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    boundaries = np.column_stack([starts + offsets[rows], ends + offsets[rows]]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    kept_bytes = pack_binary(
        data[keep_mask],
        sizes_to_offsets(np.diff(offsets) - segment_sums(ends - starts, span_offsets)),
    )
    return (
        to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
        ),
        kept_bytes,
        [
            text.decode("utf-8", "ignore")
            for text in kept_bytes.to_numpy(zero_copy_only=False)
        ],
    )


def _merge_spans(
    spans: pa.Array, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their row indices, starts and ends in sorted order."""
    values, offsets = unpack_list_array(spans)
    rows = parent_indices(offsets)
    # Shift spans to batch-wide offsets with a gap between texts, so that all rows can be merged at once.
    shift = text_offsets[rows] + rows
    starts, ends = (
        np.sort(values.field(name).to_numpy() + shift) for name in ("start", "end")
    )
    is_span_start = np.ones(len(rows), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return (
        rows[is_span_start],
        (starts - shift)[is_span_start],
        (ends - shift)[np.roll(is_span_start, -1)],
    )
