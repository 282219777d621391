"""License notice detection using an exact set-similarity join between text blocks and templates.

Words are sorted by ascending corpus frequency. A block can only match a template if their prefixes in that order
share a word. The prefix, length and positional filters of Xiao et al. ("Efficient Similarity Joins for Near
Duplicate Detection", 2008) use this to prune nearly all candidate pairs with no false negatives.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from trendrank.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES
from trendrank.llm.tasks import Columns, map_texts, text_bytes, with_computed_columns
from trendrank.llm.words import NOT_ALPHANUMERIC, TokenizedBatch, split_words

LabeledPhrases = Sequence[tuple[str, str]]

# Templates are sent to every task, so cap their total size.
MAX_TEMPLATE_WORDS = 1_000_000

# Blocks start one stride apart and are one stride longer than a span, so each covers all spans that start in its
# first stride.
SPAN_STRIDES = 2
BLOCK_STRIDES = SPAN_STRIDES + 1

SCAN_SCHEMA = (
    "n_words BIGINT, mentions ARRAY<STRUCT<label: STRING, word: BIGINT>>, "
    "notices ARRAY<STRUCT<label: STRING, template: INT, word: BIGINT, containment: DOUBLE>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: LabeledPhrases = LICENSE_NOTICES,
    names: LabeledPhrases = LICENSE_NAMES,
    threshold: float = 0.9,
) -> DataFrame:
    """Scan each document's full text for declared licenses. ``templates`` and ``names`` are (phrase, label) pairs.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Word positions are zero-based.
    A template's stride is its length rounded up to a power of two. Each template is compared with a sliding span of
    two strides, so a notice can extend to at least twice the template's length, and matching does not depend on its
    start position. Spans that start within the same stride form a block. The following columns are added to ``docs``:

    - ``n_words``: the word count;
    - ``mentions``: the ``label`` and starting ``word`` of each exact phrase match of a license name;
    - ``notices``: ``label``, ``template``, starting ``word`` and ``containment`` for each block whose best span
      contains at least a ``threshold`` fraction of a template's distinct words;
    - ``labels``: the sorted union of mention and notice labels;
    - ``score``: the maximum containment, counting a mention as 1, or 0 if there are no matches.

    Null text is treated as empty. Each row is scanned independently, and its result does not depend on other rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    phrases = split_words(
        pa.array([phrase for phrase, _ in (*templates, *names)], pa.string()),
        NOT_ALPHANUMERIC,
    )
    if len(phrases.codes) > MAX_TEMPLATE_WORDS or not phrases.counts.all():
        raise ValueError(
            f"every wording needs a word, and all together may have at most {MAX_TEMPLATE_WORDS}"
        )

    vocabulary = _sort_vocabulary_by_frequency(docs, phrases.distinct)
    tokens = np.split(_tokens(phrases, vocabulary), phrases.offsets[1:-1])
    scanner = _LicenseScanner(
        vocabulary,
        pa.array([label for _, label in templates], pa.string()),
        TemplateIndex.by_block_size(tokens[: len(templates)], threshold),
        pa.array([label for _, label in names], pa.string()),
        tokens[len(templates) :][: len(names)],
    )
    return with_computed_columns(
        docs, scanner.scan, SCAN_SCHEMA, text_bytes()
    ).withColumns(
        {
            "labels": F.expr("array_sort(array_union(mentions.label, notices.label))"),
            "score": F.expr(
                "if(size(mentions) > 0, 1D, coalesce(array_max(notices.containment), 0D))"
            ),
        }
    )


class TemplateIndex:
    """An inverted index of template prefixes, for matching against blocks that start ``stride`` words apart.

    A token is a word's rank in ascending frequency order.
    """

    def __init__(self, templates: dict[int, np.ndarray], stride: int, threshold: float):
        token_sets = [np.unique(tokens) for tokens in templates.values()]
        self.stride = stride
        self._numbers = np.array(list(templates))
        self._tokens = np.concatenate(token_sets)
        self._sizes = np.array([len(tokens) for tokens in token_sets])
        self._starts = sizes_to_offsets(self._sizes)[:-1]
        min_containment = Fraction(threshold).limit_denominator()
        self._needed = np.array(
            [math.ceil(min_containment * len(tokens)) for tokens in token_sets]
        )

        prefix_sizes = self._sizes - self._needed + 1
        prefix_tokens = self._tokens[concat_ranges(self._starts, prefix_sizes)]
        order = np.argsort(prefix_tokens, kind="stable")
        self._posted_tokens = prefix_tokens[order]
        self._posted_templates = parent_indices(sizes_to_offsets(prefix_sizes))[order]
        self._posted_places = concat_ranges(0, prefix_sizes)[order]

    @classmethod
    def by_block_size(
        cls, templates: Sequence[np.ndarray], threshold: float
    ) -> list["TemplateIndex"]:
        """Group templates by length rounded up to a power of two, and build one index per group."""
        groups: dict[int, dict[int, np.ndarray]] = {}
        for template_id, tokens in enumerate(templates):
            groups.setdefault(1 << (len(tokens) - 1).bit_length(), {})[
                template_id
            ] = tokens
        return [cls(group, stride, threshold) for stride, group in groups.items()]

    def join(
        self, blocks: np.ndarray, tokens: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block id, template id and containment of every match.

        The inputs are parallel arrays with each word's block id, token and position within the block.
        """
        is_candidate = np.isin(blocks, blocks[np.isin(tokens, self._posted_tokens)])
        entries, inverse_indices = np.unique(
            blocks[is_candidate] << 32 | tokens[is_candidate], return_inverse=True
        )
        blocks, tokens = entries >> 32, entries & 0xFFFFFFFF
        sizes = np.diff(run_offsets(run_start_mask(blocks)))
        block_size = np.repeat(sizes, sizes)
        rank_in_block = concat_ranges(0, sizes)

        # Prefix and length filters: join each entry to the templates whose prefix contains its token.
        starts, ends = (
            np.searchsorted(self._posted_tokens, tokens, side)
            for side in ("left", "right")
        )
        entry = parent_indices(sizes_to_offsets(ends - starts))
        posting = concat_ranges(starts, ends - starts)
        max_prefix_rank = (
            block_size[entry] - self._needed[self._posted_templates[posting]]
        )
        in_prefix = (max_prefix_rank >= 0) & (rank_in_block[entry] <= max_prefix_rank)
        entry = entry[in_prefix]
        posting = posting[in_prefix]

        # Positional filter: after the last shared prefix token, the shorter suffix bounds any further overlap.
        pairs = blocks[entry] << 32 | self._posted_templates[posting]
        order = np.argsort(pairs, kind="stable")
        offsets = run_offsets(run_start_mask(pairs[order]))
        entry = entry[order[offsets[1:] - 1]]
        posting = posting[order[offsets[1:] - 1]]
        template = self._posted_templates[posting]
        max_suffix_overlap = (
            np.minimum(
                (block_size - rank_in_block)[entry],
                self._sizes[template] - self._posted_places[posting],
            )
            - 1
        )
        may_match = np.diff(offsets) + max_suffix_overlap >= self._needed[template]
        block = blocks[entry[may_match]]
        template = template[may_match]

        sizes = self._sizes[template]
        lookup_keys = (
            np.repeat(block, sizes) << 32
            | self._tokens[concat_ranges(self._starts[template], sizes)]
        )
        in_block = np.isin(lookup_keys, entries)
        pair = parent_indices(sizes_to_offsets(sizes))[in_block]
        entry = np.searchsorted(entries, lookup_keys[in_block])

        # Compute per-span overlap with a difference array: a shared token counts for every span outside its gap.
        gap_starts, gap_ends = self._gaps(
            inverse_indices, positions[is_candidate], len(entries)
        )
        deltas = np.zeros((len(block), self.stride + 1), np.int64)
        for span, delta in ((0, 1), (gap_starts[entry], -1), (gap_ends[entry], 1)):
            np.add.at(deltas, (pair, span), delta)
        overlap = deltas[:, :-1].cumsum(axis=1).max(axis=1)
        is_match = overlap >= self._needed[template]
        return (
            block[is_match],
            self._numbers[template[is_match]],
            (overlap / sizes)[is_match],
        )

    def _gaps(
        self, entry_indices: np.ndarray, positions: np.ndarray, n_entries: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each (block, token) entry, return the single ``[start, end)`` range of spans that lack the token."""
        span_size = SPAN_STRIDES * self.stride
        in_first_span = positions < span_size
        starts = np.zeros(n_entries, np.int64)
        ends = np.full(n_entries, self.stride)
        np.maximum.at(
            starts, entry_indices[in_first_span], positions[in_first_span] + 1
        )
        np.minimum.at(
            ends,
            entry_indices[~in_first_span],
            positions[~in_first_span] - span_size + 1,
        )
        return np.minimum(starts, ends), ends


@dataclass(frozen=True)
class _LicenseScanner:
    vocabulary: pa.Array
    template_labels: pa.Array
    indexes: list[TemplateIndex]
    name_labels: pa.Array
    names: list[np.ndarray]

    def scan(self, texts: pa.Array) -> Columns:
        words = split_words(texts, NOT_ALPHANUMERIC)
        tokens = _tokens(words, self.vocabulary)
        return (
            words.counts,
            self._mentions(tokens, words.offsets),
            self._notices(tokens, words.offsets),
        )

    def _mentions(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        matches = [np.zeros((2, 0), np.int64)]
        for name_id, name in enumerate(self.names):
            starts = np.flatnonzero(tokens == name[0])
            starts = starts[
                starts + len(name) <= offsets[np.searchsorted(offsets, starts, "right")]
            ]
            starts = starts[
                (tokens[starts[:, None] + np.arange(len(name))] == name).all(axis=1)
            ]
            matches.append(np.stack([starts, np.full(len(starts), name_id)]))
        starts, name_ids = np.hstack(matches)
        return _group_by_text(
            starts,
            name_ids,
            offsets,
            label=self.name_labels.take(name_ids),
            word=_to_text_positions(starts, offsets),
        )

    def _notices(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        in_vocab_indices = np.flatnonzero(tokens >= 0)
        text_positions = _to_text_positions(in_vocab_indices, offsets)
        matches = [(in_vocab_indices[:0], in_vocab_indices[:0], np.zeros(0))]
        for index in self.indexes:
            # A block's id is the index of its first word. Each word belongs to the last BLOCK_STRIDES blocks that
            # start at or before it in the same text.
            block_positions = (
                text_positions % index.stride
                + index.stride * np.arange(BLOCK_STRIDES)[:, None]
            )
            in_text = block_positions <= text_positions
            word_indices = np.broadcast_to(in_vocab_indices, block_positions.shape)[
                in_text
            ]
            block_positions = block_positions[in_text]
            matches.append(
                index.join(
                    word_indices - block_positions,
                    tokens[word_indices],
                    block_positions,
                )
            )
        starts, template_ids, containment = map(np.concatenate, zip(*matches))
        return _group_by_text(
            starts,
            template_ids,
            offsets,
            label=self.template_labels.take(template_ids),
            template=template_ids,
            word=_to_text_positions(starts, offsets),
            containment=containment,
        )


def _sort_vocabulary_by_frequency(docs: DataFrame, vocabulary: pa.Array) -> pa.Array:
    """Sort the template vocabulary by ascending corpus frequency. Other words cannot contribute to an overlap."""

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        tokens = _tokens(split_words(batch["text"], NOT_ALPHANUMERIC), vocabulary)
        return np.unique(tokens[tokens >= 0], return_counts=True)

    counts_df = (
        map_texts(docs.select(text_bytes()), count_tokens, "token INT, uses BIGINT")
        .groupBy("token")
        .sum("uses")
    )
    frequencies = np.zeros(len(vocabulary), np.int64)
    for token, total in counts_df.collect():
        frequencies[token] = total
    return vocabulary.take(np.argsort(frequencies, kind="stable"))


def _tokens(words: TokenizedBatch, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 for out-of-vocabulary words."""
    return pc.index_in(words.distinct, vocabulary).fill_null(-1).to_numpy()[words.codes]


def _to_text_positions(batch_positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert batch-level word positions to positions relative to the start of each text."""
    return (
        batch_positions
        - offsets[np.searchsorted(offsets, batch_positions, "right") - 1]
    )


def _group_by_text(
    starts: np.ndarray, phrase_ids: np.ndarray, offsets: np.ndarray, **fields
) -> pa.Array:
    order = np.lexsort((phrase_ids, starts))
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields)).take(
        order
    )
    return to_list_array(records, np.searchsorted(starts[order], offsets))
