"""Document quality scoring with attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages, and only documents have labels. Each passage is encoded, a gated attention network
weights the passages within a document, and their weighted mean is scored. A few low-quality passages can therefore
determine the score of a long document.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.llm.arrays import (
    to_list_array,
    mix,
    sizes_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    run_start_mask,
    segment_sums,
    unpack_strings,
)
from trendrank.llm.learning import Adam, Parameters, sigmoid, sample_training_data
from trendrank.llm.tasks import Columns, text_bytes, with_computed_columns
from trendrank.llm.words import WHITESPACE, split_words
from trendrank.storage import scratch_tables

PASSAGE_WORDS = 32
PHRASE_WORDS = 3
LENGTH_BUCKETS = 14
WORD_BUCKETS = 32
EMBEDDING_SIZE = 24
ATTENTION_SIZE = 12

BATCH_SIZE = 96
LEARNING_RATE = 0.02
WEIGHT_DECAY = 2e-4

# Byte classes whose frequencies are passage features. All other bytes (control characters) form one extra class.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    b" ",
    b"\n",
    *(char.encode() for char in string.punctuation),
)
_BYTE_TO_CLASS = bytes(
    next((i for i, members in enumerate(BYTE_CLASSES, 1) if byte in members), 0)
    for byte in range(256)
)

N_FEATURES = len(BYTE_CLASSES) + 1 + LENGTH_BUCKETS + WORD_BUCKETS + 4


class _Activations(NamedTuple):
    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A passage encoder followed by gated attention pooling and a scoring layer."""

    weights: Parameters

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityModel":
        """Initialize a model that scores every document 0.5."""
        shapes = {
            "encoder": (N_FEATURES, EMBEDDING_SIZE),
            "content": (EMBEDDING_SIZE, ATTENTION_SIZE),
            "gate": (EMBEDDING_SIZE, ATTENTION_SIZE),
            "attention": (ATTENTION_SIZE,),
        }
        random_weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        sizes = {
            "encoder_bias": EMBEDDING_SIZE,
            "output": EMBEDDING_SIZE,
            "output_bias": 1,
        }
        return cls(
            random_weights | {name: np.zeros(size) for name, size in sizes.items()}
        )

    def forward(self, features: np.ndarray, bag_offsets: np.ndarray) -> _Activations:
        """Run the forward pass. ``bag_offsets`` groups passages into documents, each with at least one passage."""
        weights = self.weights
        starts = bag_offsets[:-1]
        sizes = np.diff(bag_offsets)
        embedded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(embedded @ weights["content"])
        gate = sigmoid(embedded @ weights["gate"])
        logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * embedded, starts)
        scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _Activations(embedded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
    ) -> Parameters:
        """Compute the gradients of the mean log loss over documents."""
        weights = self.weights
        doc_indices = parent_indices(bag_offsets)
        embedded, content, gate, attention, pooled, scores = self.forward(
            features, bag_offsets
        )
        errors = (scores - labels) / len(labels)
        weighted_errors = errors[doc_indices] * attention
        grad_logits = weighted_errors * (
            (embedded - pooled[doc_indices]) @ weights["output"]
        )
        grad_product = np.outer(grad_logits, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_via_attention = (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoder = (
            np.outer(weighted_errors, weights["output"]) + grad_via_attention
        ) * (1 - embedded**2)
        return {
            "encoder": features.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": embedded.T @ grad_content,
            "gate": embedded.T @ grad_gate,
            "attention": grad_logits @ (content * gate),
            "output": errors @ pooled,
            "output_bias": errors.sum(keepdims=True),
        }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 200_000,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on ``doc_id, label`` rows, where 1 is good and 0 is bad.

    Training uses a random sample of at most ``max_documents`` whole documents, with at most ``max_passages`` passages
    in total. If there are no labelled documents, the model scores every document 0.5.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        sample = sample_training_data(docs, labels, max_documents, scratch)
        encoded = with_computed_columns(
            sample, _serialize_passages, "features BINARY, n_passages INT", text_bytes()
        )
        encoded = scratch.table(
            encoded.drop("text").filter(F.col("n_passages") <= max_passages)
        )
        sizes = encoded.select("draw", "n_passages").toArrow().sort_by("draw")
        sample_keys = sizes["draw"].to_numpy()[
            np.cumsum(sizes["n_passages"].to_numpy()) <= max_passages
        ]
        rng = np.random.default_rng(seed)
        model = QualityModel.untrained(rng)
        if not len(sample_keys):
            return model
        examples = (
            encoded.filter(F.col("draw") <= int(sample_keys[-1]))
            .toArrow()
            .sort_by("draw")
        )

    features = (
        unpack_strings(examples["features"].combine_chunks())[0]
        .view(np.float16)
        .reshape(-1, N_FEATURES)
    )
    sizes = examples["n_passages"].to_numpy()
    targets = examples["label"].to_numpy() > 0
    starts = sizes_to_offsets(sizes)[:-1]
    optimizer = Adam(model.weights, LEARNING_RATE, steps)
    for _ in range(steps):
        batch = rng.choice(len(sizes), min(BATCH_SIZE, len(sizes)), replace=False)
        batch_features = features[concat_ranges(starts[batch], sizes[batch])].astype(
            np.float64
        )
        gradients = model.gradients(
            batch_features, sizes_to_offsets(sizes[batch]), targets[batch]
        )
        optimizer.step(
            {
                name: gradient + WEIGHT_DECAY * model.weights[name]
                for name, gradient in gradients.items()
            }
        )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``attention`` (one weight per passage of the full text) to ``docs``.

    A null or blank text is scored as one empty passage. Scores depend only on the text, so duplicates score the same.
    """

    def score_batch(texts: pa.Array) -> Columns:
        features, bag_offsets = encode_passages(texts)
        activations = model.forward(features, bag_offsets)
        return activations.scores.round(9), to_list_array(
            activations.attention.astype(np.float32), bag_offsets
        )

    return with_computed_columns(
        docs, score_batch, "score DOUBLE, attention ARRAY<FLOAT>", text_bytes()
    )


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the offsets that group its rows by text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. The features are language-agnostic:
    relative frequencies of byte classes, word lengths and hashed words, plus measures of repetition and length.
    """
    data, byte_offsets = unpack_strings(texts)
    words = split_words(texts, WHITESPACE)
    n_passages = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    bag_offsets = sizes_to_offsets(n_passages)
    text_indices = parent_indices(bag_offsets)
    passage_indices = concat_ranges(0, n_passages)
    first_words = (
        words.offsets[text_indices]
        + passage_indices * words.counts[text_indices] // n_passages[text_indices]
    )
    first_bytes = byte_offsets[text_indices]
    first_bytes[passage_indices > 0] = words.starts[first_words[passage_indices > 0]]
    word_bounds = np.append(first_words, len(words.codes))
    byte_bounds = np.append(first_bytes, len(data))

    hashes = words.hashes()
    n_words = np.diff(word_bounds)
    length_bins = (
        np.minimum(np.diff(unpack_strings(words.distinct)[1]), LENGTH_BUCKETS)[
            words.codes
        ]
        - 1
    )
    passage_word_hashes = mix(hashes, parent_indices(word_bounds).view(np.uint64))
    ngram_hashes = mix(hashes, parent_indices(words.offsets).view(np.uint64))
    positions = concat_ranges(0, words.counts)
    for lag in range(1, PHRASE_WORDS):
        ngram_hashes = mix(ngram_hashes, np.roll(hashes, lag) * (positions >= lag))
    repeat_masks = (
        ~run_start_mask(passage_word_hashes),
        _duplicate_mask(passage_word_hashes),
        _duplicate_mask(ngram_hashes),
    )
    ratios = [
        _normalized_histograms(
            np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8),
            byte_bounds,
            len(BYTE_CLASSES) + 1,
        ),
        _normalized_histograms(length_bins, word_bounds, LENGTH_BUCKETS),
        _normalized_histograms(
            (hashes % np.uint64(WORD_BUCKETS)).view(np.int64), word_bounds, WORD_BUCKETS
        ),
        *(
            segment_sums(is_repeat, word_bounds) / np.maximum(n_words, 1)
            for is_repeat in repeat_masks
        ),
        n_words / PASSAGE_WORDS,
    ]
    return np.sqrt(np.column_stack(ratios)), bag_offsets


def _serialize_passages(texts: pa.Array) -> Columns:
    features, bag_offsets = encode_passages(texts)
    features_fp16 = features.astype(np.float16)
    return pack_binary(
        features_fp16.ravel(), bag_offsets * features_fp16[0].nbytes
    ), np.diff(bag_offsets)


def _normalized_histograms(
    bins: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    flat_bins = np.repeat(np.arange(len(sizes)) * n_bins, sizes)
    flat_bins += bins
    return (
        np.bincount(flat_bins, minlength=len(sizes) * n_bins).reshape(-1, n_bins)
        / np.maximum(sizes, 1)[:, None]
    )


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that also occur at an earlier index."""
    mask = (1 << len(hashes).bit_length()) - 1
    sorted_keys = np.sort(hashes.view(np.int64) & ~mask | np.arange(len(hashes)))
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[sorted_keys[~run_start_mask(sorted_keys & ~mask)] & mask] = True
    return is_duplicate
