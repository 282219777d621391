"""Toxicity grading with cumulative-link ordinal regression (McCullagh, "Regression Models for Ordinal Data", 1980).

Features are sparse, length-normalised counts of selected words and stems. A single weight vector maps them to a
latent score, which ordered thresholds divide into severity grades:
``P(grade > k) = sigmoid(latent_score - thresholds[k])``. Grade 0 is clean. Weights are non-negative, so harmless
words do not offset abusive ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.llm.arrays import (
    to_list_array,
    parent_indices,
    run_start_mask,
    run_offsets,
    segment_sums,
    unpack_list_array,
)
from trendrank.llm.learning import Adam, sigmoid, sample_training_data
from trendrank.llm.tasks import Columns, map_texts, with_computed_columns
from trendrank.llm.words import NOT_ALPHANUMERIC, TokenizedBatch, split_words
from trendrank.storage import scratch_tables

STEM_LENGTHS = (4, 6)
DAMPING_WORDS = 100

# Non-ASCII quotes, dashes and other punctuation to trim from words.
UNICODE_PUNCTUATION = "“”„‘’«»‹›…–—¡¿。，！？"

# Feature selection thresholds: a term's frequency in toxic documents, and its lift over the rate in clean documents.
MIN_TOXIC_DOCUMENTS = 2
MIN_LIFT = 4

TRAINING_STEPS = 400
LEARNING_RATE = 0.3
L1_PENALTY = 0.3
L2_PENALTY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Terms, their weights, and the thresholds between adjacent grades. A term that ends in ``*`` is a stem."""

    terms: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and each grade ``k`` except the highest."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        word_weights = np.append(self.weights, 0)[
            _lookup_term_codes(_build_word_forms(words), self.terms)
        ].sum(axis=0)
        latent_scores = segment_sums(
            word_weights[words.codes], words.offsets
        ) * _length_norm(words)
        return sigmoid(latent_scores[:, None] - self.thresholds)


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], self.shape[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    flag_grades: int = 1,
    max_documents: int = 30_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a toxicity model on ``doc_id, label`` rows, where the label is a severity grade starting at 0 (clean).

    If the labels are binary, the positive documents are split into ``flag_grades`` equal-sized grades by their latent
    score from an initial fit on the binary labels.

    Training uses a random sample of at most ``max_documents`` full documents and their ``max_terms`` most
    discriminative terms. If there are no toxic examples, the model classifies nothing as toxic.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        sample = sample_training_data(docs, labels, max_documents, scratch).withColumn(
            "text", _valid_utf8_bytes()
        )
        terms = _select_discriminative_terms(sample, max_terms)
        schema = "columns ARRAY<INT>, values ARRAY<DOUBLE>"
        examples = with_computed_columns(
            sample, lambda texts: _extract_features(texts, terms), schema, F.col("text")
        )
        examples = examples.drop("text").toArrow().sort_by("draw")

    (columns, offsets), (values, _) = (
        unpack_list_array(examples[name].combine_chunks())
        for name in ("columns", "values")
    )
    features = CooMatrix(
        parent_indices(offsets),
        columns.to_numpy(),
        values.to_numpy(),
        (len(examples), len(terms)),
    )
    grades = np.maximum(examples["label"].to_numpy(), 0)
    weights, thresholds = fit_cumulative_link(features, grades)
    if flag_grades > 1 and grades.max(initial=0) == 1:
        latent_scores = features.times(weights)
        quantiles = np.quantile(
            latent_scores[grades == 1], np.arange(1, flag_grades) / flag_grades
        )
        weights, thresholds = fit_cumulative_link(
            features, grades * (1 + np.searchsorted(quantiles, latent_scores))
        )
    return ToxicityModel(terms.filter(weights > 0), weights[weights > 0], thresholds)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_probability: float = 0.5
) -> DataFrame:
    """Add toxicity predictions to ``docs``, computed over each document's full text.

    ``severity`` is the expected grade and ``grade`` is the median grade. ``score`` is ``P(grade > 0)``, and
    ``is_toxic`` is true if it exceeds ``min_probability``. A null or empty text has a latent score of 0, which gives
    the lowest possible ``score``. Scores depend only on the text, so duplicates get the same score.
    """

    def score_batch(texts: pa.Array) -> Columns:
        exceedance = model.exceedance(texts)
        return (
            exceedance[:, 0],
            exceedance.sum(axis=1),
            (exceedance > 0.5).sum(axis=1),
            exceedance[:, 0] > min_probability,
        )

    return with_computed_columns(
        docs,
        score_batch,
        "score DOUBLE, severity DOUBLE, grade INT, is_toxic BOOLEAN",
        _valid_utf8_bytes(),
    )


def fit_cumulative_link(
    features: CooMatrix, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds to ``grades`` by maximum likelihood with an elastic-net penalty.

    Thresholds are cumulative sums of positive gaps, so they stay ordered and a latent score of 0 maps to grade 0.
    """
    n_thresholds = max(grades.max(initial=0), 1)
    weights = np.zeros(features.shape[1])
    log_gaps = np.zeros(n_thresholds)
    optimizer = Adam(
        {"weights": weights, "log_gaps": log_gaps}, LEARNING_RATE, TRAINING_STEPS
    )
    for _ in range(TRAINING_STEPS):
        gaps = np.exp(log_gaps)
        cutpoints = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        latent_scores = features.times(weights)
        p_at_least = sigmoid(latent_scores - cutpoints[grades])
        p_above = sigmoid(latent_scores - cutpoints[grades + 1])
        # A grade's probability, p_at_least - p_above, factors as p_at_least * (1 - p_above) * (1 - exp(-width)).
        widths = np.diff(cutpoints)
        width_grad = (np.exp(-widths) / -np.expm1(-widths))[grades]
        cutpoint_grad = np.bincount(grades, 1 - p_at_least + width_grad, len(cutpoints))
        cutpoint_grad = cutpoint_grad - np.bincount(
            grades + 1, p_above + width_grad, len(cutpoints)
        )
        optimizer.step(
            {
                "weights": features.transposed_times(p_at_least + p_above - 1)
                + L1_PENALTY
                + L2_PENALTY * weights,
                "log_gaps": gaps * np.cumsum(cutpoint_grad[-2:0:-1])[::-1],
            }
        )
        np.maximum(weights, 0, out=weights)
    return weights, np.cumsum(np.exp(log_gaps))


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms most overrepresented in toxic documents, ranked by toxic document frequency times log lift."""
    n_toxic, n_clean = sample.selectExpr(
        "count_if(label > 0)", "count_if(label <= 0)"
    ).first()
    counts = map_texts(
        sample, _count_document_frequencies, "term STRING, toxic BIGINT, clean BIGINT"
    )
    counts = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    lift = F.col("toxic") / (F.col("clean") + 0.5) * ((n_clean + 0.5) / max(n_toxic, 1))
    candidates = counts.filter(
        (F.col("toxic") >= MIN_TOXIC_DOCUMENTS) & (lift >= MIN_LIFT)
    )
    top_terms = candidates.orderBy((F.col("toxic") * F.log(lift)).desc(), "term").limit(
        max_terms
    )
    return pa.array([row.term for row in top_terms.collect()], pa.string())


def _count_document_frequencies(sample: pa.RecordBatch) -> Columns:
    words = split_words(sample["text"], NOT_ALPHANUMERIC)
    forms = _build_word_forms(words)
    terms = forms.unique().drop_null()
    rows, columns, _ = _count_terms(words, _lookup_term_codes(forms, terms))
    is_toxic = sample["label"].to_numpy()[rows] > 0
    return terms, *(
        np.bincount(columns[mask], minlength=len(terms))
        for mask in (is_toxic, ~is_toxic)
    )


def _extract_features(texts: pa.Array, terms: pa.Array) -> Columns:
    words = split_words(texts, NOT_ALPHANUMERIC)
    rows, columns, counts = _count_terms(
        words, _lookup_term_codes(_build_word_forms(words), terms)
    )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return to_list_array(columns, offsets), to_list_array(
        counts * _length_norm(words)[rows], offsets
    )


def _build_word_forms(words: TokenizedBatch) -> pa.Array:
    """Return the lowercased distinct words, followed by their stems of each length (null if the word is too short)."""
    normalised = pc.utf8_trim(
        pc.utf8_lower(words.distinct.cast(pa.string())), UNICODE_PUNCTUATION
    )
    lengths = pc.utf8_length(normalised)
    forms = [normalised]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalised, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return pa.concat_arrays(forms)


def _lookup_term_codes(forms: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return each form's index in ``terms`` (-1 if absent), with a row per form type and a column per distinct word."""
    return (
        pc.index_in(forms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)
    )


def _count_terms(
    words: TokenizedBatch, term_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero term frequencies as (text index, term code, count) arrays, sorted by text and term."""
    codes = term_codes[:, words.codes]
    packed_keys = np.sort((parent_indices(words.offsets) << 32 | codes)[codes >= 0])
    is_run_start = run_start_mask(packed_keys)
    return (
        packed_keys[is_run_start] >> 32,
        packed_keys[is_run_start] & 0xFFFFFFFF,
        np.diff(run_offsets(is_run_start)),
    )


def _length_norm(words: TokenizedBatch) -> np.ndarray:
    return (1 + words.counts / DAMPING_WORDS) ** -0.5


def _valid_utf8_bytes() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string")).cast("binary")
