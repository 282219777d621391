"""Shared classifier utilities for bounded training data sampling and model fitting."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.operators.joins import broadcast_if_small
from trendrank.storage import ScratchTables

Parameters = dict[str, np.ndarray]


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, scratch: ScratchTables
) -> DataFrame:
    """Sample up to ``max_documents`` labeled documents by id hash, returning the columns ``draw, text, label``.

    Texts are deduplicated to avoid overfitting to pages with many copies. Conflicting labels resolve to the maximum,
    and null labels are ignored. ``draw`` is a sort key that gives a deterministic pseudorandom order.
    """
    resolved_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = resolved_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = scratch.table(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    texts = docs.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    sample = (
        texts.join(broadcast_if_small(sampled_labels, max_documents), "doc_id")
        .groupBy("text")
        .agg(F.max("label"))
    )
    return scratch.table(
        sample.select(F.xxhash64("text"), "*").toDF("draw", "text", "label")
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) with a learning rate that decays linearly to zero over ``steps``."""

    def __init__(self, parameters: Parameters, learning_rate: float, steps: int):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Apply one descent step using ``gradients``, updating the parameters in place."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._taken)
            rms = np.sqrt(self._squares[name] / (1 - 0.99**self._taken))
            self._parameters[name] -= learning_rate * mean / (rms + 1e-9)
