"""PII detection and redaction using gradient-boosted trees over candidate spans.

High-recall patterns generate overlapping candidate spans. Trees score each on format and context features, and a
calibrated threshold per PII kind selects the spans to redact. The whole process, including tree inference, is one Spark
SQL expression over the text, so it needs no Python on executors and no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.llm.boosting import BoostedTrees, calibrate
from trendrank.llm.learning import sigmoid
from trendrank.llm.pii_patterns import (
    FEATURES,
    CANDIDATE_PATTERNS,
    STRICT_FORMATS,
    PREFILTER_PATTERN,
)
from trendrank.llm.span_sql import (
    strip_span_fields,
    let,
    literal,
    regex_match_spans,
    redacted,
    with_outermost_spans,
)

# Minimum intersection over union with an annotated span of the same kind for a candidate to be labeled positive.
MIN_OVERLAP = 0.8
CALIBRATION_FRACTION = 0.25

_TEXT_SQL = "make_valid_utf8(coalesce(string(text), ''))"
_FEATURES_SQL = f"array({', '.join(f'double({feature})' for feature in FEATURES)})"
_CANDIDATES_SQL = f"concat({', '.join(regex_match_spans('body', pattern, kind) for kind, pattern in CANDIDATE_PATTERNS.items())})"


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, their margin calibration coefficients, and the redaction probability threshold for each kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def selects(self) -> str:
        """Return a SQL predicate for whether to redact the candidate named ``span``."""
        probability = f"1 / (1 + exp(-({self.slope!r}D * {self.trees.sql('features')} + {self.intercept!r}D)))"
        when_clauses = " ".join(
            f"WHEN {literal(kind)} THEN {threshold!r}D"
            for kind, threshold in self.thresholds.items()
        )
        return let(
            f"{probability} > CASE span.kind {when_clauses} END", features=_FEATURES_SQL
        )


def fit_pii(
    annotated: DataFrame,
    max_candidates: int = 50_000,
    n_trees: int = 40,
    depth: int = 5,
    miss_cost: float = 2.0,
) -> PiiModel:
    """Train a model on ``text`` and ``spans``, which lists the ``start``, ``end`` and ``kind`` of all PII in the text.

    Training uses a random sample of at most ``max_candidates`` candidates. A quarter is held out to calibrate the
    scores and tune each kind's threshold, with a false negative costing ``miss_cost`` times a false positive.
    If there are no candidates, the model selects nothing.
    """
    candidates = annotated.select(
        F.col("spans").alias("truth"),
        F.expr(f"explode({let(_CANDIDATES_SQL, body=_TEXT_SQL)}) AS span"),
    )
    intersection = "least(known.end, span.end) - greatest(known.start, span.start)"
    union = "greatest(known.end, span.end) - least(known.start, span.start)"
    labeled = candidates.selectExpr(
        "xxhash64(span) AS draw",
        f"{_FEATURES_SQL} AS features",
        f"exists(truth, known -> known.kind = span.kind AND {intersection} >= {MIN_OVERLAP} * ({union})) IS TRUE AS label",
        "span.kind",
    )
    sample = labeled.orderBy("draw", "label").limit(max_candidates).collect()
    features = np.array([row.features for row in sample]).reshape(-1, len(FEATURES))
    labels, kinds = np.array([row.label for row in sample], bool), np.array(
        [row.kind for row in sample], str
    )

    n_holdout = int(len(sample) * CALIBRATION_FRACTION)
    trees = BoostedTrees.fit(features[n_holdout:], labels[n_holdout:], n_trees, depth)
    margins, labels, kinds = (
        trees.margins(features[:n_holdout]),
        labels[:n_holdout],
        kinds[:n_holdout],
    )
    slope, intercept = calibrate(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in CANDIDATE_PATTERNS
    }
    return PiiModel(trees, slope, intercept, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Detect PII in each full text and add the following columns to ``docs``.

    - ``strict_spans``: emails, IPv4 addresses, card numbers and international phone numbers in their strict formats;
    - ``spans``: the strict spans, plus model-selected candidates that are not contained in another span;
    - ``redacted``: the text with a marker such as ``[EMAIL]`` in place of the spans.

    A span has ``start``, an exclusive ``end``, both in code points, and ``kind``. Spans are ordered by start and then
    by kind, and may overlap. A null text has no spans and stays null. Rows are processed independently.
    """
    strict_sql = ", ".join(
        f"filter({regex_match_spans('body', pattern, kind)}, span -> {predicate})"
        for kind, (pattern, predicate) in STRICT_FORMATS.items()
    )
    spans_sql = let(
        f"struct({_sort_spans_sql('certain')} AS strict_spans, {_sort_spans_sql('array_union(certain, widest)')} AS spans)",
        certain=strip_span_fields(f"concat({strict_sql})"),
        selected=strip_span_fields(
            f"filter({_CANDIDATES_SQL}, span -> {model.selects()})"
        ),
        widest=with_outermost_spans("concat(certain, selected)", "outer"),
    )
    empty_sql = "struct(array() AS strict_spans, array() AS spans)"
    detection_sql = let(
        f"if(body RLIKE {literal(PREFILTER_PATTERN)}, {spans_sql}, {empty_sql})",
        body=_TEXT_SQL,
    )
    # Use a generator so detection runs once per row; the optimizer would inline a plain column into each of its uses.
    with_spans = docs.drop("strict_spans", "spans").select(
        "*", F.expr(f"inline_outer(array({detection_sql}))")
    )
    text_sql = "make_valid_utf8(string(text))"
    return with_spans.withColumn("redacted", F.expr(redacted(text_sql, "spans")))


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost threshold on held-out candidates, breaking ties by distance to the break-even point."""
    thresholds = np.arange(0.05, 1, 0.05)
    is_selected = probabilities > thresholds[:, None]
    costs = miss_cost * (labels & ~is_selected).sum(axis=1) + (
        ~labels & is_selected
    ).sum(axis=1)
    break_even = 1 / (1 + miss_cost) if labels.any() else 1
    return round(
        float(thresholds[np.lexsort((np.abs(thresholds - break_even), costs))[0]]), 2
    )


def _sort_spans_sql(spans: str) -> str:
    kinds = f"array({', '.join(map(literal, CANDIDATE_PATTERNS))})"
    return f"""array_sort({spans}, (one, other) -> if(one.start <> other.start, one.start - other.start,
        int(array_position({kinds}, one.kind) - array_position({kinds}, other.kind))))"""
