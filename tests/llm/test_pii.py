"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from trendrank.llm import queries
from trendrank.llm.boosting import BoostedTrees, calibrate
from trendrank.llm.learning import sigmoid
from trendrank.llm.pii import find_pii, fit_pii
from trendrank.llm.pii_examples import generate_annotated_examples
from trendrank.llm.tables import read_documents


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted_digits = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        14 <= len(weighted_digits) <= 19
        and sum(number // 10 + number % 10 for number in weighted_digits) % 10 == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def strict_spans(text):
    spans = [
        (*match.span(), pii_type)
        for pii_type, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def spans_to_tuples(spans):
    return [tuple(span.values()) for span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_annotated_examples(spark))


def test_strict_spans_match_reference_patterns_and_are_subset_of_spans(spark, model):
    rng = TextGenerator().random
    fragments = [
        *"a@.-+ (_😀é\n",
        "1",
        "25",
        "256",
        "007",
        "x@y.z",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 555 010 9999",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(600)),
    ]
    rows = collect_sorted_by_id(
        find_pii(with_conflicting_columns(make_documents_df(spark, texts)), model)
    )
    assert [spans_to_tuples(row["strict_spans"]) for row in rows] == list(
        map(strict_spans, texts)
    )
    for row in rows:
        spans = spans_to_tuples(row["spans"])
        assert (
            set(spans_to_tuples(row["strict_spans"])) <= set(spans)
            and row["body"] == "mine"
        )
        pii_offsets = {
            offset for start, end, _ in spans for offset in range(start, end)
        }
        non_pii_text = "".join(
            char
            for offset, char in enumerate(row["text"] or "")
            if offset not in pii_offsets
        )
        assert re.sub(r"\[[A-Z_]+\]", "", row["redacted"] or "") == non_pii_text
    assert [row["redacted"] for row in rows[: len(EDGE_CASE_TEXTS)]] == EDGE_CASE_TEXTS


def test_redacts_based_on_format_and_context(spark, model):
    cases = {
        "😀\ufeff To ann@example.org\ufeff or bob [at] example [dot] org.": "😀\ufeff To [EMAIL]\ufeff or [EMAIL].",
        "from rené.77@mail.example.com today": "from [EMAIL] today",
        "Please call 5550109999 after six": "Please call [PHONE] after six",
        "we are at (555) 010-9999, in 12 Sample Street": "we are at [PHONE], in [ADDRESS]",
        "so +1 (555) 010-9999 4111111111111111 too": "so [PHONE] [CARD] too",
        "SSN: 000-12-3456 and born 14/02/1990": "SSN: [NATIONAL_ID] and born [BIRTH_DATE]",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"': 'token = "[SECRET]"',
        "pay to DE00 1234 5678 9012 3456 78 soon": "pay to [IBAN] soon",
        "Your order 5550109999 has left": None,
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567": None,
        "published 14/02/1990 at 12:30:15, for 1990-2020": None,
        "the 2019 World Series had 1.250.000 views": None,
    }
    rows = collect_sorted_by_id(find_pii(make_documents_df(spark, cases), model))
    assert [row["redacted"] for row in rows] == [
        redacted or text for text, redacted in cases.items()
    ]


def test_handles_very_long_and_pii_dense_texts(spark, model):
    texts = [
        "a" * 1_000_000 + " 1",
        "1" * 500_000,
        "1 " * 100_000,
        "x@" + "y." * 100_000 + "z",
        "é a@b.cd " * 20_000,
    ]
    rows = collect_sorted_by_id(find_pii(make_documents_df(spark, texts), model))
    assert [len(row["strict_spans"]) for row in rows] == [0, 0, 0, 1, 20_000]
    assert rows[-1]["redacted"] == "é [EMAIL] " * 20_000


def test_model_generalizes_to_held_out_examples(spark, model):
    holdout_df = generate_annotated_examples(spark, per_case=160).exceptAll(
        generate_annotated_examples(spark)
    )
    predictions_df = find_pii(
        holdout_df.selectExpr("text", "size(spans) > 0 AS is_personal"), model
    )
    detection_rates = dict(
        predictions_df.selectExpr("is_personal", "int(size(spans) > 0) AS hit")
        .groupBy("is_personal")
        .avg()
        .collect()
    )
    assert detection_rates[True] > 0.97 and detection_rates[False] < 0.05


def test_plan_has_no_python_udf_or_shuffle(spark, model, sample_dir, capsys):
    find_pii(read_documents(spark, sample_dir), model).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert find_pii(make_documents_df(spark, []), model).collect() == []
    empty_model = fit_pii(generate_annotated_examples(spark).limit(0))
    assert (
        find_pii(make_documents_df(spark, ["call 5550109999, a@b.cd"]), empty_model)
        .first()
        .redacted
        == "call 5550109999, [EMAIL]"
    )


def test_boosted_tree_sql_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(5, size=(300, 3)).astype(float)
    labels = (features[:, 0] > 2) != (features[:, 1] > 0)
    trees = BoostedTrees.fit(features, labels, n_trees=10, depth=3)
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "features array<double>"
    )
    margins = [
        margin for (margin,) in features_df.selectExpr(trees.sql("features")).collect()
    ]
    assert margins == pytest.approx(trees.margins(features))
    assert ((trees.margins(features) > 0) == labels).all()


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert calibrate(
        4 * logits + 2, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx((0.25, -0.5), abs=0.04)


def test_personal_data_query_matches_reference_on_sample_documents(spark, sample_dir):
    for row, doc in zip(
        collect_sorted_by_id(queries.personal_data(spark, sample_dir)),
        collect_sorted_by_id(read_documents(spark, sample_dir)),
    ):
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}"
            for start, end, pii_type in strict_spans(doc["text"])
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            row[f"n_{pii_type}"] == serialized_spans.count(pii_type)
            for pii_type in REFERENCE_FORMATS
        )
