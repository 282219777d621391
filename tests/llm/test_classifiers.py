import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents_df,
    make_labels_df,
    with_conflicting_columns,
)
from trendrank.llm import queries
from trendrank.llm.quality import (
    N_FEATURES,
    QualityModel,
    encode_passages,
    fit_quality,
    score_quality,
)
from trendrank.llm.tables import read_labels
from trendrank.llm.toxicity import (
    CooMatrix,
    fit_cumulative_link,
    fit_toxicity,
    score_toxicity,
)

# Made-up words used as placeholders for insults.
INSULTS = ["zorglub", "blartox", "snivelq", "wumpox"]


def make_junk_text(generator, n_words):
    return " ".join(
        [*generator.words(n_words), *(f"{word}###" for word in generator.words(40))]
    )


def make_toxic_text(generator, n_insults, n_words=80):
    return " ".join(
        generator.words(n_words) + generator.random.choices(INSULTS, k=n_insults)
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    generator = TextGenerator()
    texts = [
        generator.text(40 + 3 * n) if n % 2 else make_junk_text(generator, 3 * n)
        for n in range(200)
    ]
    labels = [n % 2 for n in range(200)] + [None]
    return fit_quality(
        with_conflicting_columns(make_documents_df(spark, [*texts, None])),
        make_labels_df(spark, labels),
        steps=300,
    )


def test_attention_detects_low_quality_passage_at_end_of_long_text(
    spark, quality_model
):
    generator = TextGenerator(1)
    clean_row, junk_row = collect_sorted_by_id(
        score_quality(
            make_documents_df(
                spark, [generator.text(1000), make_junk_text(generator, 1000)]
            ),
            quality_model,
        )
    )
    assert clean_row["score"] > 0.9 and junk_row["score"] < 0.1
    assert (
        sum(junk_row["attention"]) == pytest.approx(1, abs=1e-5)
        and sum(junk_row["attention"][-2:]) > 0.5
    )


def test_quality_scoring_handles_edge_case_texts(spark, quality_model):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, TextGenerator().text(800_000)])
    )
    rows = collect_sorted_by_id(score_quality(docs, quality_model))
    assert all(0 <= row["score"] <= 1 and row["label"] == "mine" for row in rows)
    assert (
        rows[0]["score"] == rows[1]["score"] and rows[-2]["score"] == rows[-3]["score"]
    )


def test_passage_encoding_is_independent_of_other_texts_in_batch():
    texts = ["a b a b a b a", None, "a b", TextGenerator().text(70), " "]
    batch_features, bag_offsets = encode_passages(pa.array(texts))
    assert bag_offsets.tolist() == [0, 1, 2, 3, 6, 7]
    assert (
        batch_features
        == np.vstack(
            [encode_passages(pa.array([text], pa.string()))[0] for text in texts]
        )
    ).all()


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = QualityModel.untrained(rng)
    model.weights["output"] += rng.normal(size=model.weights["output"].shape)
    features = rng.random((9, N_FEATURES))
    bag_offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss():
        scores = model.forward(features, bag_offsets).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(features, bag_offsets, labels).items():
        base_loss = compute_loss()
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        model.weights[name] += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        model.weights[name] -= perturbation


def test_models_handle_empty_training_set(spark):
    empty_df = make_documents_df(spark, [])
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    labels = make_labels_df(spark, [1, 0])
    quality = fit_quality(empty_df, labels)
    toxicity = fit_toxicity(empty_df, labels, flag_grades=3)
    assert {row.score for row in score_quality(docs, quality).collect()} == {0.5}
    assert {row.is_toxic for row in score_toxicity(docs, toxicity).collect()} == {False}
    assert (
        score_quality(empty_df, quality).collect()
        == score_toxicity(empty_df, toxicity).collect()
        == []
    )


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.poisson(0.5, (20_000, 3)).astype(float)
    grades = np.searchsorted(
        [1.0, 2.5, 4.0], dense @ [2.0, 0.7, 0.0] + rng.logistic(size=len(dense))
    )
    rows, columns = np.nonzero(dense)
    weights, thresholds = fit_cumulative_link(
        CooMatrix(rows, columns, dense[rows, columns], dense.shape), grades
    )
    assert weights == pytest.approx([2.0, 0.7, 0.0], abs=0.1)
    assert thresholds == pytest.approx([1.0, 2.5, 4.0], abs=0.12)


@pytest.mark.parametrize("as_flags", [False, True])
def test_severity_increases_with_insult_count_and_edge_cases_are_not_toxic(
    spark, as_flags
):
    generator = TextGenerator()
    grades = [n % 6 if n % 6 < 4 else 0 for n in range(600)]
    docs = make_documents_df(
        spark, [make_toxic_text(generator, 4 * grade) for grade in grades]
    )
    labels = make_labels_df(
        spark, [min(grade, 1) if as_flags else grade for grade in grades]
    )
    model = fit_toxicity(with_conflicting_columns(docs), labels, flag_grades=3)

    texts = [make_toxic_text(generator, n_insults) for n_insults in (0, 4, 8, 14)] + [
        make_toxic_text(generator, 200, 20_000).upper()
    ]
    rows = collect_sorted_by_id(
        score_toxicity(
            with_conflicting_columns(make_documents_df(spark, texts + EDGE_CASE_TEXTS)),
            model,
        )
    )
    assert [row["is_toxic"] for row in rows] == [False] + [True] * 4 + [False] * len(
        EDGE_CASE_TEXTS
    )
    assert np.all(np.diff([row["severity"] for row in rows[:4]]) > 0)
    assert as_flags or [row["grade"] for row in rows[:4]] == [0, 1, 2, 3]


def test_quality_recall_on_held_out_sample_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    held_out_df = (
        queries.quality_scores(spark, sf_dir)
        .filter("held_out")
        .join(read_labels(spark, sf_dir, "quality"), "doc_id")
    )
    recalls = (
        held_out_df.selectExpr("label", "int(predicted = label) AS right")
        .groupBy("label")
        .avg("right")
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.95 for _, recall in recalls)


def test_toxicity_flag_rates_on_held_out_sample_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    docs = queries.read_documents(spark, sf_dir)
    labels = read_labels(spark, sf_dir, "toxic")
    model = fit_toxicity(docs, labels.filter("doc_id % 4 > 0"), flag_grades=3)
    held_out_df = score_toxicity(docs, model).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    flag_rate_by_label = dict(
        held_out_df.selectExpr("label", "int(is_toxic) AS flagged")
        .groupBy("label")
        .avg("flagged")
        .collect()
    )
    assert flag_rate_by_label[0] < 0.01 and flag_rate_by_label[1] > 0.9
