"""The corpus in these tests is synthetic, including its toxic term and email address."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    TextGenerator,
    collect_sorted_by_id,
    track_packed_row_counts,
    with_conflicting_columns,
)
from trendrank.llm import anchors
from trendrank.llm.tables import read_documents, tokenizer_file
from trendrank.storage import materialize


def write_corpus(corpus_dir, texts, toxic_labels):
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.array(["web"] * len(texts), pa.string()),
        "n_chars": pa.array([text and len(text) or 0 for text in texts], pa.int64()),
    }
    pq.write_table(pa.table(columns), corpus_dir / "documents.parquet")
    label_columns = {
        "doc_id": columns["doc_id"][: len(toxic_labels)],
        "toxic": pa.array(toxic_labels, pa.int32()),
    }
    pq.write_table(pa.table(label_columns), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    generator = TextGenerator()
    toxic_labels = [int(i % 4 == 3) for i in range(80)]
    texts = [
        generator.text(150) + " zorglub" * 4 * is_toxic for is_toxic in toxic_labels
    ]
    texts += [
        f"{generator.text(100)} zorglub, zorglub and zorglub",
        generator.edited(texts[0], 1),
        f"own words|{texts[1][:300]}|more own words",
        texts[2][100:400],
        "write to ann@example.org soon",
        None,
        "",
        generator.text(50_000),
    ]
    corpus_dir = write_corpus(tmp_path, texts, toxic_labels)
    expected = dict(enumerate(texts))
    changes_by_stage = [
        ([*range(3, 80, 4), 80], {}),
        ([81], {}),
        ([83], {82: "own words||more own words"}),
        ([], {84: "write to [EMAIL] soon"}),
    ]

    docs_df = with_conflicting_columns(read_documents(spark, corpus_dir))
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, changes_by_stage
    ):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        } | updated_texts
        rows = collect_sorted_by_id(docs_df)
        assert docs_df.dtypes == input_df.dtypes
        assert [(row["doc_id"], row["text"]) for row in rows] == list(expected.items())
        assert all(
            row["n_chars"] == len(row["text"] or "")
            and row["score"] == row["spans"] == "mine"
            for row in rows
        )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    } == set(expected)


def test_interrupted_job_resumes_and_writes_tokens_of_retained_documents(
    spark, tmp_path, monkeypatch
):
    generator = TextGenerator()
    page = generator.text(80)
    long_text = generator.text(1500)
    corpus_dir = write_corpus(
        tmp_path, [page, page, "ask ann@example.org", long_text], []
    )
    output_dir = str(tmp_path / "out")

    def failing_stage(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.write_training_set(spark, corpus_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    report = sorted(
        corpus_pipeline.write_training_set(spark, corpus_dir, output_dir).collect()
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    expected = [
        np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for text in (page, "ask [EMAIL]", long_text)
    ]
    sequences = [
        row.ids
        for row in spark.read.parquet(f"{output_dir}/sequences/current").collect()
    ]
    assert sorted(np.frombuffer(b"".join(sequences), "<u4")) == sorted(
        np.concatenate(expected)
    )
    assert all(
        any(token_ids[-2048:].tobytes() in sequence for sequence in sequences)
        for token_ids in expected
    )
    assert [row.n_rows for row in report] == [4, 4, 3, 3, 3, len(sequences)]
    assert report[-1].n_bytes == sum(token_ids.nbytes for token_ids in expected)
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.write_training_set(spark, f"{corpus_dir}/other", output_dir)


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_or_all_null_corpus(spark, tmp_path, texts):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, texts, []))
    assert [row.length for row in packed_df.collect()] == [1] * len(texts)


def test_passage_dedup_avoids_one_packed_row_per_bucket_pair(
    spark, tmp_path, monkeypatch
):
    generator, n_buckets = TextGenerator(), 400
    pages = [generator.text(80) for _ in range(800)]
    texts = [*pages, *(f"<{page}>" for page in pages)]
    corpus_dir = write_corpus(tmp_path, texts, [])
    monkeypatch.setattr(
        anchors, "BUCKET_TEXT_BYTES", len("".join(texts).encode()) // n_buckets
    )
    row_counts = track_packed_row_counts(monkeypatch)
    deduped_rows = collect_sorted_by_id(
        corpus_pipeline.cut_repeated_passages(
            spark, read_documents(spark, corpus_dir), corpus_dir
        )
    )
    assert [row["text"] for row in deduped_rows] == [*pages, *["<>"] * len(pages)]
    assert 0 < sum(row_counts) < n_buckets**2 / 5
