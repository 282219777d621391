import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from trendrank.llm import queries
from trendrank.llm.license_notices import LICENSE_NAMES
from trendrank.llm.licenses import scan_licenses
from trendrank.llm.tables import read_documents


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def mentions_in(text):
    words = tokenize_words(text)
    names = [(tokenize_words(name), label) for name, label in LICENSE_NAMES]
    return [
        (label, pos)
        for pos in range(len(words))
        for name, label in names
        if words[pos : pos + len(name)] == name
    ]


def brute_force_notices(text, templates, percent):
    words, matches = tokenize_words(text), []
    for template_index, template in enumerate(
        tokenize_words(template_text) for template_text, _ in templates
    ):
        stride = 1 << (len(template) - 1).bit_length()
        for start in range(0, len(words), stride):
            overlap = max(
                len(set(words[pos : pos + 2 * stride]) & set(template))
                for pos in range(start, start + stride)
            )
            if 100 * overlap >= percent * len(set(template)):
                matches.append((start, template_index, overlap / len(set(template))))
    return sorted(matches)


@pytest.mark.parametrize("percent", [40, 70, 100])
def test_filters_do_not_drop_matching_blocks(spark, percent):
    generator = TextGenerator(percent)
    generator.vocabulary = generator.vocabulary[:40] + generator.vocabulary[:5] * 8
    templates = [
        (generator.text(size), f"label{size}") for size in (1, 2, 3, 5, 8, 9, 14, 30)
    ]
    texts = [generator.text(size) for size in range(0, 300, 7)]
    rows = collect_sorted_by_id(
        scan_licenses(
            make_documents_df(spark, texts), templates, threshold=percent / 100
        )
    )
    actual = [
        [(hit["word"], hit["template"], hit["containment"]) for hit in row["notices"]]
        for row in rows
    ]
    assert any(actual) and actual == [
        brute_force_notices(text, templates, percent) for text in texts
    ]


def test_scan_handles_reworded_notices_license_names_and_edge_cases(spark):
    texts = [
        "# Redistribution and use in source and binary forms, with or without\n# changes, are permitted provided that"
        " the following conditions are met:",
        f"{TextGenerator().text(700_000)} CC-BY-NC, or the MIT\nLicense; cc by",
        "released under the apache",
        "license for a permit, cc byé",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        scan_licenses(with_conflicting_columns(make_documents_df(spark, texts)))
    )
    assert [row["labels"] for row in rows] == [
        ["bsd"],
        ["cc-by", "cc-by-nc", "mit"],
    ] + [[]] * (len(texts) - 2)
    assert [row["score"] for row in rows[:3]] == [18 / 19, 1, 0]
    assert [row["n_words"] for row in rows] == [
        len(tokenize_words(text)) for text in texts
    ]
    assert [[tuple(hit.values()) for hit in row["mentions"]] for row in rows] == list(
        map(mentions_in, texts)
    )


@pytest.mark.parametrize(
    "notice, labels",
    [
        # Synthetic notices. The last two pad an 8-word template to span 16 and 17 words.
        (
            "Licensed under the terms of the Apache Software License, Version 2.0",
            ["apache"],
        ),
        ("GNU Free and Open Source Documentation License", ["gfdl"]),
        (f"Licensed under the Apache {'x ' * 8}License, Version 2.0", ["apache"]),
        (f"Licensed under the Apache {'x ' * 9}License, Version 2.0", []),
    ],
)
def test_reworded_notice_labels_are_independent_of_offset(spark, notice, labels):
    texts = [
        f"{'x ' * offset}{notice}{' x' * n_trailing}"
        for offset in range(33)
        for n_trailing in (0, 30)
    ]
    rows = collect_sorted_by_id(scan_licenses(make_documents_df(spark, texts)))
    assert [(row["labels"], row["score"]) for row in rows] == [
        (labels, 1 if labels else 0)
    ] * len(texts)


def test_accepts_empty_input_and_rejects_templates_without_words(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), [("...", "wordless")])


def test_license_scan_query_on_sample_documents(spark, sample_dir):
    rows = collect_sorted_by_id(queries.license_scan(spark, sample_dir))
    for row, doc in zip(
        rows, collect_sorted_by_id(read_documents(spark, sample_dir)), strict=True
    ):
        mentions = mentions_in(doc["text"])
        starts = [start for _, start in mentions] or [None]
        assert (row["n_base"], row["first_word"], row["last_word"]) == (
            len(mentions),
            starts[0],
            starts[-1],
        )
        assert row["base_labels"] == ",".join(sorted({label for label, _ in mentions}))
        assert ("all-rights-reserved" in row["labels"]) == (
            "all rights reserved" in doc["text"].lower()
        )
