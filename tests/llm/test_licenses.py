import random

import pytest

from tests.helpers import read_records, collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    random_text,
    with_conflicting_columns,
    words_of,
)
from trefoil.llm import queries
from trefoil.llm.license_templates import NOTICES, LicenseTemplate
from trefoil.llm.licenses import scan_licenses

BASE_PHRASE_LICENSES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_finds_all_blocks_meeting_containment_threshold(spark, threshold):
    rng = random.Random(0)
    templates = [
        LicenseTemplate(f"t{length}", random_text(length, length, 60))
        for length in (1, 3, 4, 5, 10, 16, 30)
    ]
    texts = [*EDGE_CASE_TEXTS]
    for n in range(80):
        texts.append(
            f"{random_text(n, n, 60)} {mutate_text(rng.choice(templates).text, n, n % 3)} {random_text(-n, n % 7, 60)}"
        )

    results = collect_by_id(
        scan_licenses(documents(spark, texts), templates, [], threshold)
    )
    for doc_id, words in enumerate(map(words_of, texts)):
        expected = []
        for template_index, template in enumerate(templates):
            template_words = words_of(template.text)
            stride = next(
                size for size in (1, 2, 4, 8, 16, 32) if size >= len(template_words)
            )
            for start in range(0, len(words), stride):
                block = words[start : start + 2 * stride]
                if (
                    containment := len(set(block) & set(template_words))
                    / len(set(template_words))
                ) >= threshold:
                    expected.append(
                        (
                            start,
                            start + len(block),
                            template.label,
                            template_index,
                            containment,
                        )
                    )
        assert [
            tuple(match.values()) for match in results[doc_id]["matches"]
        ] == sorted(expected)
        assert results[doc_id]["score"] == max(
            (match[-1] for match in expected), default=0
        )


def test_labels_line_wrapped_notices_and_ignores_scattered_words(spark):
    wrapped_notices = (notice.text.replace(" ", "\n# ", 3) for notice in NOTICES)
    texts = [
        f"{random_text(n, n)}\n# {notice} {random_text(n, 70)}"
        for n, notice in enumerate(wrapped_notices)
    ]
    texts += [
        mutate_text(NOTICES[0].text, 0, 3),
        f" {random_text(0, 40)} ".join(NOTICES[0].text.split()),
    ]
    results = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [results[n]["labels"] for n in range(len(texts))] == [
        *([notice.label] for notice in NOTICES),
        ["mit"],
        [],
    ]
    assert 0.8 <= results[len(NOTICES)]["score"] < 1


def test_license_mentions_counts_all_phrase_occurrences(spark, data_dir, tmp_path):
    texts = [
        row["text"] for row in read_records(data_dir, "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        f"{random_text(n, n)} Under the\nMIT license; CC-BY-NC cc by nc"
        for n in range(10)
    ]
    texts += [
        "license under the MIT",
        "under the mit licenses",
        f"{random_text(0, 300_000)} Apache License, Version 2.0",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    results = collect_by_id(queries.license_mentions(spark, str(tmp_path)))
    for doc_id, words in enumerate(map(words_of, texts)):
        ngrams = (
            (n, " ".join(words[n : n + size]))
            for size in (3, 4)
            for n in range(len(words) - size + 1)
        )
        occurrences = [
            (n, BASE_PHRASE_LICENSES[ngram])
            for n, ngram in ngrams
            if ngram in BASE_PHRASE_LICENSES
        ]
        starts = [n for n, _ in occurrences]
        labels = sorted({label for _, label in occurrences})
        start_range = min(starts, default=None), max(starts, default=None)
        assert list(results[doc_id].values())[:6] == [
            doc_id,
            len(words),
            len(occurrences),
            *start_range,
            ",".join(labels),
        ]
        assert set(labels) <= set(results[doc_id]["labels"].split(","))


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    texts = ["CC BY-NC", "CC BY-NC", "free", "CC BY-NC", None]
    corpus = with_conflicting_columns(documents(spark, texts, [1, 1, 1, None, None]))
    result_df = scan_licenses(corpus).selectExpr("doc_id", "size(places)", "score")
    assert collect_row_counts(result_df) == {
        (1, 1, 1.0): 2,
        (1, 0, 0.0): 1,
        (None, 1, 1.0): 1,
        (None, 0, 0.0): 1,
    }
    assert scan_licenses(corpus.limit(0)).collect() == []
