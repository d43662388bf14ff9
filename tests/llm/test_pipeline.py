"""End-to-end tests for the corpus pipeline. All documents and toxic terms are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import records
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from trefoil.llm.token_shards import read_token_shards

BENCHMARK_ITEM = random_text(-1, 25)
CLEAN, TOXIC = range(200), range(200, 230)


def write_inputs(spark, input_dir, corpus):
    corpus.write.parquet(f"{input_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC[:20]]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [(n, random_text(n, 150)) for n in CLEAN] + [
        (n, f"{random_text(n, 70)} zorkhead {random_text(-n, 70)} blärg") for n in TOXIC
    ]
    rows += [
        (300, random_text(5, 150).upper()),
        (6, random_text(6, 150)),
        (301, random_text(301, 900)),
        (302, f"{random_text(301, 900)} more"),
    ]
    rows += [
        (400, f"{random_text(400, 90)} {BENCHMARK_ITEM}"),
        (500, None),
        (501, ""),
        (None, random_text(600, 150)),
    ]
    sources = [
        "big" if n % 4 else (None, "small")[n % 8 == 0] for n in range(len(rows))
    ]
    corpus = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [n for n, _ in rows], sources)
    )
    manifest_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path / "in", corpus), str(tmp_path / "out")
    )

    outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]
    assert all(output.columns == corpus.columns for output in outputs[:-1])
    id_counts = [
        Counter(row["doc_id"] for row in records(output))
        for output in (corpus, *outputs)
    ]
    assert id_counts[0] - id_counts[1] == Counter(TOXIC)
    assert id_counts[1] - id_counts[2] == Counter([300, 6, 302, 501])
    assert id_counts[2] - id_counts[3] == Counter([400])
    assert (
        set(id_counts[4]) < set(id_counts[3]) and 2 <= max(id_counts[4].values()) <= 3
    )
    word_counts = Counter()
    for row in records(outputs[3]):
        word_counts[row["source"]] += len((row["text"] or "").split())
    observed_weights = [
        8 * word_counts[source] / word_counts.total()
        for source in ("big", "small", None)
    ]
    assert observed_weights == pytest.approx([5, 2, 1], rel=0.03)
    assert id_counts[5] == id_counts[4]
    assert (
        read_token_shards(spark, f"{tmp_path}/out/tokens").count()
        == manifest_df.count()
        == id_counts[4].total()
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_inputs(spark, tmp_path, documents(spark, []))
        ).collect()
        == []
    )
