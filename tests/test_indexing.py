from collections import Counter
from dataclasses import dataclass

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.helpers import ratings, read_records, records, collect_row_counts
from trefoil.operators.enrich import enrich_ratings
from trefoil.plans import retrieval
from trefoil.plans.history_sql import MERGED_RATINGS_SQL
from trefoil.plans.inputs import RUN_CONTEXT
from trefoil.retrieval.encoders import HashingEncoder, embed_text
from trefoil.sources.scratch import materialize


@dataclass(frozen=True)
class StrictEncoderStub(HashingEncoder):
    """Encoder stub that raises ValueError for any text in `refused`."""

    refused: frozenset = frozenset()

    def load(self):
        encode = HashingEncoder.load(self)

        def check_and_encode(texts):
            if self.refused.intersection(texts):
                raise ValueError("refused text")
            return encode(texts)

        return check_and_encode


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("aAz09 _-éK\n\x00", max_size=20), min_size=1, max_size=5))
def test_hashing_encoder_matches_brute_force(texts):
    vectors = HashingEncoder().load()(texts).astype(np.float32)
    assert np.array_equal(vectors, [brute_force.embedding(text) for text in texts])


def test_chunk_documents_matches_brute_force(spark, any_dir):
    documents = read_records(any_dir, "documents")
    chunks_by_doc = {
        row["doc_id"]: brute_force.chunks(row["text"] or "") for row in documents
    }
    expected = (
        (doc_id, *chunk)
        for doc_id, texts in chunks_by_doc.items()
        for chunk in enumerate(texts)
    )
    assert collect_row_counts(retrieval.chunk_documents(spark, any_dir)) == Counter(
        expected
    )


def test_embed_questions_matches_brute_force(spark, any_dir):
    questions = {
        row["question_id"]: row["question"]
        for row in read_records(any_dir, "chat_questions")
    }
    expected = (
        (
            question_id,
            len(brute_force.tokens(text)),
            None if text is None else tuple(brute_force.embedding(text).tolist()),
        )
        for question_id, text in questions.items()
    )
    assert collect_row_counts(retrieval.embed_questions(spark, any_dir)) == Counter(
        expected
    )


def test_embed_text_limits_batch_size_and_preserves_row_alignment(spark):
    class BatchSizeEncoder(HashingEncoder):
        def load(self):
            return lambda texts: [[int(text), len(texts)] for text in texts]

    texts_df = spark.range(0, 5000, numPartitions=1).selectExpr(
        "id", "string(nullif(id % 3000, 7)) AS text"
    )
    rows = records(embed_text(texts_df, "text", BatchSizeEncoder(2)))
    assert [row["embedding"] and row["embedding"][0] for row in rows] == [
        None if i % 3000 == 7 else i % 3000 for i in range(5000)
    ]
    assert max(row["embedding"][1] for row in rows if row["text"]) <= 512


@pytest.fixture(scope="module")
def two_lists(spark):
    shared_row = {
        "ticker": "a",
        "name": "Stays",
        "industry": "Tech",
        "total_score": 900.0,
    }
    snapshots = (
        [shared_row, {"ticker": "b", "name": "Before"}],
        [shared_row, {"ticker": "c", "name": "Afterwards"}],
    )
    return [
        materialize(enrich_ratings(ratings(spark, *rows), RUN_CONTEXT))
        for rows in snapshots
    ]
