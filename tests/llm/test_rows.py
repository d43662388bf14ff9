import pytest

from tests.helpers import collect_row_counts
from tests.llm.corpus import documents, with_conflicting_columns
from trefoil.llm import bloom
from trefoil.llm.rows import row_key, exclude_by_key


@pytest.mark.parametrize("slots", [1, 32, bloom.MAX_SLOTS])
def test_exclude_by_key_without_broadcast_is_exact_at_any_bloom_filter_saturation(
    spark, configure, monkeypatch, slots
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(bloom, "MAX_SLOTS", slots)
    texts = ["keep", "drop", None] * 300
    ids = [n // 6 or None for n in range(900)]
    corpus = with_conflicting_columns(documents(spark, texts, ids))
    filtered_df = exclude_by_key(
        corpus, corpus.filter("text = 'drop'").select(row_key("text"))
    )
    assert collect_row_counts(filtered_df) == collect_row_counts(
        corpus.filter("text IS DISTINCT FROM 'drop'")
    )
