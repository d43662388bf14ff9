import random

import pytest

from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    random_text,
    with_conflicting_columns,
    words_of,
)
from trefoil.llm import bloom
from trefoil.llm.decontamination import (
    MatchConfig,
    measure_contamination,
    drop_contaminated,
)
from trefoil.llm.set_join import candidate_pairs, prefix_postings

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_matches(text, items, config):
    """Return the positions of the matched words and the ids of the benchmark items that match them."""
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, words_of(item)) for item_id, item in items):
        window_size = min(len(item), config.window_words or len(item))
        shingle_size = min(window_size, config.shingle_words)
        for probe in (
            item[n : n + window_size]
            for n in range(len(item) - window_size + 1)
            if item
        ):
            probe_shingles = set(zip(*(probe[n:] for n in range(shingle_size))))
            for start in range(max(len(words) - window_size, 0) + 1):
                window = words[start : start + window_size]
                overlap = probe_shingles & set(
                    zip(*(window[n:] for n in range(shingle_size)))
                )
                if window == probe or (
                    config.threshold
                    and len(overlap) / len(probe_shingles) >= config.threshold
                ):
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(str(item_id))
    return matched_positions, sorted(matched_ids - {"None"})


@pytest.mark.parametrize(
    ("matching", "filter_slots"),
    [
        (MatchConfig(), 1 << 21),
        (MatchConfig(), 2),
        (MatchConfig(None, 0.6, 3), 1 << 21),
        (MatchConfig(8, 0.75, 1), 1 << 21),
    ],
)
def test_contamination_matches_brute_force(spark, monkeypatch, matching, filter_slots):
    monkeypatch.setattr(bloom, "MAX_SLOTS", filter_slots)
    rng = random.Random(0)
    texts = [
        random_text(n, length, 40)
        for n, length in enumerate([2, 3, 5, 9, 10, 11, 17, 33])
    ]
    texts += [
        "one",
        "same " * 12,
        "école STRAßE",
        None,
        "?!",
        texts[-1],
        "a b c d a b c d a b",
    ]
    items = [*enumerate(texts), (7, texts[7]), (None, random_text(99, 12, 40))]
    corpus = [
        *EDGE_CASE_TEXTS,
        *texts,
        "b c d a b c d a b c",
        " ".join(texts[7].split()[3:]),
    ]
    for n in range(50):
        passage = (
            mutate_text(rng.choice(items)[1] or "none", n, n % 3)
            .upper()
            .replace(" ", rng.choice([" ", ",\n"]))
        )
        corpus.append(
            f"{random_text(100 + n, n % 19, 40)} {passage} {random_text(200 + n, n % 5, 40)} {passage * (n % 2)}"
        )

    results = collect_by_id(
        measure_contamination(
            documents(spark, corpus),
            spark.createDataFrame(items, BENCHMARK_SCHEMA),
            matching,
        )
    )
    for doc_id, text in enumerate(corpus):
        positions, item_ids = brute_force_matches(text, items, matching)
        row = results[doc_id]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words_of(text)),
            len(positions),
            item_ids,
        ), text
        assert [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ] == sorted(positions)


def test_set_join_applies_prefix_length_and_position_filters(spark):
    def make_postings(id_col, **token_sets):
        rows = [
            (key, token, len(tokens), pos)
            for key, tokens in token_sets.items()
            for pos, token in enumerate(tokens)
        ]
        return spark.createDataFrame(
            rows, f"{id_col} string, token int, size int, position int"
        )

    prefixes_df = prefix_postings(make_postings("probe", p=[3, 4, 5, 6, 7]), 0.8)
    blocks_df = make_postings(
        "block",
        match=[4, 5, 6, 7],
        no_prefix=[5, 6, 7, 8],
        short=[3, 4, 5],
        late=[1, 2, 4, 5, 6],
    )
    assert collect_row_counts(candidate_pairs(blocks_df, prefixes_df)) == {
        ("match", "p", 4): 1
    }


def test_drops_rows_by_text_including_match_at_end_of_long_document(spark):
    item = random_text(0, 12)
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame([(1, item)], BENCHMARK_SCHEMA)
    )
    rows = [
        (None, item),
        (None, "clean"),
        (1, item),
        (1, item),
        (1, "clean"),
        (1, "clean"),
        (2, None),
    ]
    rows.append((3, f"{random_text(1, 300_000)} {item}"))
    corpus_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert clean_df.columns == corpus_df.columns
    assert collect_row_counts(clean_df, "doc_id", "text") == {
        (None, "clean"): 1,
        (1, "clean"): 2,
        (2, None): 1,
    }
    hit_counts = collect_row_counts(
        measure_contamination(corpus_df, benchmark_df), "doc_id", "n_hit"
    )
    assert hit_counts == {
        (None, 12): 1,
        (None, 0): 1,
        (1, 12): 2,
        (1, 0): 2,
        (2, 0): 1,
        (3, 12): 1,
    }
    assert drop_contaminated(corpus_df, benchmark_df.limit(0)).count() == len(rows)
    assert measure_contamination(corpus_df.limit(0), benchmark_df).collect() == []
