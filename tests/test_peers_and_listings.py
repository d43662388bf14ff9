import random
from collections import Counter, defaultdict

import numpy as np

from tests import brute_force
from tests.helpers import (
    ratings,
    denormalize_total,
    records,
    collect_row_counts,
    write_tables,
)
from trefoil.operators import peers as tiling
from trefoil.operators.benchmarks import clipped_industry_means
from trefoil.operators.components import find_connected_components
from trefoil.operators.enrich import score_ratings
from trefoil.operators.peers import find_pillar_peers
from trefoil.plans import inputs, insights
from trefoil.rules import PILLARS


def assert_peers_are_nearest(data_dir, peers_df):
    point_columns = ["industry", *PILLARS]
    ratings_pdf = (
        brute_force.load_scored_ratings(data_dir)
        .dropna(subset=["ticker", *point_columns])
        .query("ticker != ''")
    )
    companies_pdf = ratings_pdf.sort_values(point_columns).drop_duplicates("ticker")
    peers_by_company = defaultdict(list)
    for row in sorted(records(peers_df), key=lambda row: row["rank"]):
        peers_by_company[row["ticker"], row["industry"]].append(row)
    for industry, group in companies_pdf.groupby("industry"):
        points = group[list(PILLARS)].to_numpy()
        index_by_ticker = {
            ticker: index for index, ticker in enumerate(group["ticker"])
        }
        for ticker, index in index_by_ticker.items():
            distances = np.linalg.norm(points - points[index], axis=1)
            expected_distances, rows = np.sort(distances)[1:6], peers_by_company.pop(
                (ticker, industry), []
            )
            assert [row["rank"] for row in rows] == list(
                range(1, len(expected_distances) + 1)
            )
            assert len({ticker, *(row["peer_ticker"] for row in rows)}) == len(rows) + 1
            assert np.allclose([row["distance"] for row in rows], expected_distances)
            assert np.allclose(
                [distances[index_by_ticker[row["peer_ticker"]]] for row in rows],
                expected_distances,
            )
    assert not peers_by_company


def test_peers_match_brute_force(spark, any_dir):
    assert_peers_are_nearest(any_dir, insights.approx_pillar_peers(spark, any_dir))


def test_peers_remain_exact_when_large_industry_is_tiled(spark, tmp_path):
    rng = np.random.default_rng(0)
    gaussian_points = rng.normal(300, 40, (2500, 3)).round()
    dense_points = rng.integers(300, 303, (1500, 3))
    collinear_points = np.arange(300)[:, None] * [1, 0, 0]
    outliers = [[5000, 300, 300], [-900, 0, 9000]]
    companies = [
        {"ticker": f"T{i}", "industry": "Tech" if i % 50 else f"Small {i % 7}"}
        | {f"{pillar}_score": score for pillar, score in zip(PILLARS, scores)}
        for i, scores in enumerate(
            np.vstack(
                [gaussian_points, dense_points, collinear_points, outliers]
            ).tolist()
        )
    ]
    data_dir = write_tables(tmp_path, ratings=companies)
    for points_per_tile in (1200, 40):
        peers_df = find_pillar_peers(
            inputs.scored(spark, data_dir), points_per_tile=points_per_tile
        )
        assert_peers_are_nearest(data_dir, peers_df)


def test_tile_size_is_bounded_with_small_samples(spark, monkeypatch):
    monkeypatch.setattr(tiling, "MAX_SAMPLES", 12)
    score_exprs = (
        f"double(pmod(hash(id, '{pillar}'), 9000)) AS {pillar}" for pillar in PILLARS
    )
    points_df = spark.range(3000).selectExpr(
        "'Tech' AS industry", *score_exprs, "0D AS reach"
    )
    tile_sizes = collect_row_counts(
        tiling._make_tile_router(spark, tiling._plan_tiles(points_df, 60))(points_df),
        "tile",
    )
    assert max(tile_sizes.values()) <= 120 and tile_sizes.total() == 3000


def test_connected_components_span_blocks_for_chain_and_star_graphs(spark):
    nodes = [f"T{i:04}" for i in range(700)]
    random.Random(0).shuffle(nodes)
    chain, star = nodes[:200], nodes[200:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges_df = spark.createDataFrame(
        sorted((max(edge), min(edge)) for edge in edges), "ticker string, parent string"
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert collect_row_counts(
        find_connected_components(edges_df, links_per_block=40)
    ) == Counter(expected)


def test_clipping_iterates_until_convergence_and_keeps_boundary_scores(spark):
    scores_by_industry = {
        "On the limit": [10.01] * 9 + [90.07],
        "Layered": [49, 51] * 20 + [100, 1000, 10_000],
    }
    rows = [
        {"industry": name, "total_score": denormalize_total(score)}
        for name in scores_by_industry
        for score in scores_by_industry[name]
    ]
    assert set(
        collect_row_counts(clipped_industry_means(score_ratings(ratings(spark, *rows))))
    ) == {
        ("On the limit", 10, 10, 18.02, 18.02, 0),
        ("Layered", 43, 40, 304.65, 50.0, 3),
    }
