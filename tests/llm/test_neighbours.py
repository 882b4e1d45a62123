import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from dealerlake.llm import queries
from dealerlake.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    compute_recall,
)
from dealerlake.llm.permutations import build_inverted_index
from tests.support import make_df, collect_sorted

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: np.ndarray) -> list[tuple]:
    """Return the five nearest neighbours of every 50th vector, using row indices as IDs."""
    norms = np.sqrt((vectors**2).sum(axis=1))
    rows = []
    for query_id in range(0, len(vectors), 50):
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6]
            if vec_id != query_id
        ][:5]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return rows


def share_found(actual: list[tuple], expected: list[tuple]) -> float:
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in actual}
    assert len(scores) == len(expected)
    expected_scores = {
        (query_id, vec_id): pytest.approx(score, abs=1e-14)
        for query_id, _, vec_id, score in expected
    }
    return np.mean(
        [scores.get(pair) == score for pair, score in expected_scores.items()]
    )


def test_inverted_index_computes_footrule_distance():
    index = build_inverted_index(
        np.array([[0, 1, 2], [2, 1, 0], [3, 4, 5], [1, 0, 5]]), pivot_count=6
    )
    assert index.footrule(np.array([0, 1, 2])).tolist() == [0, 4, 12, 4]


def test_recall_on_sample_data(spark, large_sample_dir):
    table = pq.read_table(Path(large_sample_dir, "embeddings.parquet")).sort_by(
        "vec_id"
    )
    expected = brute_force_neighbours(np.array(table["embedding"].to_pylist()))
    assert (
        share_found(
            collect_sorted(queries.nearest_embeddings(spark, large_sample_dir)),
            expected,
        )
        >= 0.9
    )


def test_recall_on_full_shards_with_one_third_duplicates(spark):
    vectors = np.random.default_rng(0).normal(size=(16_000, 64))
    vectors[::3] = vectors[0]
    df = make_df(spark, SCHEMA, list(enumerate(vectors.tolist())))
    index = build_index(df)
    query_df = df.where("vec_id % 50 = 0")
    expected = brute_force_neighbours(vectors)
    result = find_nearest_neighbours(index, query_df, block_rows=100)
    assert index.shard_count == 2
    assert (
        compute_recall(index, query_df, result)
        == share_found(collect_sorted(result), expected)
        >= 0.9
    )
    assert [row[2] for row in collect_sorted(result)[:5]] == [3, 6, 9, 12, 15]


def test_banded_search_scores_each_shard_block_pair_once_in_double_precision(spark):
    vectors = np.random.default_rng(1).normal(size=(1150, 8)).astype(np.float32)
    df = make_df(
        spark, "vec_id long, embedding array<float>", list(enumerate(vectors.tolist()))
    )
    index = build_index(df, pivot_count=32, depth=8, shard_rows=55)
    result = find_nearest_neighbours(
        index, df.where("vec_id % 50 = 0"), rerank=None, block_rows=1
    )
    assert index.shard_count == 21
    assert dict(index.shards.dtypes)["embedding"] == "array<array<float>>"
    assert (
        share_found(
            collect_sorted(result), brute_force_neighbours(vectors.astype(np.float64))
        )
        == 1
    )


def test_handles_edge_case_vectors_ties_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [2.0, 0.0]),
        (2, [1e300, 0.0]),
        (1, [3.0]),
        (1, [3.0]),
        (3, [-3.0, 0.0, 4.0]),
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *zip(range(50, 1000, 50), invalid_vectors)]
    df = make_df(spark, SCHEMA, rows).withColumns(
        {"score": lit(None), "part": lit("x")}
    )
    result = find_nearest_neighbours(build_index(df), df.where("vec_id % 50 = 0"))
    assert collect_sorted(result) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, -0.6)]


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0, 2.0])]], ids=["no rows", "only the query"]
)
def test_query_without_candidates_returns_no_rows(spark, rows):
    index = build_index(make_df(spark, SCHEMA, rows))
    assert (
        collect_sorted(
            find_nearest_neighbours(index, make_df(spark, SCHEMA, [(0, [1.0, 2.0])]))
        )
        == []
    )
