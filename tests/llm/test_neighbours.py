"""Tests for multiprobe LSH nearest-neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest

from perigee.llm.corpus import read_table
from perigee.llm.multiprobe import HashFamily, HashTables, build_probe_sequence
from perigee.llm.neighbours import find_nearest_neighbours
from perigee.llm.queries import embedding_neighbours
from perigee.session import create_local_df
from tests.compare import assert_rows
from tests.llm.samples import with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def compute_recall(result, vectors, query_ids, k):
    """Validate scores and ranks, and return the mean recall@k against exact search."""
    hits, rows = 0, sorted(result.collect())
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_top_k = [
            i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != query_id
        ][:k]
        neighbours = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours]
        )
        hits += len({row.vec_id for row in neighbours} & set(exact_top_k))
    return hits / k / len(query_ids)


def test_probe_sequence_visits_each_adjacent_bucket_once_nearest_first():
    probe_sequence = build_probe_sequence(4, 1000)
    perturbations = probe_sequence[:, :4] - probe_sequence[:, :3:-1]
    assert sorted(map(tuple, perturbations)) == list(product((-1, 0, 1), repeat=4))
    assert [np.flatnonzero(row).tolist() for row in probe_sequence[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]


def test_more_probes_improve_recall_with_few_false_positives():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((5000, 32))
    queries = points[:200] + 0.25 * rng.standard_normal((200, 32))
    family = HashFamily.draw(32, width=4.0, tables=4, projections=8)
    tables, recall = HashTables(family, points), {}
    for num_probes in (1, 100):
        probe_sequence = build_probe_sequence(8, num_probes)
        candidates = [
            tables.candidates(family.probes(query, probe_sequence)) for query in queries
        ]
        recall[num_probes] = np.mean(
            [i in indices for i, indices in enumerate(candidates)]
        )
        assert np.mean(list(map(len, candidates))) < 0.05 * len(points)
    assert recall[1] < 0.5 and recall[100] > 0.9


def test_recall_with_varying_norms_and_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.2, 3, (3000, 1))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    queries = df.filter("vec_id % 20 = 0")
    result = find_nearest_neighbours(
        df, queries, 10, tuning_queries=60, block_queries=60
    )
    assert compute_recall(result, vectors, range(0, 3000, 20), 10) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, 5.0]),
        (4, [-9.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])]
    )
    result = find_nearest_neighbours(df, df.filter("vec_id NOT IN (2, 3, 4)"), 20)
    assert_rows(result, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -9.0)])


def test_empty_input_returns_no_neighbours(spark):
    assert find_nearest_neighbours(
        embeddings(spark, []), embeddings(spark, []), 5
    ).isEmpty()


def test_query_meets_recall_target(spark, extracts):
    rows = read_table(spark, extracts, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    result = embedding_neighbours(spark, extracts)
    assert compute_recall(result, vectors, range(0, len(rows), 20), 20) >= 0.9
