import math

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.arrays import text_bytes
from starmart.llm.embedding_dedup import CosineSimilarity, find_near_duplicate_vectors
from tests.llm.made_up import brute_force_components, with_clashing_columns
from tests.support import assert_rows_equal, create_df


def run_vector_dedup(spark, rows, **options):
    vectors_df = create_df(spark, "vec_id bigint, embedding array<double>", rows)
    return find_near_duplicate_vectors(with_clashing_columns(vectors_df), **options)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_clusters_near_threshold_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(1)
    centroids = np.repeat(
        rng.standard_normal((44, 32)), [150, 30, 5, 2] + [1] * 40, axis=0
    )
    vectors = centroids + 0.33 * rng.standard_normal(centroids.shape)
    vectors = np.vstack([vectors, vectors[:20], 3 * vectors[:5]])
    similarities = l2_normalize(vectors) @ l2_normalize(vectors).T
    ids = rng.permutation(len(vectors)).tolist()
    expected = brute_force_components(ids, lambda i, j: similarities[i, j] >= 0.9)
    result_df = run_vector_dedup(
        spark, list(zip(ids, vectors.tolist())), recall=1 - 1e-7, slice_rows=16
    )
    assert_rows_equal(result_df, [(*row, row[0] == row[2]) for row in expected])


@pytest.mark.parametrize("bits", [8, 20])
def test_lsh_meets_target_recall_at_threshold(bits):
    rng = np.random.default_rng(bits)
    base_vectors, noise = l2_normalize(rng.standard_normal((2, 3000, 64)))
    orthogonal = l2_normalize(
        noise - (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    lsh_family = CosineSimilarity(0.9, 0.99, bits)
    vectors = np.vstack(
        [base_vectors, 0.9 * base_vectors + math.sqrt(1 - 0.81) * orthogonal]
    )
    signatures = text_bytes(lsh_family.sign(pa.array(vectors.tolist())))[0].reshape(
        6000, -1
    )
    left, right = signatures.reshape(2, 3000, lsh_family.tables, -1)
    assert (left == right).all(axis=2).any(axis=1).mean() > 0.98
    assert lsh_family.plausible(
        signatures, np.arange(3000), np.arange(3000, 6000)
    ).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[
            (20, [1.0, 2.0]),
            (20, [1.0, 2.0]),
            (21, [1e300, 2e300]),
            (None, [1e-300, 2e-300]),
        ],
        *[(22, [1.0, 2.0, 0.0]), (23, [-1.0, -2.0]), (24, [1.0])],
        *[(30, [1.0] * 5000), (31, [1.1] * 5000)],
    ]
    singletons = [(n, 0, n, True) for n in [*range(12), 22, 23, 24]]
    duplicates = [(20, 3, 20, True)] * 2 + [(21, 3, 20, False), (None, 3, 20, False)]
    assert_rows_equal(
        run_vector_dedup(spark, rows),
        [*singletons, *duplicates, (30, 1, 30, True), (31, 1, 30, False)],
    )


@pytest.mark.parametrize("ids", [[], [1]], ids=["no rows", "no vectors"])
def test_handles_empty_or_all_null_input(spark, ids):
    assert_rows_equal(
        run_vector_dedup(spark, [(n, None) for n in ids]),
        [(n, 0, n, True) for n in ids],
    )
