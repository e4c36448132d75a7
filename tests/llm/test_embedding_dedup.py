import numpy as np
import pytest

from pixelweir.llm import queries
from pixelweir.llm.cliques import assign_clique_ids, find_dense_centroids
from pixelweir.llm.embedding_dedup import EmbeddingDedup
from pixelweir.llm.rotation_codes import LshBands, RotationCoder, normalize_rows
from pixelweir.llm.tiles import group_by_tile, count_chunks
from tests.llm.corpora import find_connected_components, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_pairs_with_cosine(cosine, count, dims):
    base, orthogonal = np.random.default_rng(0).standard_normal((2, count, dims))
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    return base, cosine * base + (1 - cosine**2) ** 0.5 * orthogonal


def compute_expected_rows(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    return sorted(
        (n, count - 1, roots[n], roots[n] == n)
        for n, count in zip(ids, adjacency.sum(axis=1).tolist())
    )


@pytest.mark.parametrize("dims", [8, 64, 300])
def test_cosine_estimates_are_unbiased_with_predicted_variance(dims):
    coder, decoded = RotationCoder(dims, seed=0), []
    for rotation, unit_vectors in enumerate(make_pairs_with_cosine(0.95, 3000, dims)):
        codes, factors = coder.encode(unit_vectors)
        decoded.append(coder.decode(np.unpackbits(codes, axis=1), factors, rotation))
    (left, left_variances), (right, right_variances) = decoded
    z_scores = ((left * right).sum(axis=1) - 0.95) / np.diag(
        coder.deviations(left_variances, right_variances, 0.95)
    )
    assert abs(z_scores.mean()) < 0.08 and z_scores.std() == pytest.approx(1, abs=0.08)


@pytest.mark.parametrize("width", [6, 24])
def test_lsh_bands_meet_target_false_negative_rate(width):
    coder = RotationCoder(64, seed=0)
    bands = LshBands(width, 0.95, 0.01, seed=0)
    left_keys, right_keys = (
        bands.keys(np.unpackbits(coder.encode(vectors)[0], axis=1))
        for vectors in make_pairs_with_cosine(0.95, 5000, 64)
    )
    assert (left_keys != right_keys).all(axis=1).mean() < 0.015


def test_stored_vectors_match_brute_force(spark, data_dir):
    ids, vectors = zip(
        *spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    assert sorted(
        queries.embedding_duplicates(spark, data_dir).collect()
    ) == compute_expected_rows(ids, np.array(vectors))


def test_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, without_broadcasts
):
    rng = np.random.default_rng(1)
    cluster = rng.standard_normal(32) + 0.23 * rng.standard_normal((200, 32))
    angles = np.arange(15) * 0.3
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 30)])
    borderline = [
        *make_pairs_with_cosine(0.95 + 1e-9, 40, 32),
        *(-side for side in make_pairs_with_cosine(0.95 - 1e-9, 40, 32)),
    ]
    vectors = np.vstack(
        [cluster, np.tile(cluster[0], (90, 1)), 7 * cluster[:5], chain, *borderline]
    )
    ids = rng.permutation(len(vectors)).tolist()
    vectors_df = spark.createDataFrame(list(zip(ids, vectors.tolist())), VECTOR_SCHEMA)
    components_df = EmbeddingDedup(bucket_rows=32, chunk_rows=64).components(vectors_df)
    assert sorted(components_df.collect()) == compute_expected_rows(ids, vectors)


def test_dense_cluster_with_outliers_matches_brute_force_and_core_forms_one_clique(
    spark,
):
    rng = np.random.default_rng(2)
    noise_scales = np.repeat([0.02, 0.15, 0.3, 100], [1500, 100, 100, 300])[:, None]
    vectors = rng.standard_normal(32) + noise_scales * rng.standard_normal(
        (len(noise_scales), 32)
    )
    vectors[1:20] = vectors[0]
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert sorted(
        EmbeddingDedup().components(vectors_df).collect()
    ) == compute_expected_rows(range(len(vectors)), vectors)

    clique_ids = assign_clique_ids(
        normalize_rows(vectors),
        find_dense_centroids(vectors_df.selectExpr("embedding as vector"), 0),
        0.95,
    )
    assert len(set(clique_ids[:1500]) - {None}) == len(
        set(clique_ids[:1500])
    ) == 1 and set(clique_ids[-300:]) == {None}


def test_tiling_scales_linearly_for_large_group(spark):
    members_df = spark.range(100_000).selectExpr(
        "id", "0 as bucket", "if(id < 50, null, 7) as group"
    )
    tiles = group_by_tile(
        members_df.join(count_chunks(members_df, 100), "bucket"), spread_by="id"
    )
    tile_sizes = [row["count"] for row in tiles.count().collect()]
    assert max(tile_sizes) < 250 and sum(tile_sizes) < 200_000


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [-float("inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-2.0]),
        (23, [-2.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])], VECTOR_SCHEMA
    )
    rows = (
        EmbeddingDedup()
        .components(with_clashing_columns(vectors_df))
        .orderBy("vec_id")
        .collect()
    )
    assert rows == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (23, 1, 23, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        EmbeddingDedup().components(spark.createDataFrame([], VECTOR_SCHEMA)).collect()
        == []
    )
