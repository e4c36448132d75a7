import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pixelweir.llm import queries
from pixelweir.llm.components import connected_components
from pixelweir.llm.minhash import MinMaxHasher
from pixelweir.llm.staging import scratch_tables
from pixelweir.llm.text_dedup import TextDedup, _find_candidate_pairs
from pixelweir.session import overriding
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    find_connected_components,
    lowercase_ascii,
    generate_words,
    split_words,
)


def build_shingles(text, width):
    words = split_words(lowercase_ascii(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def find_similar_pairs(texts, width, threshold_pct):
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in texts.items()}
    return [
        (a, b)
        for (a, left), (b, right) in combinations(sorted(shingles.items()), 2)
        if left
        and 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right))
        and (100 + threshold_pct) * len(left & right)
        >= threshold_pct * (len(left) + len(right))
    ]


def compute_expected_rows(texts, width, threshold_pct):
    roots = find_connected_components(
        texts, find_similar_pairs(texts, width, threshold_pct)
    )
    return sorted(
        (
            doc_id,
            len(build_shingles(text, width)),
            roots[doc_id],
            roots[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    )


def make_near_duplicates(count, n_words=128):
    """Generate copies of one text with a few words replaced or truncated, so many pairs are near the threshold."""
    original = generate_words(0, n_words)
    rng = random.Random(1)
    texts = []
    for i in range(count):
        words = original[: n_words - rng.randrange(4)] + [f"tail{i}"] * rng.randrange(4)
        for position in rng.sample(range(len(words)), rng.randint(1, 5)):
            words[position] = f"changed{i}"
        texts.append(" ".join(words))
    return texts


def test_min_max_hash_estimate_is_unbiased_with_lower_variance_than_minhash():
    hasher = MinMaxHasher(3, 0.85, 1e-6, 0)
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(1500):
        union = rng.integers(1 << 64, size=3, dtype=np.uint64)
        left_signature, right_signature = hasher.signatures([union[:2], union[1:]])
        estimates.append((left_signature == right_signature).mean())
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.005)
    assert np.var(estimates) < 0.7 * (1 / 3) * (2 / 3) / left_signature.size


def test_candidate_pairs_include_all_similar_pairs_with_few_false_positives():
    texts = dict(enumerate(make_near_duplicates(150)))
    zeros = [0] * len(texts)
    columns = {
        "id": list(texts),
        "group": list(texts),
        "chunk": zeros,
        "low_chunk": zeros,
        "high_chunk": zeros,
    }
    tile = pa.table(
        columns | MinMaxHasher(3, 0.85, 1e-6, 0).sketch(pa.array(texts.values()))
    )
    candidate_pairs = {
        tuple(pair.values()) for pair in _find_candidate_pairs(tile, 17, 20).to_pylist()
    }
    similar_pairs = set(find_similar_pairs(texts, 3, 85))
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 3 * len(
        similar_pairs
    )


def test_stored_documents_match_brute_force(spark, data_dir):
    texts = {
        doc.doc_id: doc.text
        for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    }
    assert sorted(
        queries.text_duplicates(spark, data_dir).collect()
    ) == compute_expected_rows(texts, 3, 85)


def test_large_group_near_threshold_matches_brute_force_with_small_tiles(
    spark, without_broadcasts
):
    threshold_words = [f"w{i}" for i in range(22)]
    edge_cases = [
        " ".join(threshold_words),
        " ".join(threshold_words[:19]),
        "Two words",
        "two\tWORDS\n",
        "two",
        "É x",
        "é x",
    ]
    texts = dict(
        enumerate(
            [
                *make_near_duplicates(120),
                *edge_cases,
                *["the same text again and again"] * 60,
            ]
        )
    )
    docs_df = spark.createDataFrame(
        [(doc_id, text, "a") for doc_id, text in texts.items()], DOCUMENT_SCHEMA
    )
    components_df = TextDedup(width=3, threshold=0.85, chunk_rows=8).components(docs_df)
    assert sorted(components_df.collect()) == compute_expected_rows(texts, 3, 85)


def test_drop_duplicates_handles_edge_cases_and_preserves_columns(awkward):
    deduplicated_df = TextDedup().drop_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        *"1345678",
        "None",
        "None",
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert TextDedup().components(no_docs).collect() == []


def test_connected_components_resolves_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(0).sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7777, 7777),
    ]
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with scratch_tables(spark, "chain") as store:
            roots = dict(
                connected_components(
                    spark.createDataFrame(edges, "a long, b long"), store
                ).collect()
            )
    assert roots == dict.fromkeys(range(-99, 200), -100) | dict.fromkeys(
        [*range(1001, 1300), 5000], 1000
    )
