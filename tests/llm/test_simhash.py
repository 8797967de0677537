"""Test SimHash fingerprints, vantage-point search and near-duplicate groups against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lockweave.llm import queries
from lockweave.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_pairs,
    near_duplicate_groups,
    find_spanning_edges,
)
from lockweave.llm.vantage import ShardTree, find_close_pairs, label_components
from lockweave.plans.checkpoints import checkpoint_with_metrics
from lockweave.session import overridden
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)
from tests.support import LARGE_INPUT_SETTINGS, collect_multiset, collect_rows


def fingerprint(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_clustered_points(count):
    """Generate scattered points, small clusters and one dense cluster with a third of the points."""
    rng, points = random.Random(count), set()
    dense_centre = rng.getrandbits(64)
    while len(points) < count:
        centre = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        points |= {centre, centre ^ flip_mask, dense_centre ^ rng.getrandbits(13)}
    return np.array(sorted(points), np.uint64)


def find_pairs_within_distance(points, max_distance):
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    return sorted(map(tuple, np.argwhere(is_close).tolist()))


def compute_component_labels(num_nodes, pairs):
    labels = list(range(num_nodes))
    for left, right in pairs:
        low, high = sorted((labels[left], labels[right]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels


@pytest.mark.parametrize("reach", [0, 1, 2, 3])
def test_vantage_point_tree_finds_each_close_pair_once(reach):
    points = generate_clustered_points(3000)
    actual = sorted(
        tuple(sorted(pair)) for pair in zip(*find_close_pairs(points, reach))
    )
    assert actual == find_pairs_within_distance(points, reach)


def test_sharding_prunes_most_pairwise_comparisons():
    points = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    assignments = ShardTree.fit(points[:10_000], 64, 2).route(points)
    shard_sizes = np.bincount(np.concatenate([shards for _, shards, _ in assignments]))
    assert (shard_sizes**2).sum() < 0.05 * len(points) ** 2


def test_overlapping_and_tiled_shards_emit_each_pair_once(spark):
    points = generate_clustered_points(1200)
    rows = [(int(point), node) for node, point in enumerate(points.view(np.int64))]
    fingerprints = checkpoint_with_metrics(
        spark.createDataFrame(rows, "fingerprint long, node long")
    )
    pairs = collect_rows(find_near_duplicate_pairs(fingerprints, 2, shard_points=70))
    assert sorted(
        tuple(sorted(pair[:2])) for pair in pairs
    ) == find_pairs_within_distance(points, 2)


def test_spanning_edges_connect_dense_cluster_with_fraction_of_pairs(spark):
    points = np.union1d(
        generate_clustered_points(600), np.arange(1024, dtype=np.uint64)
    )
    rows = [(int(point), node) for node, point in enumerate(points.view(np.int64))]
    fingerprints = checkpoint_with_metrics(
        spark.createDataFrame(rows, "fingerprint long, node long")
    )
    edges = collect_rows(find_spanning_edges(fingerprints, 2, shard_points=400))
    pairs = find_pairs_within_distance(points, 2)
    assert compute_component_labels(len(points), edges) == compute_component_labels(
        len(points), pairs
    )
    assert len(edges) < len(pairs) / 5


def test_shuffled_chain_forms_one_component():
    chain = np.random.default_rng(0).permutation(5000) + 1
    assert label_components(5002, chain[1:], chain[:-1]).tolist() == [
        0,
        *[1] * 5000,
        5001,
    ]


def test_groups_of_incrementally_edited_copies_match_brute_force(spark, tmp_path):
    texts = [prose(seed, 600) for seed in range(10)]
    while len(texts) < 200:
        texts.append(replace_random_words(texts[-10], 1 / 600, seed=len(texts)))
    random.Random(0).shuffle(texts)
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", labels[doc_id])
        for doc_id in fingerprints
    ]
    assert (
        len(set(labels.values())) < len(set(fingerprints.values())) < len(fingerprints)
    )
    with overridden(spark, LARGE_INPUT_SETTINGS):
        assert collect_multiset(
            queries.simhash_groups(spark, str(tmp_path))
        ) == Counter(expected)


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(
        spark, "fingerprint", "component_id", "stays", "_key"
    )
    duplicate_of = {1: 0, 2: 0, 101: 100}
    expected = [
        (row[0], fingerprint(row[1]), duplicate_of.get(row[0], row[0]))
        for row in make_edge_case_rows()
    ]
    actual = collect_rows(near_duplicate_groups(docs))
    assert Counter(
        (doc_id, simhash % 2**64, group) for doc_id, simhash, group in actual
    ) == Counter(expected)

    with overridden(spark, LARGE_INPUT_SETTINGS):
        deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df) == Counter(
        {row for row in collect_rows(docs) if row[0] not in duplicate_of}
    )


def test_empty_input(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []
