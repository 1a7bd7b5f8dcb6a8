"""Tests for SimHash grouping, VP-tree search and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from perigee.llm.components import find_component_roots
from perigee.llm.corpus import read_table
from perigee.llm.queries import near_duplicate_documents
from perigee.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
    find_near_pairs,
)
from perigee.llm.vptree import HALF_MASKS, FULL_MASK, HammingIndex, VantageTree
from perigee.session import create_local_df
from tests.compare import assert_rows
from tests.llm.samples import documents, edge_case_rows, get_physical_plan, random_text


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_groups(rows):
    simhashes = [reference_simhash(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if (simhashes[left] ^ simhashes[right]).bit_count() <= 3:
            merged = groups[left] | groups[right]
            for i in merged:
                groups[i] = merged
    member_ids = ({rows[i][0] for i in group} - {None} for group in groups)
    return [
        (row[0], simhash, min(ids, default=None))
        for row, simhash, ids in zip(rows, simhashes, member_ids)
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def generate_clustered_fingerprints(count, seed):
    """Generate fingerprints by random bit-flip walks, so many pairs are near the distance threshold."""
    rng, points = random.Random(seed), [0]
    while len(points) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        is_new_cluster = rng.random() < 0.3
        points.append(
            rng.getrandbits(64) if is_new_cluster else rng.choice(points) ^ flip_mask
        )
    return np.unique(np.array(points, np.uint64))


def find_pairs_within_distance(points, max_distance):
    within_distance = np.bitwise_count(points[:, None] ^ points) <= max_distance
    return {
        (int(points[a]), int(points[b])) for a, b in zip(*np.nonzero(within_distance))
    }


@pytest.mark.parametrize("distance", [0, 3, 7])
def test_hamming_index_matches_brute_force(distance):
    points = generate_clustered_fingerprints(3000, seed=distance)
    index = HammingIndex(points)
    pairs = [
        pair
        for query_idx, match_idx in index.within(points, distance)
        for pair in zip(points[query_idx].tolist(), index.points[match_idx].tolist())
    ]
    assert sorted(pairs) == sorted(find_pairs_within_distance(points, distance))


def test_vp_tree_is_balanced_and_prunes_most_leaves():
    points = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    tree = VantageTree.fit(points, depth=8)
    assert np.bincount(tree.home(points)).max() < 3 * len(points) / tree.leaves
    assert len(tree.reach(points, 3)[0]) < 0.15 * len(points) * tree.leaves


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 7])
@pytest.mark.parametrize("shared", [0, *HALF_MASKS])
def test_half_mask_indexes_find_each_near_pair_once(distance, shared):
    points = generate_clustered_fingerprints(3000, seed=distance)
    points[::3] |= np.uint64(shared)
    points = np.unique(points)
    pairs = [
        pair
        for index in (HammingIndex(points, mask) for mask in HALF_MASKS)
        for query_idx, match_idx in index.within(points, distance)
        for pair in zip(points[query_idx].tolist(), index.points[match_idx].tolist())
    ]
    assert sorted(pairs) == sorted(find_pairs_within_distance(points, distance))


def test_half_mask_trees_visit_far_fewer_leaves_than_full_mask_tree():
    points = np.random.default_rng(2).integers(0, 2**64, 2**16, np.uint64)
    full_tree, *half_trees = (
        VantageTree.fit(points, 11, mask) for mask in (FULL_MASK, *HALF_MASKS)
    )
    leaf_visits = sum(len(tree.reach(points[:2000], 3)[0]) for tree in half_trees)
    assert 3 * leaf_visits < len(full_tree.reach(points[:2000], 3)[0])


@pytest.mark.parametrize("half", HALF_MASKS)
def test_half_mask_tree_stays_balanced_under_skew(half):
    points = np.random.default_rng(3).integers(0, 2**64, 30_000, np.uint64)
    points[::3] |= np.uint64(half)
    tree = VantageTree.fit(points, 7, half)
    assert np.bincount(tree.home(points)).max() < 3 * len(points) / tree.leaves


def test_overlapping_shards_emit_each_pair_once(spark):
    points = generate_clustered_fingerprints(2000, seed=5)
    rows = [(to_signed_int64(point),) for point in points.tolist()] * 2 + [(None,)]
    pairs = find_near_pairs(
        create_local_df(spark, rows, "fingerprint bigint"), shard_size=100
    )
    expected = [
        (to_signed_int64(a), to_signed_int64(b), (a ^ b).bit_count())
        for a, b in find_pairs_within_distance(points, 3)
    ]
    assert_rows(pairs, [pair for pair in expected if pair[0] < pair[1]])


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(100, 2000)),
        (7000, 7000),
    ]
    roots = find_component_roots(
        create_local_df(spark, edges, "one bigint, other bigint")
    )
    star_roots = [(node, 100) for node in (*range(101, 2000), 5000)]
    assert_rows(roots, [(node, 0) for node in range(1, 60)] + star_roots)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs = documents(spark, [(1, " Two\tWÖRDS\n")])
    assert docs.select(fingerprint("text") == xxhash64(lit("two wÖrds"))).first()[0]


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark):
    text = random_text(600, seed=9)
    edited_rows = [(n, f"{text} {random_text(n, seed=n)}") for n in range(1, 30)]
    rows = [
        *edited_rows,
        *((n, text.upper()) for n in range(100, 140)),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows)
    expected = reference_simhash_groups(rows)
    assert_rows(
        group_near_duplicates(docs),
        [(i, to_signed_int64(simhash), group_id) for i, simhash, group_id in expected],
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id"),
        [(i,) for i, _, group_id in set(expected) if i == group_id],
    )


def test_deduplication_shuffles_texts_once(spark, small_extracts, session_conf):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(
        drop_near_duplicates(read_table(spark, small_extracts, "documents"))
    )
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, extracts):
    rows = read_table(spark, extracts, "documents").select("doc_id", "text").collect()
    expected = [
        (i, f"{simhash:016x}", group_id)
        for i, simhash, group_id in reference_simhash_groups(rows)
    ]
    assert_rows(near_duplicate_documents(spark, extracts), expected)
