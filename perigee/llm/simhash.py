"""Near-duplicate detection with SimHash fingerprints and vantage-point trees.

Fingerprints are deduplicated first, so any number of exact copies costs one row. Two trees, one
for each half of the bits (see `vptree`), are fitted on a sample and partition the distinct
fingerprints into shards. In each tree, a fingerprint is assigned to one home shard and replicated
as a probe (a `visitor` row) to the later shards that the triangle inequality cannot prune. Each
shard indexes its own fingerprints in a local tree and streams the probes against that index, so
every near pair is found exactly once.
"""

from collections.abc import Callable, Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    greatest,
    least,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from perigee.llm.batches import Batches, map_shards
from perigee.llm.components import find_component_roots
from perigee.llm.corpus import document_key, text_or_empty, unique_column_name
from perigee.llm.vptree import HALF_MASKS, HammingIndex, VantageTree, min_tree_depth
from perigee.operators.joins import join_aggregate
from perigee.session import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_FINGERPRINTS = 1_000_000
SAMPLE_PER_SHARD = 32

_HASH_SEED = 42
_MIN_DEPTH = 2
_SHINGLES_PER_STEP = 2**16 - 1
_POINTS_PER_STEP = 4096
_PAIRS_SCHEMA = "one bigint, other bigint"

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
Search = Callable[[HammingIndex, Iterator[np.ndarray], int], Pairs]


def fingerprint(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a `bigint`.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A bit is set if it is set
    in the XXH64 of more than half of the shingles, counting duplicates. A text shorter than a
    shingle is treated as one shingle. Null texts and texts without words have fingerprint zero.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _simhash(text.as_py(), shingle_words) for text in texts.cast(pa.binary())
        )
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return simhash(text_or_empty(text_column))


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Find all pairs of `fingerprint` values within Hamming distance `max_distance`.

    Returns `one`, `other` and `distance`, with `one < other`. Nulls are ignored and duplicate
    values count once.
    """
    pairs = _search_shards(fingerprints, max_distance, shard_size, _find_probe_pairs)
    return pairs.select(
        least("one", "other").alias("one"),
        greatest("one", "other").alias("other"),
        bit_count(col("one").bitwiseXOR(col("other"))).alias("distance"),
    )


def group_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Return the id, `fingerprint` and `component_id` of every input row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the minimum id in the connected component. Null and empty texts have
    fingerprint zero, so they share a component. Rows with a null id still connect other rows, but
    `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    groups = _groups(
        docs, id_column, text_column, shingle_words, max_distance, shard_size
    )
    return join_aggregate(
        groups, _select_representatives(groups), ["root"], "left"
    ).select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Keep only the row with the minimum id in each near-duplicate group, with all its columns.

    Null ids sort last. Ties between rows with the same id and text are broken by their JSON form.
    """
    key_col = unique_column_name()
    row_number_col = unique_column_name()
    groups = _groups(
        docs, id_column, text_column, shingle_words, max_distance, shard_size
    )
    representatives = _select_representatives(groups).select(
        col("first").alias(key_col)
    )
    non_text_columns = [
        docs[f"`{name}`"] for name in docs.columns if name != text_column
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        to_json(struct(*non_text_columns))
    )
    # Match the key types exactly so the join can reuse the window's shuffle of the texts.
    key_type = representatives.schema[key_col].dataType
    keyed = docs.withColumn(
        key_col, document_key(id_column, text_column).cast(key_type)
    )
    deduplicated = keyed.withColumn(
        row_number_col, row_number().over(dedup_window)
    ).filter(col(row_number_col) == 1)
    return deduplicated.join(representatives, key_col, "left_semi").drop(
        key_col, row_number_col
    )


def _groups(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
    shard_size: int,
) -> DataFrame:
    """Return each row's `key`, its `fingerprint` and the `root` fingerprint of its component."""
    fingerprints = docs.select(
        document_key(id_column, text_column).alias("key"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    fingerprints = materialise(fingerprints, "fingerprints")
    edges = _search_shards(fingerprints, max_distance, shard_size, _find_spanning_edges)
    roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")
    joined = fingerprints.join(roots, "fingerprint", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _select_representatives(groups: DataFrame) -> DataFrame:
    """Return the minimum key for each `root` as `first`, sorting null ids last."""
    sort_key = struct(col("key.id").isNull(), "key")
    return groups.groupBy("root").agg(F.min(sort_key)["key"].alias("first"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts, total = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
        )
        total += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > total).tobytes(), "little", signed=True
    )


def _search_shards(
    fingerprints: DataFrame, distance: int, shard_size: int, search: Search
) -> DataFrame:
    """Partition the distinct fingerprints into overlapping shards and run `search` on each."""
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    approx_count = fingerprints.agg(approx_count_distinct("fingerprint")).first()[0]
    depth = max(_MIN_DEPTH, min_tree_depth(approx_count, shard_size))
    sample = distinct.orderBy(xxhash64("fingerprint")).limit(SAMPLE_PER_SHARD << depth)
    sample_points = _fingerprints_to_numpy(sample.toArrow())
    num_leaves = 2**depth
    trees = [VantageTree.fit(sample_points, depth, mask) for mask in HALF_MASKS]

    def route_to_shards(batches: Batches) -> Batches:
        for points in chain.from_iterable(
            _chunk_points(_fingerprints_to_numpy(batch)) for batch in batches
        ):
            for tree_id, tree in enumerate(trees):
                indexes, target_leaves = tree.reach(points, distance)
                home_leaves = tree.home(points)[indexes]
                columns = {
                    "shard": tree_id * num_leaves + target_leaves,
                    "visitor": target_leaves != home_leaves,
                    "fingerprint": points[indexes].view(np.int64),
                }
                yield pa.record_batch(columns).filter(target_leaves >= home_leaves)

    def search_shard(batches: Batches) -> Batches:
        first_batch = next(batches)
        index_chunks = []
        probe_batches = []
        mask = HALF_MASKS[first_batch["shard"][0].as_py() // num_leaves]
        for batch in chain([first_batch], batches):
            index_chunks.append(
                _fingerprints_to_numpy(batch.filter(pc.invert(batch["visitor"])))
            )
            if len(index_chunks[-1]) < len(batch):
                probe_batches.append(batch.filter(batch["visitor"]))
                break
        probes = chain.from_iterable(
            _chunk_points(_fingerprints_to_numpy(batch))
            for batch in chain(probe_batches, batches)
        )
        for left, right in search(
            HammingIndex(np.concatenate(index_chunks), mask), probes, distance
        ):
            yield pa.record_batch(
                {"one": left.view(np.int64), "other": right.view(np.int64)}
            )

    sharded = distinct.mapInArrow(
        route_to_shards, "shard int, visitor boolean, fingerprint bigint"
    )
    return map_shards(
        sharded,
        "shard",
        len(trees) * num_leaves,
        search_shard,
        _PAIRS_SCHEMA,
        order=["visitor"],
    )


def _find_probe_pairs(
    index: HammingIndex, visitors: Iterator[np.ndarray], distance: int
) -> Pairs:
    for left, right in _find_pairs_within_index(index, distance):
        yield index.points[left], index.points[right]
    for points in visitors:
        for probe_idx, match_idx in index.within(points, distance):
            yield points[probe_idx], index.points[match_idx]


def _find_spanning_edges(
    index: HammingIndex, visitors: Iterator[np.ndarray], distance: int
) -> Pairs:
    """Yield one edge per point and adjacent component, preserving the near pairs' connectivity."""
    parents = np.arange(len(index.points))
    for left, right in _find_pairs_within_index(index, distance):
        _union_sets(parents, left, right)
    roots = _find_roots(parents, np.arange(len(parents)))
    non_roots = np.flatnonzero(roots != np.arange(len(parents)))
    yield index.points[non_roots], index.points[roots[non_roots]]
    for points in visitors:
        for probe_idx, match_idx in index.within(points, distance):
            edges = np.unique(roots[match_idx] * len(points) + probe_idx)
            yield points[edges % len(points)], index.points[edges // len(points)]


def _find_pairs_within_index(index: HammingIndex, distance: int) -> Pairs:
    for chunk_idx, points in enumerate(_chunk_points(index.points)):
        for left, right in index.within(points, distance):
            left = left + chunk_idx * _POINTS_PER_STEP
            if (is_ordered := left < right).any():
                yield left[is_ordered], right[is_ordered]


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((roots := parents[nodes]) != parents[roots]).any():
        parents[nodes] = parents[roots]
    return roots


def _fingerprints_to_numpy(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _chunk_points(points: np.ndarray) -> Iterator[np.ndarray]:
    return (
        points[start : start + _POINTS_PER_STEP]
        for start in range(0, len(points), _POINTS_PER_STEP)
    )
